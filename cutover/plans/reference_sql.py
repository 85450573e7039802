"""Reference SQL (DuckDB dialect) stating what the bank and loan queries return.

Each constant is an independent, plain-SQL statement of one query's result over the extracts
registered as views under their table names. The tests run them with DuckDB and compare with
the Spark jobs; the jobs never use them.
"""

from __future__ import annotations


def _version(table: str, version: int) -> str:
    return (f"(SELECT code, translated_value FROM code_translation "
            f"WHERE translation_table = '{table}' AND version = {version})")


ACCOUNT_COPY_TRANSLATED = f"""
SELECT a.account_id, a.customer_id, t.translated_value AS account_type, s.translated_value AS status,
       a.balance_cents, a.account_type_enum_id, a.status_enum_id
FROM bank_account a
LEFT JOIN {_version('account_type', 1)} t ON CAST(a.account_type_enum_id AS VARCHAR) = t.code
LEFT JOIN {_version('account_status', 1)} s ON CAST(a.status_enum_id AS VARCHAR) = s.code
"""

ACCOUNT_COPY_WRITTEN_ROWS = f"""
SELECT account_id AS id, customer_id, account_type, status, balance_cents
FROM ({ACCOUNT_COPY_TRANSLATED}) x
WHERE account_type IS NOT NULL AND status IS NOT NULL
"""

ACCOUNT_COPY_DRY_RUN_COUNTS = f"""
SELECT 'dry_run' AS mode, count(*) AS rows_read,
       count(*) FILTER (WHERE account_type IS NOT NULL AND status IS NOT NULL) AS rows_would_write,
       count(*) FILTER (WHERE account_type IS NULL OR status IS NULL) AS rows_flagged,
       CAST(0 AS BIGINT) AS rows_written,
       CASE WHEN count(*) FILTER (WHERE account_type IS NULL OR status IS NULL) = 0
            THEN 'completed' ELSE 'partially_completed' END AS outcome
FROM ({ACCOUNT_COPY_TRANSLATED}) x
"""

ACCOUNT_COPY_SET_ASIDE_ROWS = f"""
SELECT account_id, account_type_enum_id AS account_type_code, status_enum_id AS status_code,
       concat_ws(',', CASE WHEN account_type IS NULL THEN 'account_type_enum_id' END,
                      CASE WHEN status IS NULL THEN 'status_enum_id' END) AS untranslatable_columns
FROM ({ACCOUNT_COPY_TRANSLATED}) x
WHERE account_type IS NULL OR status IS NULL
"""

ACCOUNT_COPY_FIRST_FIVE = f"""
SELECT account_id, account_type, status,
       concat_ws(',', CASE WHEN account_type IS NULL THEN 'account_type_enum_id' END,
                      CASE WHEN status IS NULL THEN 'status_enum_id' END) AS untranslatable_columns
FROM ({ACCOUNT_COPY_TRANSLATED}) x
ORDER BY account_id LIMIT 5
"""

ACCOUNT_COPY_ABSENT_TIER = f"""
SELECT a.account_id AS id, CAST(NULL AS VARCHAR) AS tier, s.translated_value AS status,
       s.translated_value IS NULL AS flagged
FROM bank_account a
LEFT JOIN {_version('account_status', 1)} s ON CAST(a.status_enum_id AS VARCHAR) = s.code
"""

ACCOUNT_BATCH_CONSTRAINT_VIOLATIONS = f"""
WITH b AS ({ACCOUNT_COPY_WRITTEN_ROWS}),
nn AS (
  SELECT 'not_null' AS rule, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS violating_rows FROM b
  UNION ALL SELECT 'not_null', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM b
  UNION ALL SELECT 'not_null', 'status', count(*) FILTER (WHERE status IS NULL) FROM b
  UNION ALL SELECT 'not_null', 'balance_cents', count(*) FILTER (WHERE balance_cents IS NULL) FROM b
),
dk AS (
  SELECT 'duplicate_key' AS rule, 'id' AS column_name, coalesce(sum(n), 0) AS violating_rows
  FROM (SELECT id, count(*) AS n FROM b WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d
)
SELECT rule, column_name, CAST(violating_rows AS BIGINT) AS violating_rows
FROM (SELECT * FROM nn UNION ALL SELECT * FROM dk) x WHERE violating_rows > 0
"""

ACCOUNT_COPY_WITH_RULES = f"""
WITH b AS ({ACCOUNT_COPY_WRITTEN_ROWS}), k AS (SELECT id FROM b GROUP BY id HAVING count(*) > 1),
v AS (SELECT count(*) FILTER (WHERE id IS NULL OR customer_id IS NULL OR status IS NULL OR balance_cents IS NULL
                              OR id IN (SELECT id FROM k)) AS violating, count(*) AS batch FROM b),
r AS (SELECT count(*) AS n FROM bank_account)
SELECT n AS rows_read, n - batch AS rows_flagged, violating AS rows_violating,
       CASE WHEN violating > 0 THEN 0 ELSE batch END AS rows_written,
       CASE WHEN violating > 0 THEN 'failed' WHEN n = batch THEN 'completed' ELSE 'partially_completed' END AS outcome,
       CASE WHEN violating > 0 THEN 'write_constraint_violation' END AS error_code
FROM v, r
"""

ACCOUNT_SET_ASIDE_REPLAYED = f"""
SELECT x.account_id AS id, x.customer_id, t.translated_value AS account_type, s.translated_value AS status, x.balance_cents
FROM ({ACCOUNT_COPY_TRANSLATED}) x
JOIN {_version('account_type', 3)} t ON CAST(x.account_type_enum_id AS VARCHAR) = t.code
JOIN {_version('account_status', 3)} s ON CAST(x.status_enum_id AS VARCHAR) = s.code
WHERE (x.account_type IS NULL OR x.status IS NULL) AND t.translated_value IS NOT NULL AND s.translated_value IS NOT NULL
"""

ACCOUNT_COPY_RECORDED_SAMPLES = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE account_type IS NULL OR status IS NULL) AS flagged
           FROM ({ACCOUNT_COPY_TRANSLATED}) x),
s AS (SELECT row_number() OVER (ORDER BY account_id) AS position, * FROM ({ACCOUNT_COPY_TRANSLATED}) x ORDER BY account_id LIMIT 5),
m AS (SELECT unnest(['dry_run', 'execute']) AS mode)
SELECT mode, position, CASE WHEN flagged = 0 THEN 'completed' ELSE 'partially_completed' END AS outcome, n AS rows_read,
       CASE WHEN mode = 'dry_run' THEN 0 ELSE n - flagged END AS rows_written, flagged AS rows_flagged, account_id,
       CASE WHEN status IS NOT NULL THEN account_type END AS account_type,
       CASE WHEN account_type IS NOT NULL THEN status END AS status,
       concat_ws(',', CASE WHEN account_type IS NULL THEN 'account_type_enum_id' END,
                      CASE WHEN status IS NULL THEN 'status_enum_id' END) AS untranslatable_columns
FROM m, c, s
"""

TRANSACTION_COPY_TRANSLATED = f"""
SELECT x.*, t.translated_value AS transaction_type
FROM bank_transaction x
LEFT JOIN {_version('transaction_type', 2)} t ON CAST(x.transaction_type_enum_id AS VARCHAR) = t.code
"""

TRANSACTION_COPY_WRITTEN_ROWS = f"""
SELECT transaction_id AS id, account_id, transaction_type, amount_cents, transaction_date, posted_at
FROM ({TRANSACTION_COPY_TRANSLATED}) x WHERE transaction_type IS NOT NULL
"""

TRANSACTION_DESTINATIONS = f"""
SELECT transaction_id AS id, account_id, transaction_type, amount_cents,
       CASE WHEN transaction_type IS NULL THEN 'set_aside' ELSE 'target' END AS destination
FROM ({TRANSACTION_COPY_TRANSLATED}) x
"""

TRANSACTION_COPY_COUNTS = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE transaction_type IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE transaction_type IS NULL) AS rows_flagged,
       CASE WHEN count(*) FILTER (WHERE transaction_type IS NULL) = 0
            THEN 'completed' ELSE 'partially_completed' END AS outcome
FROM ({TRANSACTION_COPY_TRANSLATED}) x
"""

TRANSACTION_SET_ASIDE_BY_ACCOUNT = f"""
SELECT account_id, count(*) AS rows_total,
       count(*) FILTER (WHERE transaction_type IS NULL) AS rows_flagged,
       count(*) FILTER (WHERE transaction_type IS NULL AND transaction_type_enum_id IS NULL) AS null_codes,
       count(DISTINCT CASE WHEN transaction_type IS NULL THEN transaction_type_enum_id END) AS distinct_bad_codes
FROM ({TRANSACTION_COPY_TRANSLATED}) x
GROUP BY account_id
HAVING count(*) FILTER (WHERE transaction_type IS NULL) > 0
"""

CUSTOMER_COPY_WRITTEN_ROWS = f"""
SELECT c.customer_id AS id, c.full_name AS display_name, c.email AS email_address,
       s.translated_value AS status, c.signup_date AS created_at
FROM bank_customer c
JOIN {_version('customer_status', 1)} s ON CAST(c.status_enum_id AS VARCHAR) = s.code
WHERE s.translated_value IS NOT NULL
"""

ACCOUNT_SUMMARY_ROWS = """
SELECT a.account_id, a.customer_id, c.full_name, c.email, c.branch_id, b.branch_name, b.branch_city,
       a.account_type_enum_id, a.status_enum_id AS account_status_enum_id, a.balance_cents,
       a.opened_date AS account_opened_date
FROM bank_account a
JOIN bank_customer c ON a.customer_id = c.customer_id
JOIN branch b ON c.branch_id = b.branch_id
"""

SUMMARY_COPY_WRITTEN_ROWS = f"""
SELECT x.account_id AS id, x.full_name AS display_name, x.branch_name, s.translated_value AS status
FROM ({ACCOUNT_SUMMARY_ROWS}) x
JOIN {_version('account_status', 2)} s ON CAST(x.account_status_enum_id AS VARCHAR) = s.code
WHERE s.translated_value IS NOT NULL
"""

CUSTOMER_CONTACT_LAST_LINK = "SELECT customer_id AS id, email AS contact FROM bank_customer"

CODE_COVERAGE = f"""
WITH v AS (
  SELECT 'bank_account.status_enum_id' AS source_column, CAST(status_enum_id AS VARCHAR) AS code,
         'account_status' AS tt, 1 AS ver FROM bank_account
  UNION ALL SELECT 'bank_account.account_type_enum_id', CAST(account_type_enum_id AS VARCHAR), 'account_type', 1
  FROM bank_account
  UNION ALL SELECT 'bank_customer.status_enum_id', CAST(status_enum_id AS VARCHAR), 'customer_status', 1
  FROM bank_customer
  UNION ALL SELECT 'bank_transaction.transaction_type_enum_id', CAST(transaction_type_enum_id AS VARCHAR),
         'transaction_type', 2 FROM bank_transaction
),
g AS (SELECT source_column, code, tt, ver, count(*) AS rows FROM v GROUP BY ALL)
SELECT g.source_column, g.code, g.rows, e.translated_value,
       (g.code IS NOT NULL AND e.code IS NOT NULL) AS translates
FROM g LEFT JOIN code_translation e
  ON e.translation_table = g.tt AND e.version = g.ver AND e.code = g.code
"""

ENUM_DOMAIN_ENTRIES = """
SELECT domain AS translation_table, 1 AS version, CAST(enum_id AS VARCHAR) AS code, value AS translated_value
FROM enum_code
"""

TRANSLATION_LATEST = """
WITH m AS (SELECT translation_table, max(version) AS latest_version FROM code_translation GROUP BY 1)
SELECT m.translation_table, m.latest_version, m.latest_version + 1 AS next_version, count(*) AS entry_count
FROM m JOIN code_translation c ON c.translation_table = m.translation_table AND c.version = m.latest_version
GROUP BY ALL
"""

TRANSLATION_PROBLEMS = """
SELECT translation_table, version, CAST(NULL AS VARCHAR) AS code, 'missing_code' AS problem, count(*) AS occurrences
FROM code_translation WHERE code IS NULL GROUP BY 1, 2
UNION ALL
SELECT translation_table, version, code, 'missing_value', count(*)
FROM code_translation WHERE code IS NOT NULL AND translated_value IS NULL GROUP BY 1, 2, 3
UNION ALL
SELECT translation_table, version, code, 'duplicate_code', count(*)
FROM code_translation WHERE code IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

BRANCH_LEGACY_SHAPE = """
SELECT CAST(branch_id AS BIGINT) AS branch_code, branch_name AS branch_label, branch_city AS city,
       opened_date AS opened
FROM branch
"""

TRANSACTION_CHAIN_ROWS = """
SELECT t.transaction_id, t.account_id, t.amount_cents, t.transaction_date, c.full_name AS customer_name,
       b.branch_name, b.branch_city
FROM bank_transaction t
JOIN bank_account a ON t.account_id = a.account_id
JOIN bank_customer c ON a.customer_id = c.customer_id
JOIN branch b ON c.branch_id = b.branch_id
"""

APPLICATION_COLLATERAL_LEFT = """
SELECT a.application_id, a.loan_amount_cents, c.collateral_type
FROM loan_application a LEFT JOIN loan_collateral c ON c.application_id = a.application_id
"""

APPLICATION_STATUS_TRANSLATED = f"""
SELECT a.application_id, a.status_code, s.translated_value AS status
FROM loan_application a LEFT JOIN {_version('loan_status', 1)} s ON a.status_code = s.code
"""

APPLICANT_RAW_EXPRESSIONS = """
SELECT a.application_id, p.first_name || ' ' || p.last_name AS applicant_full_name,
       CAST(trunc(a.loan_amount_cents / a.term_months) AS BIGINT) AS amount_per_month,
       CAST(NULL AS VARCHAR) AS legacy_fax
FROM loan_application a JOIN loan_applicant p ON a.application_id = p.application_id
"""

APPLICATION_SIZED_TEXT = """
SELECT application_id, left(loan_purpose, 8) AS loan_purpose, left(document_ref_number, 8) AS document_ref_number,
       CAST(interest_rate_bps AS SMALLINT) AS interest_rate_bps
FROM loan_application
"""

LOAN_VIEW_ROWS = f"""
SELECT a.application_id, p.first_name AS applicant_first_name, p.last_name AS applicant_last_name,
       p.ssn_last4 AS applicant_ssn_last4, p.email AS applicant_email, p.phone AS applicant_phone,
       a.loan_amount_cents, a.loan_purpose, a.interest_rate_bps, a.term_months,
       c.description AS collateral_description, c.value_cents AS collateral_value_cents, c.collateral_type,
       a.underwriter_name, a.decision AS underwriting_decision, a.score AS underwriting_score,
       a.document_ref_number, a.application_date, s.translated_value AS status
FROM loan_application a
JOIN loan_applicant p ON a.application_id = p.application_id
LEFT JOIN loan_collateral c ON a.application_id = c.application_id
LEFT JOIN {_version('loan_status', 1)} s ON a.status_code = s.code
"""

LOAN_VIEW_RETIRED_ROWS = f"""
SELECT a.application_id, CAST(NULL AS BIGINT) AS collateral_value_cents, CAST(NULL AS INTEGER) AS underwriting_score,
       s.translated_value AS status
FROM loan_application a
JOIN loan_applicant p ON a.application_id = p.application_id
LEFT JOIN {_version('loan_status', 1)} s ON a.status_code = s.code
"""

LOAN_VIEW_FIRST_FIVE = f"""
SELECT application_id, applicant_last_name, collateral_value_cents, status
FROM ({LOAN_VIEW_ROWS}) v ORDER BY application_id, collateral_value_cents NULLS FIRST LIMIT 5
"""

LOAN_COMPARED = [
    "applicant_first_name", "applicant_last_name", "applicant_ssn_last4", "applicant_email", "applicant_phone",
    "loan_amount_cents", "loan_purpose", "interest_rate_bps", "term_months", "collateral_description",
    "collateral_value_cents", "collateral_type", "underwriter_name", "underwriting_decision",
    "underwriting_score", "document_ref_number", "application_date", "status",
]


def _classes(view_sql: str, compared: list[str], retired: tuple[str, ...] = ()) -> str:
    def differs(c: str) -> str:
        test = f"o.{c} IS DISTINCT FROM v.{c}"
        return f"({test} AND v.{c} IS NOT NULL)" if c in retired else f"({test})"

    any_diff = " OR ".join(differs(c) for c in compared)
    return f"""
WITH v0 AS ({view_sql}),
oc AS (SELECT application_id, count(*) AS n_old FROM legacy_loan_application GROUP BY 1),
vc AS (SELECT application_id, count(*) AS n_view FROM v0 GROUP BY 1),
k AS (SELECT coalesce(oc.application_id, vc.application_id) AS application_id,
             coalesce(n_old, 0) AS n_old, coalesce(n_view, 0) AS n_view
      FROM oc FULL JOIN vc ON oc.application_id = vc.application_id),
cls AS (
  SELECT k.application_id, k.n_old, k.n_view,
         CASE WHEN k.n_view = 0 THEN 'old_only' WHEN k.n_old = 0 THEN 'view_only'
              WHEN k.n_view >= 2 THEN 'inflated' WHEN {any_diff} THEN 'mismatched' ELSE 'matched' END AS klass
  FROM k
  LEFT JOIN legacy_loan_application o ON o.application_id = k.application_id
  LEFT JOIN v0 v ON v.application_id = k.application_id AND k.n_view = 1
)"""


def _counts(view_sql: str, compared: list[str], retired: tuple[str, ...] = (), flags: bool = False) -> str:
    extra = ""
    if flags:
        extra = """,
       count(*) FILTER (WHERE klass = 'inflated') > 0 AS row_inflation_flagged,
       count(*) FILTER (WHERE klass <> 'matched') > 0 AS has_discrepancies"""
    return _classes(view_sql, compared, retired) + f"""
SELECT count(*) FILTER (WHERE klass = 'matched') AS rows_matched,
       count(*) FILTER (WHERE klass = 'old_only') AS rows_old_only,
       count(*) FILTER (WHERE klass = 'view_only') AS rows_view_only,
       count(*) FILTER (WHERE klass = 'mismatched') AS rows_with_column_mismatch,
       count(*) FILTER (WHERE klass = 'inflated') AS rows_inflated{extra}
FROM cls
"""


LOAN_RECONCILE_COUNTS = _counts(LOAN_VIEW_ROWS, LOAN_COMPARED, flags=True)
LOAN_RECONCILE_SUBSET_COUNTS = _counts(LOAN_VIEW_ROWS, ["loan_purpose", "applicant_email"])
LOAN_RETIRED_VIEW_FULL = LOAN_VIEW_ROWS.replace(
    "c.description AS collateral_description, c.value_cents AS collateral_value_cents, c.collateral_type",
    "CAST(NULL AS VARCHAR) AS collateral_description, CAST(NULL AS BIGINT) AS collateral_value_cents, "
    "CAST(NULL AS VARCHAR) AS collateral_type",
).replace("a.score AS underwriting_score", "CAST(NULL AS INTEGER) AS underwriting_score").replace(
    "LEFT JOIN loan_collateral c ON a.application_id = c.application_id", ""
)
LOAN_RECONCILE_RETIRED_COUNTS = _counts(
    LOAN_RETIRED_VIEW_FULL, LOAN_COMPARED,
    ("collateral_description", "collateral_value_cents", "collateral_type", "underwriting_score"),
)
LOAN_ONE_SIDED_IDS = _classes(LOAN_VIEW_ROWS, LOAN_COMPARED) + """
SELECT application_id, klass AS side FROM cls WHERE klass IN ('old_only', 'view_only')
"""
LOAN_INFLATED_IDS = _classes(LOAN_VIEW_ROWS, LOAN_COMPARED) + """
SELECT application_id, n_old AS old_rows, n_view AS view_rows FROM cls WHERE klass = 'inflated'
"""
LOAN_MISMATCH_BY_COLUMN = _classes(LOAN_VIEW_ROWS, LOAN_COMPARED) + """,
pairs AS (
  SELECT o.*, v.* EXCLUDE (application_id) RENAME ({renames})
  FROM cls JOIN legacy_loan_application o ON o.application_id = cls.application_id
  JOIN v0 v ON v.application_id = cls.application_id
  WHERE cls.klass = 'mismatched'
)
SELECT column_name, mismatched_rows FROM (
{unions}
) x WHERE mismatched_rows > 0
""".format(
    renames=", ".join(f"{c} AS view_{c}" for c in LOAN_COMPARED),
    unions="\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS DISTINCT FROM view_{c}) AS mismatched_rows FROM pairs"
        for c in LOAN_COMPARED
    ),
)

CUSTOMER_EMAIL_RECONCILE_COUNTS = """
WITH o AS (SELECT email, min(full_name) AS full_name, count(*) AS n_old FROM bank_customer GROUP BY email),
v AS (SELECT c.email, min(c.full_name) AS full_name, count(*) AS n_view
      FROM bank_customer c JOIN branch b ON c.branch_id = b.branch_id GROUP BY c.email),
k AS (SELECT coalesce(o.n_old, 0) AS n_old, coalesce(v.n_view, 0) AS n_view, o.full_name AS of, v.full_name AS vf
      FROM o FULL JOIN v ON o.email IS NOT DISTINCT FROM v.email),
cls AS (SELECT CASE WHEN n_view = 0 THEN 'old_only' WHEN n_old = 0 THEN 'view_only' WHEN n_view >= 2 THEN 'inflated'
                    WHEN of IS DISTINCT FROM vf THEN 'mismatched' ELSE 'matched' END AS klass FROM k)
SELECT count(*) FILTER (WHERE klass = 'matched') AS rows_matched,
       count(*) FILTER (WHERE klass = 'old_only') AS rows_old_only,
       count(*) FILTER (WHERE klass = 'view_only') AS rows_view_only,
       count(*) FILTER (WHERE klass = 'mismatched') AS rows_with_column_mismatch,
       count(*) FILTER (WHERE klass = 'inflated') AS rows_inflated
FROM cls
"""

ACCOUNT_TRANSACTION_INFLATION_COUNTS = """
WITH v AS (SELECT a.account_id, count(*) AS n_view FROM bank_account a
           LEFT JOIN bank_transaction t ON a.account_id = t.account_id GROUP BY a.account_id)
SELECT count(*) FILTER (WHERE n_view = 1) AS rows_matched,
       count(*) FILTER (WHERE n_view >= 2) AS rows_inflated,
       CAST(0 AS BIGINT) AS rows_old_only, CAST(0 AS BIGINT) AS rows_view_only,
       max(n_view) AS max_view_rows, sum(n_view) AS total_view_rows
FROM v
"""

COPY_THEN_RECONCILE_COUNTS = f"""
WITH t AS ({ACCOUNT_COPY_TRANSLATED})
SELECT count(*) FILTER (WHERE account_type IS NOT NULL AND status IS NOT NULL) AS rows_matched,
       count(*) FILTER (WHERE account_type IS NULL OR status IS NULL) AS rows_old_only,
       CAST(0 AS BIGINT) AS rows_view_only, CAST(0 AS BIGINT) AS rows_with_column_mismatch,
       CAST(0 AS BIGINT) AS rows_inflated
FROM t
"""

ACCOUNT_RETIREMENT_CLASSES = f"""
WITH c AS (
  SELECT a.account_id, CAST(a.account_id AS VARCHAR) AS id_text, r.translated_value AS reason
  FROM bank_account a
  LEFT JOIN {_version('closure_reason', 1)} r ON CAST(a.closure_reason_enum_id AS VARCHAR) = r.code
  WHERE CAST(a.status_enum_id AS VARCHAR) IN ('202')
),
k AS (
  SELECT *, CASE WHEN id_text IN (SELECT row_identity FROM retirement_audit WHERE row_identity IS NOT NULL)
                 THEN 'duplicate' WHEN reason IS NULL THEN 'untranslatable' ELSE 'written' END AS klass
  FROM c
)"""

ACCOUNT_RETIREMENT_COUNTS = ACCOUNT_RETIREMENT_CLASSES + """
SELECT count(*) AS considered, count(*) FILTER (WHERE klass = 'written') AS written,
       count(*) FILTER (WHERE klass = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE klass = 'untranslatable') AS untranslatable,
       CAST(0 AS BIGINT) AS null_identity
FROM k
"""

ACCOUNT_RETIREMENT_DRY_RUN_COUNTS = ACCOUNT_RETIREMENT_CLASSES + """
SELECT 'dry_run' AS mode, count(*) AS considered, count(*) FILTER (WHERE klass = 'written') AS would_write,
       count(*) FILTER (WHERE klass = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE klass = 'untranslatable') AS untranslatable
FROM k
"""

ACCOUNT_RETIREMENT_SECOND_RUN_COUNTS = ACCOUNT_RETIREMENT_CLASSES + """
SELECT count(*) AS considered, CAST(0 AS BIGINT) AS written,
       count(*) FILTER (WHERE klass IN ('written', 'duplicate')) AS duplicates,
       count(*) FILTER (WHERE klass = 'untranslatable') AS untranslatable
FROM k
"""

CUSTOMER_RETIREMENT_DRY_RUN_COUNTS = f"""
WITH c AS (
  SELECT CAST(a.customer_id AS VARCHAR) AS id_text, r.translated_value AS reason
  FROM bank_account a JOIN bank_customer u ON a.customer_id = u.customer_id
  LEFT JOIN {_version('closure_reason', 2)} r ON CAST(a.closure_reason_enum_id AS VARCHAR) = r.code
  WHERE CAST(u.status_enum_id AS VARCHAR) IN ('102')
),
k AS (
  SELECT CASE WHEN id_text IN (SELECT row_identity FROM retirement_audit WHERE row_identity IS NOT NULL)
              THEN 'duplicate' WHEN reason IS NULL THEN 'untranslatable' ELSE 'written' END AS klass
  FROM c
)
SELECT count(*) AS considered, count(*) FILTER (WHERE klass = 'written') AS would_write,
       count(*) FILTER (WHERE klass = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE klass = 'untranslatable') AS untranslatable
FROM k
"""


MISSING_PARENTS = f"""
WITH c AS ({CUSTOMER_COPY_WRITTEN_ROWS}), a AS ({ACCOUNT_COPY_WRITTEN_ROWS}), t AS ({TRANSACTION_COPY_WRITTEN_ROWS})
SELECT 'account_customer' AS relation, customer_id AS parent_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM bank_customer) THEN 'set_aside' ELSE 'absent' END AS cause,
       count(*) AS child_rows
FROM a WHERE customer_id NOT IN (SELECT id FROM c) GROUP BY customer_id
UNION ALL
SELECT 'transaction_account', account_id,
       CASE WHEN account_id IN (SELECT account_id FROM bank_account) THEN 'set_aside' ELSE 'absent' END, count(*)
FROM t WHERE account_id NOT IN (SELECT id FROM a) GROUP BY account_id
"""

AUDIT_ISSUES = f"""
WITH closed AS (
  SELECT CAST(a.account_id AS VARCHAR) AS i, coalesce(a.status_enum_id = 202, false) AS closed, r.translated_value AS reason
  FROM bank_account a LEFT JOIN {_version('closure_reason', 1)} r ON CAST(a.closure_reason_enum_id AS VARCHAR) = r.code
), earlier AS (SELECT row_identity AS i, count(*) AS n FROM retirement_audit GROUP BY 1),
audit AS (
  SELECT i, n FROM earlier
  UNION ALL SELECT i, 1 FROM closed WHERE closed AND reason IS NOT NULL AND i NOT IN (SELECT i FROM earlier)
)
SELECT i AS row_identity, 'not_audited' AS issue, 0 AS audit_rows FROM closed WHERE closed AND i NOT IN (SELECT i FROM audit)
UNION ALL SELECT i, 'not_closed', n FROM audit JOIN closed USING (i) WHERE NOT closed
UNION ALL SELECT i, 'unknown_account', n FROM audit WHERE i NOT IN (SELECT i FROM closed)
UNION ALL SELECT i, 'repeated', n FROM audit WHERE n > 1
"""


_LOAN_REPORT = "SELECT status, loan_purpose, count(*) AS n, sum(loan_amount_cents) AS amount FROM {} x GROUP BY ALL"

LOAN_REPORT_ON_BOTH = f"""
SELECT coalesce(o.status, v.status) AS status, coalesce(o.loan_purpose, v.loan_purpose) AS loan_purpose,
       coalesce(o.n, 0) AS old_rows, coalesce(v.n, 0) AS view_rows,
       CAST(coalesce(o.amount, 0) AS BIGINT) AS old_amount_cents, CAST(coalesce(v.amount, 0) AS BIGINT) AS view_amount_cents,
       coalesce(o.n, 0) = coalesce(v.n, 0) AND coalesce(o.amount, 0) = coalesce(v.amount, 0) AS agrees
FROM ({_LOAN_REPORT.format('legacy_loan_application')}) o
FULL JOIN ({_LOAN_REPORT.format(f'({LOAN_VIEW_ROWS})')}) v
  ON o.status IS NOT DISTINCT FROM v.status AND o.loan_purpose IS NOT DISTINCT FROM v.loan_purpose
"""

BANK_CORE_SET_ASIDE = f"""
WITH c AS (
  SELECT customer_id AS id, CASE WHEN s.translated_value IS NULL THEN 'untranslatable' END AS cause
  FROM bank_customer LEFT JOIN {_version('customer_status', 1)} s ON CAST(status_enum_id AS VARCHAR) = s.code
), a AS (
  SELECT account_id AS id, CASE WHEN account_type IS NULL OR status IS NULL THEN 'untranslatable' WHEN c.id IS NULL THEN 'parent_absent'
                                WHEN c.cause IS NOT NULL THEN 'parent_set_aside' END AS cause
  FROM ({ACCOUNT_COPY_TRANSLATED}) x LEFT JOIN c ON x.customer_id = c.id
), t AS (
  SELECT DISTINCT transaction_id AS id, CASE WHEN y.translated_value IS NULL THEN 'untranslatable' WHEN a.id IS NULL THEN 'parent_absent'
                                             WHEN a.cause IS NOT NULL THEN 'parent_set_aside' END AS cause
  FROM bank_transaction b LEFT JOIN {_version('transaction_type', 2)} y ON CAST(b.transaction_type_enum_id AS VARCHAR) = y.code
  LEFT JOIN a ON b.account_id = a.id
)
SELECT 'bank_customer' AS source_table, id, cause FROM c WHERE cause IS NOT NULL
UNION ALL SELECT 'bank_account', id, cause FROM a WHERE cause IS NOT NULL
UNION ALL SELECT 'bank_transaction', id, cause FROM t WHERE cause IS NOT NULL
"""

TRANSLATION_DRAFTS = """
WITH used AS (
  SELECT 'customer_status' AS translation_table, 'CustomerStatus' AS domain, CAST(status_enum_id AS VARCHAR) AS code FROM bank_customer
  UNION SELECT 'account_status', 'AccountStatus', CAST(status_enum_id AS VARCHAR) FROM bank_account
  UNION SELECT 'account_type', 'AccountType', CAST(account_type_enum_id AS VARCHAR) FROM bank_account
  UNION SELECT 'closure_reason', 'ClosureReason', CAST(closure_reason_enum_id AS VARCHAR) FROM bank_account
  UNION SELECT 'transaction_type', 'TransactionType', CAST(transaction_type_enum_id AS VARCHAR) FROM bank_transaction
), latest AS (SELECT translation_table, max(version) AS version FROM code_translation GROUP BY 1),
kept AS (
  SELECT translation_table, code, arg_max(translated_value, entry_id) AS translated_value
  FROM code_translation JOIN latest USING (translation_table, version) WHERE translated_value IS NOT NULL GROUP BY ALL
), added AS (
  SELECT translation_table, code, value AS translated_value
  FROM used JOIN enum_code e ON e.domain = used.domain AND CAST(e.enum_id AS VARCHAR) = code
  WHERE NOT EXISTS (FROM kept k WHERE k.translation_table = used.translation_table AND k.code = used.code)
)
SELECT translation_table, version + 1 AS version, code, translated_value, origin
FROM (SELECT *, 'kept' AS origin FROM kept WHERE translation_table IN (SELECT translation_table FROM added)
      UNION ALL SELECT *, 'added' FROM added) x JOIN latest USING (translation_table)
"""

_AS_TEXT = "SELECT application_id, CAST(COLUMNS(* EXCLUDE (application_id)) AS VARCHAR) FROM {}"
_UNPIVOTED = "SELECT application_id, {!r} AS t, c, v FROM (UNPIVOT (" + _AS_TEXT + ") ON COLUMNS(* EXCLUDE (application_id)) INTO NAME c VALUE v) u"

LOAN_COLUMN_SUGGESTIONS = f"""
WITH applications AS (
  SELECT a.* REPLACE (s.translated_value AS status_code) FROM loan_application a LEFT JOIN {_version('loan_status', 2)} s ON a.status_code = s.code
), collateral AS (SELECT * EXCLUDE (collateral_id) FROM loan_collateral),
old AS ({_UNPIVOTED.format('old', 'legacy_loan_application')}),
new AS ({_UNPIVOTED.format('loan_application', 'applications')} UNION ALL {_UNPIVOTED.format('loan_applicant', 'loan_applicant')}
        UNION ALL {_UNPIVOTED.format('loan_collateral', 'collateral')}),
held AS (SELECT application_id, 'loan_application' AS t FROM loan_application UNION SELECT application_id, 'loan_applicant' FROM loan_applicant
         UNION SELECT application_id, 'loan_collateral' FROM loan_collateral),
agreeing AS (
  SELECT old.c AS legacy_column, new.t, new.c, count(DISTINCT old.application_id) AS n
  FROM old JOIN new ON old.application_id = new.application_id AND old.v = new.v GROUP BY ALL
), best AS (SELECT * FROM agreeing QUALIFY row_number() OVER (PARTITION BY legacy_column ORDER BY n DESC, t, c) = 1),
compared AS (SELECT old.c AS legacy_column, held.t, count(*) AS n FROM old JOIN held USING (application_id) GROUP BY ALL)
SELECT l.column_name AS legacy_column, best.t AS source_table, best.c AS source_column, coalesce(best.n, 0) AS agreeing, coalesce(compared.n, 0) AS compared
FROM (DESCRIBE legacy_loan_application) l LEFT JOIN best ON best.legacy_column = l.column_name
LEFT JOIN compared ON compared.legacy_column = best.legacy_column AND compared.t = best.t
WHERE l.column_name <> 'application_id'
"""

_LOAN_VIEW_V2 = LOAN_VIEW_ROWS.replace("version = 1", "version = 2")
# Old-only applications with the tables that lack them, and the code of their status.
_LOAN_REPAIR_PLAN = f"""
SELECT *, lacks_application AND status_code IS NULL AS no_code FROM (SELECT o.*, (SELECT min(code) FROM {_version('loan_status', 2)} s WHERE s.translated_value = o.status) AS status_code,
       application_id NOT IN (SELECT application_id FROM loan_application) AS lacks_application,
       application_id NOT IN (SELECT application_id FROM loan_applicant) AS lacks_applicant,
       application_id NOT IN (SELECT application_id FROM loan_collateral)
         AND (collateral_description IS NOT NULL OR collateral_value_cents IS NOT NULL OR collateral_type IS NOT NULL) AS lacks_collateral
FROM legacy_loan_application o
WHERE application_id IN ({_classes(_LOAN_VIEW_V2, LOAN_COMPARED)} SELECT application_id FROM cls WHERE klass = 'old_only')) x
"""
_LOAN_VIEW_REPAIRED = f"""
WITH plan AS ({_LOAN_REPAIR_PLAN}),
applications AS (FROM loan_application UNION ALL BY NAME
  SELECT application_id, loan_amount_cents, loan_purpose, interest_rate_bps, term_months, application_date, status_code, underwriter_name,
         underwriting_decision AS decision, underwriting_score AS score, document_ref_number FROM plan WHERE lacks_application AND NOT no_code),
applicants AS (FROM loan_applicant UNION ALL BY NAME
  SELECT application_id, applicant_first_name AS first_name, applicant_last_name AS last_name, applicant_ssn_last4 AS ssn_last4,
         applicant_email AS email, applicant_phone AS phone FROM plan WHERE lacks_applicant AND NOT no_code),
collateral AS (FROM loan_collateral UNION ALL BY NAME
  SELECT application_id, collateral_description AS description, collateral_value_cents AS value_cents, collateral_type
  FROM plan WHERE lacks_collateral AND NOT no_code)
""" + _LOAN_VIEW_V2.replace("FROM loan_application a", "FROM applications a").replace("JOIN loan_applicant p", "JOIN applicants p").replace(
    "JOIN loan_collateral c", "JOIN collateral c")

LOANS_REPAIRED = f"""
SELECT p.application_id,
       CASE WHEN no_code THEN '' ELSE concat_ws(',', CASE WHEN lacks_application THEN 'loan_application' END,
            CASE WHEN lacks_applicant THEN 'loan_applicant' END, CASE WHEN lacks_collateral THEN 'loan_collateral' END) END AS added,
       klass AS result
FROM ({_LOAN_REPAIR_PLAN}) p
JOIN ({_classes(_LOAN_VIEW_REPAIRED, LOAN_COMPARED)} SELECT application_id, klass FROM cls) k ON k.application_id = p.application_id
"""


def all_queries() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    return {
        "account_copy_execute": ACCOUNT_COPY_WRITTEN_ROWS,
        "account_copy_dry_run": ACCOUNT_COPY_DRY_RUN_COUNTS,
        "account_copy_execute_constraints": ACCOUNT_COPY_WITH_RULES,
        "account_quarantine_replay": ACCOUNT_SET_ASIDE_REPLAYED,
        "run_record_sample": ACCOUNT_COPY_RECORDED_SAMPLES,
        "target_reference_check": MISSING_PARENTS,
        "bank_core_copy": BANK_CORE_SET_ASIDE,
        "translation_next_version": TRANSLATION_DRAFTS,
        "mapping_suggestion": LOAN_COLUMN_SUGGESTIONS,
        "loan_missing_repair": LOANS_REPAIRED,
        "transaction_copy_resume": TRANSACTION_DESTINATIONS,
        "retirement_audit_check": AUDIT_ISSUES,
        "retirement_stream_batches": "SELECT considered, written, duplicates, untranslatable FROM (" + ACCOUNT_RETIREMENT_COUNTS + ") x",
        "transaction_copy_execute": TRANSACTION_COPY_WRITTEN_ROWS,
        "transaction_copy_stream": TRANSACTION_COPY_WRITTEN_ROWS,
        "customer_copy_execute": CUSTOMER_COPY_WRITTEN_ROWS,
        "summary_view_copy": SUMMARY_COPY_WRITTEN_ROWS,
        "copy_last_link_wins": CUSTOMER_CONTACT_LAST_LINK,
        "copy_quarantine_rows": ACCOUNT_COPY_SET_ASIDE_ROWS,
        "copy_counters": TRANSACTION_COPY_COUNTS,
        "copy_sample": ACCOUNT_COPY_FIRST_FIVE,
        "write_constraint_check": ACCOUNT_BATCH_CONSTRAINT_VIOLATIONS,
        "copy_dry_run_absent_column": ACCOUNT_COPY_ABSENT_TIER,
        "transaction_quarantine_by_account": TRANSACTION_SET_ASIDE_BY_ACCOUNT,
        "code_coverage_profile": CODE_COVERAGE,
        "enum_domain_extract": ENUM_DOMAIN_ENTRIES,
        "translation_latest_version": TRANSLATION_LATEST,
        "translation_entry_check": TRANSLATION_PROBLEMS,
        "account_summary_view": ACCOUNT_SUMMARY_ROWS,
        "view_single_table": BRANCH_LEGACY_SHAPE,
        "view_transaction_chain": TRANSACTION_CHAIN_ROWS,
        "view_left_reversed": APPLICATION_COLLATERAL_LEFT,
        "view_enum_case": APPLICATION_STATUS_TRANSLATED,
        "view_raw_expression": APPLICANT_RAW_EXPRESSIONS,
        "view_cast_truncate": APPLICATION_SIZED_TEXT,
        "view_retired_column": LOAN_VIEW_RETIRED_ROWS,
        "loan_view_deploy": LOAN_VIEW_ROWS,
        "loan_view_preview": LOAN_VIEW_FIRST_FIVE,
        "loan_reconcile": LOAN_RECONCILE_COUNTS,
        "loan_reconcile_screened": LOAN_RECONCILE_COUNTS,
        "loan_split_roundtrip": "SELECT * FROM legacy_loan_application",
        "loan_report_on_view": LOAN_REPORT_ON_BOTH,
        "recon_hash_screen": _counts(LOAN_VIEW_ROWS, LOAN_COMPARED),
        "recon_column_subset": LOAN_RECONCILE_SUBSET_COUNTS,
        "recon_retired_exemption": LOAN_RECONCILE_RETIRED_COUNTS,
        "recon_one_sided": LOAN_ONE_SIDED_IDS,
        "recon_inflation": LOAN_INFLATED_IDS,
        "recon_mismatch_by_column": LOAN_MISMATCH_BY_COLUMN,
        "recon_null_identity": CUSTOMER_EMAIL_RECONCILE_COUNTS,
        "account_transaction_inflation": ACCOUNT_TRANSACTION_INFLATION_COUNTS,
        "copy_then_reconcile": COPY_THEN_RECONCILE_COUNTS,
        "retirement_counters": ACCOUNT_RETIREMENT_COUNTS,
        "account_retirement_dry_run": ACCOUNT_RETIREMENT_DRY_RUN_COUNTS,
        "retirement_rerun": ACCOUNT_RETIREMENT_SECOND_RUN_COUNTS,
        "customer_retirement_dry_run": CUSTOMER_RETIREMENT_DRY_RUN_COUNTS,
    }
