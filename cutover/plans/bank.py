"""The bank migration: accounts, customers and transactions copied into the new core.

The legacy core stores enum codes as integers; the new core stores their translated text. Each
copy job pins the translation versions it uses; rows whose codes do not translate are set aside
with the names of the failing columns, never written with a guess. Closed accounts and
customers are recorded in the append-only retirement audit table. Each entry point takes
``(spark, base_dir)``, ``base_dir`` holding one Parquet file per table.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.text import text_in
from cutover.operators import commits, compat, enums, recon, runs
from cutover.operators.copy import CopyPlan, DriftError, WriteRuleError, WriteRules, constraint_violations, missing_columns, plan_copy
from cutover.operators.references import audit_issues, missing_parents
from cutover.operators.retire import AuditLog, RetirementSpec, execute_retirement, plan_retirement
from cutover.plans.specs import ColumnLink, ColumnMapping, JoinEdge, LegacyColumn, TranslationRef, ViewDefinition
from cutover.sources.tables import read_table
from cutover.sources.workspace import Workspace, new_run_id, utc_now

ACCOUNT_TYPE_V1 = TranslationRef("account_type", 1)
ACCOUNT_STATUS_V1 = TranslationRef("account_status", 1)
ACCOUNT_STATUS_V2 = TranslationRef("account_status", 2)
TRANSACTION_TYPE_V2 = TranslationRef("transaction_type", 2)
CUSTOMER_STATUS_V1 = TranslationRef("customer_status", 1)
CLOSURE_REASON_V1 = TranslationRef("closure_reason", 1)
CLOSURE_REASON_V2 = TranslationRef("closure_reason", 2)


@dataclass(frozen=True)
class CopyJob:
    """A mapped copy: source relation, links, and the target's columns and write rules."""

    name: str
    links: tuple[ColumnLink, ...]
    target_columns: tuple[str, ...]
    primary_key: tuple[str, ...] = ("id",)
    not_null: tuple[str, ...] = ()

    def translation_refs(self) -> list[TranslationRef]:
        return list(dict.fromkeys(link.translation for link in self.links if link.translation))

    def rules(self) -> WriteRules:
        return WriteRules(self.primary_key, self.not_null)

    def with_versions(self, versions: dict[str, int]) -> CopyJob:
        """The same job with other versions of its translation tables."""
        return replace(self, links=tuple(
            replace(link, translation=TranslationRef(link.translation.table, versions[link.translation.table]))
            if link.translation and link.translation.table in versions else link for link in self.links
        ))


ACCOUNT_COPY = CopyJob(
    "account_copy",
    (
        ColumnLink("account_id", "id"),
        ColumnLink("customer_id", "customer_id"),
        ColumnLink("account_type_enum_id", "account_type", ACCOUNT_TYPE_V1),
        ColumnLink("status_enum_id", "status", ACCOUNT_STATUS_V1),
        ColumnLink("balance_cents", "balance_cents"),
    ),
    ("id", "customer_id", "account_type", "status", "balance_cents"),
    not_null=("customer_id", "status", "balance_cents"),
)
TRANSACTION_COPY = CopyJob(
    "transaction_copy",
    (
        ColumnLink("transaction_id", "id"),
        ColumnLink("account_id", "account_id"),
        ColumnLink("transaction_type_enum_id", "transaction_type", TRANSACTION_TYPE_V2),
        ColumnLink("amount_cents", "amount_cents"),
        ColumnLink("transaction_date", "transaction_date"),
        ColumnLink("posted_at", "posted_at"),
    ),
    ("id", "account_id", "transaction_type", "amount_cents", "transaction_date", "posted_at"),
    primary_key=(),
)
CUSTOMER_COPY = CopyJob(
    "customer_copy",
    (
        ColumnLink("customer_id", "id"),
        ColumnLink("full_name", "display_name"),
        ColumnLink("email", "email_address"),
        ColumnLink("status_enum_id", "status", CUSTOMER_STATUS_V1),
        ColumnLink("signup_date", "created_at"),
    ),
    ("id", "display_name", "email_address", "status", "created_at"),
)
SUMMARY_COPY = CopyJob(
    "summary_copy",
    (
        ColumnLink("account_id", "id"),
        ColumnLink("full_name", "display_name"),
        ColumnLink("branch_name", "branch_name"),
        ColumnLink("account_status_enum_id", "status", ACCOUNT_STATUS_V2),
    ),
    ("id", "display_name", "branch_name", "status"),
)

ACCOUNT_RETIREMENT = RetirementSpec(
    identity="account_id",
    status="status_enum_id",
    retired_codes=("202",),
    reason="closure_reason_enum_id",
    reason_translation=CLOSURE_REASON_V1,
    mapping_version="account-retire-v4",
    order_by=("account_id",),
)
CUSTOMER_RETIREMENT = RetirementSpec(
    identity="customer_id",
    status="customer_status_enum_id",
    retired_codes=("102",),
    reason="closure_reason_enum_id",
    reason_translation=CLOSURE_REASON_V2,
    mapping_version="customer-retire-v1",
    order_by=("account_id",),
)

# Translation versions each job of this migration names.
JOB_TRANSLATIONS = (
    ("account copy", ACCOUNT_TYPE_V1),
    ("account copy", ACCOUNT_STATUS_V1),
    ("transaction copy", TRANSACTION_TYPE_V2),
    ("customer copy", CUSTOMER_STATUS_V1),
    ("summary copy", ACCOUNT_STATUS_V2),
    ("account retirement", CLOSURE_REASON_V1),
    ("customer retirement", CLOSURE_REASON_V2),
    ("loan view", TranslationRef("loan_status", 1)),
)


def translation_references(spark: SparkSession) -> DataFrame:
    """``(job, translation_table, version)`` for every translation version a job names."""
    rows = [(job, ref.table, ref.version) for job, ref in JOB_TRANSLATIONS]
    return spark.createDataFrame(rows, "job string, translation_table string, version int")


def _translations(spark: SparkSession, base_dir: str, refs) -> dict[TranslationRef, DataFrame]:
    return enums.load_translations(read_table(spark, base_dir, "code_translation"), list(dict.fromkeys(refs))) if refs else {}


def account_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with their owner and the owner's branch, read like one legacy table."""
    return compat.build_view(
        {t: read_table(spark, base_dir, t) for t in ("bank_account", "bank_customer", "branch")},
        ACCOUNT_SUMMARY_VIEW,
    )


SOURCES = {
    "account_copy": lambda spark, base: read_table(spark, base, "bank_account"),
    "transaction_copy": lambda spark, base: read_table(spark, base, "bank_transaction"),
    "customer_copy": lambda spark, base: read_table(spark, base, "bank_customer"),
    "summary_copy": account_summary,
}


def copy_plan(spark: SparkSession, base_dir: str, job: CopyJob, *, links=None, absent_as_null: bool = False,
              once_by: str | None = None) -> CopyPlan:
    """The translated frame of a copy job (nothing is written). Rows equal in ``once_by`` are copies of one row and count once."""
    links = list(links or job.links)
    source = SOURCES[job.name](spark, base_dir)
    if once_by:
        source = source.select(*dict.fromkeys(link.source for link in links)).dropDuplicates([once_by])
    refs = list(dict.fromkeys(link.translation for link in links if link.translation))
    return plan_copy(source, links, _translations(spark, base_dir, refs), absent_as_null=absent_as_null)


def target_columns(spark: SparkSession, ws: Workspace, job: CopyJob, live: commits.Live | None = None) -> list[str]:
    """Columns of the job's live target table; a target that does not exist yet is created with the job's columns."""
    return commits.target_columns(spark, ws, job.name, live) or list(job.target_columns)


def run_copy(spark: SparkSession, base_dir: str, ws: Workspace, job: CopyJob, *, mode: str = "execute", enforce: bool = False,
             source: DataFrame | None = None) -> DataFrame:
    """Run a copy job as ``execute`` or ``dry_run`` and append its run record, with a sample of five rows.

    Execute first checks that every linked column exists in the live source and target (no row
    is read otherwise). Then it publishes target rows, set-aside rows and record in one commit and returns the target rows.
    A copy that runs again replaces the rows of the run before, and only when it succeeds. With ``enforce`` the target's NOT NULL
    and key rules are checked before the commit; one bad row makes the run fail. ``source`` stands in for the job's own. A dry run writes no target rows and
    returns its counters.
    """
    started, run_id = utc_now(), new_run_id(job.name)
    source = SOURCES[job.name](spark, base_dir) if source is None else source
    if mode == "execute":
        live = commits.live_runs(spark, ws, job.name)
        missing = missing_columns(list(job.links), source.columns, target_columns(spark, ws, job, live))
        if missing:
            raise DriftError(job.name, missing)
    plan = plan_copy(source, list(job.links), _translations(spark, base_dir, job.translation_refs()),
                     absent_as_null=mode != "execute")
    if mode == "execute":
        done = commits.execute_copy(spark, ws, job.name, plan, run_id, started, live=live,
                                    rules=job.rules() if enforce and job.rules().required() else None)
        return commits.target_rows(spark, ws, job.name, plan.written().schema, replace(live, target=[done["folder"]]))
    row = plan.counters().first()
    runs.append_records(spark, ws, runs.RUNS, run_id, [runs.run_record(
        run_id, job.name, mode, started, outcome=row["outcome"], rows_read=row["rows_read"], rows_written=0,
        rows_flagged=row["rows_flagged"], sample=plan.sample(commits.SAMPLE_ROWS),
    )])
    recorded = runs.read_records(spark, ws, runs.RUNS).where(F.col("run_id") == run_id)
    return recorded.select(
        "mode", "rows_read", (F.col("rows_read") - F.col("rows_flagged")).alias("rows_would_write"),
        "rows_flagged", "rows_written", "outcome",
    )


def replay_set_aside(spark: SparkSession, base_dir: str, ws: Workspace, job: CopyJob, versions: dict[str, int]) -> DataFrame:
    """Copy the rows that a job has set aside again, with other translation versions; return the rows that this adds.

    Rows that now translate join the target and leave the set-aside rows in one commit; the others stay set aside. Rows that are
    in the target already keep their values.
    """
    started, run_id = utc_now(), new_run_id(f"{job.name}_replay")
    live = commits.live_runs(spark, ws, job.name)
    source = commits.set_aside_rows(spark, ws, job.name, copy_plan(spark, base_dir, job), live).drop("untranslatable_columns")
    job = job.with_versions(versions)
    plan = plan_copy(source, list(job.links), _translations(spark, base_dir, job.translation_refs()))
    done = commits.execute_copy(spark, ws, job.name, plan, run_id, started, mode="replay", replaces=commits.SET_ASIDE, live=live)
    return commits.target_rows(spark, ws, job.name, plan.written().schema, replace(live, target=[done["folder"]]))


def catch_up(spark: SparkSession, base_dir: str, ws: Workspace, job: CopyJob, source: DataFrame | None = None) -> DataFrame:
    """Bring a job's target up to date with its source as it is now, writing only what changed; return the touched rows."""
    started, run_id = utc_now(), new_run_id(f"{job.name}_catch_up")
    source = SOURCES[job.name](spark, base_dir) if source is None else source
    missing = missing_columns(list(job.links), source.columns, target_columns(spark, ws, job))
    if missing:
        raise DriftError(job.name, missing)
    plan = plan_copy(source, list(job.links), _translations(spark, base_dir, job.translation_refs()))
    return commits.execute_catch_up(spark, ws, job.name, plan, job.primary_key[0], run_id, started)


def account_copy_execute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy every account, translating type (v1) and status (v1); return the written rows."""
    return run_copy(spark, base_dir, Workspace.isolated(spark, "account_copy"), ACCOUNT_COPY)


def account_copy_execute_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy accounts into a target with NOT NULL and key rules; the run's record, also when the rules refuse it."""
    ws = Workspace.isolated(spark, "account_copy")
    with suppress(WriteRuleError):
        run_copy(spark, base_dir, ws, ACCOUNT_COPY, enforce=True)
    return runs.read_records(spark, ws, runs.RUNS).select(
        "rows_read", "rows_flagged", "rows_violating", "rows_written", "outcome", "error_code"
    )


def account_quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy accounts, then replay those set aside with version 3 of both translations; return the rows added."""
    ws = Workspace.isolated(spark, "account_copy")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY)
    return replay_set_aside(spark, base_dir, ws, ACCOUNT_COPY, {"account_type": 3, "account_status": 3})


def run_record_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the account copy dry and for real, and read both run records with their five sample rows."""
    ws = Workspace.isolated(spark, "account_copy")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY, mode="dry_run")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY)
    records = runs.read_records(spark, ws, runs.RUNS).select("*", F.posexplode("sample").alias("place", "entry"))
    return records.select(
        "mode", (F.col("place") + 1).alias("position"), "outcome", "rows_read", "rows_written", "rows_flagged",
        F.col("entry.source")["account_id"].cast("bigint").alias("account_id"),
        *[F.col("entry.target")[name].alias(name) for name in ("account_type", "status")], "entry.untranslatable_columns",
    )


def account_copy_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the account copy dry, for real, and again after a retirement; list its executes from their records, newest first."""
    ws = Workspace.isolated(spark, "run_history")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY, mode="dry_run")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY)
    run_retirement(spark, base_dir, ws, "account_retirement")
    run_copy(spark, base_dir, ws, ACCOUNT_COPY)
    return runs.run_history(runs.read_records(spark, ws, runs.RUNS), ACCOUNT_COPY.name, "execute")


def transaction_copy_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start the transaction copy, stop it before its commit, start it again; return what is written and set aside.

    The rows that the stopped run has stored are in no result: readers follow finished runs only.
    """
    ws = Workspace.isolated(spark, "transaction_copy")
    plan = copy_plan(spark, base_dir, TRANSACTION_COPY)
    commits.stage_copy(plan, ws, TRANSACTION_COPY.name, new_run_id("stopped"))
    written = run_copy(spark, base_dir, ws, TRANSACTION_COPY)
    aside = commits.set_aside_rows(spark, ws, TRANSACTION_COPY.name, plan)
    return written.select("id", "account_id", "transaction_type", "amount_cents", F.lit("target").alias("destination")).union(
        aside.select("transaction_id", "account_id", F.lit(None).cast("string"), "amount_cents", F.lit("set_aside"))
    )


def account_copy_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the account copy would write and flag, writing no target rows."""
    return run_copy(spark, base_dir, Workspace.isolated(spark, "account_copy"), ACCOUNT_COPY, mode="dry_run")


def transaction_copy_execute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy all posted transactions, translating the type (v2); return the written rows."""
    return run_copy(spark, base_dir, Workspace.isolated(spark, "transaction_copy"), TRANSACTION_COPY)


def customer_copy_execute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy customers, translating their status (v1); return the written rows."""
    return run_copy(spark, base_dir, Workspace.isolated(spark, "customer_copy"), CUSTOMER_COPY)


def summary_view_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy from the account summary relation, translating account status (v2)."""
    return run_copy(spark, base_dir, Workspace.isolated(spark, "summary_copy"), SUMMARY_COPY)


def target_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy customers, accounts and transactions, then list the parents that written rows lack."""
    ws = Workspace.isolated(spark, "bank_copies")
    customers, accounts, transactions = (run_copy(spark, base_dir, ws, job) for job in (CUSTOMER_COPY, ACCOUNT_COPY, TRANSACTION_COPY))
    relations = {
        "account_customer": missing_parents(accounts, "customer_id", customers.select("id"),
                                            read_table(spark, base_dir, "bank_customer").select("customer_id")),
        "transaction_account": missing_parents(transactions, "account_id", accounts.select("id"),
                                               read_table(spark, base_dir, "bank_account").select("account_id")),
    }
    return reduce(DataFrame.unionByName, [found.select(F.lit(name).alias("relation"), "*") for name, found in relations.items()])


def copy_last_link_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers copied with two links to ``contact``: the later one (email) supplies the value."""
    links = [ColumnLink("customer_id", "id"), ColumnLink("full_name", "contact"), ColumnLink("email", "contact")]
    return plan_copy(read_table(spark, base_dir, "bank_customer"), links, {}).written()


def copy_quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account rows the copy sets aside, with the source columns that did not translate."""
    aside = copy_plan(spark, base_dir, ACCOUNT_COPY).set_aside()
    return aside.select(
        "account_id",
        F.col("account_type_enum_id").alias("account_type_code"),
        F.col("status_enum_id").alias("status_code"),
        "untranslatable_columns",
    )


def customer_quarantine_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer rows the copy sets aside, with the source columns that did not translate."""
    aside = copy_plan(spark, base_dir, CUSTOMER_COPY).set_aside()
    return aside.select("customer_id", F.col("status_enum_id").alias("status_code"), "untranslatable_columns")


def copy_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, written and flagged by the transaction copy, and the run outcome."""
    return copy_plan(spark, base_dir, TRANSACTION_COPY).counters()


def copy_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five smallest account ids with their translated form and flags, as a run's sample."""
    preview = copy_plan(spark, base_dir, ACCOUNT_COPY).preview()
    return preview.orderBy("source_account_id").limit(5).select(
        F.col("source_account_id").alias("account_id"), "account_type", "status", "untranslatable_columns"
    )


def copy_dry_run_absent_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run with a link to a column the source lacks: it reads as NULL (an execute refuses)."""
    links = [
        ColumnLink("account_id", "id"),
        ColumnLink("legacy_tier", "tier"),
        ColumnLink("status_enum_id", "status", ACCOUNT_STATUS_V1),
    ]
    preview = copy_plan(spark, base_dir, ACCOUNT_COPY, links=links, absent_as_null=True).preview()
    return preview.select("id", F.col("tier").cast("string").alias("tier"), "status", "flagged")


def write_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the account copy's batch that the target's NOT NULL and key rules would reject."""
    batch = copy_plan(spark, base_dir, ACCOUNT_COPY).written()
    return constraint_violations(batch, list(ACCOUNT_COPY.primary_key), list(ACCOUNT_COPY.not_null))


def transaction_quarantine_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account with set-aside transactions: its rows, flagged rows, NULL and distinct bad codes.

    Grouped by account with partial aggregation, so the hot clearing account is combined before
    the shuffle; the distinct count runs as Spark's two-level distinct aggregation.
    """
    plan = copy_plan(spark, base_dir, TRANSACTION_COPY)
    code = F.col("__source")["transaction_type_enum_id"]
    flagged = plan.flagged()
    per_account = plan.frame.groupBy(F.col("__source")["account_id"].alias("account_id")).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(flagged).alias("rows_flagged"),
        F.count_if(flagged & code.isNull()).alias("null_codes"),
        F.count_distinct(F.when(flagged, code)).alias("distinct_bad_codes"),
    )
    return per_account.where(F.col("rows_flagged") > 0)


def code_coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per code value of every coded column, and whether each translates."""
    pairs = [
        ("bank_account", "status_enum_id", ACCOUNT_STATUS_V1),
        ("bank_account", "account_type_enum_id", ACCOUNT_TYPE_V1),
        ("bank_customer", "status_enum_id", CUSTOMER_STATUS_V1),
        ("bank_transaction", "transaction_type_enum_id", TRANSACTION_TYPE_V2),
    ]
    translations = _translations(spark, base_dir, [p[2] for p in pairs])
    out = None
    for table, column, ref in pairs:
        values = read_table(spark, base_dir, table).select(F.col(column).alias("code"))
        part = enums.coverage_profile(values, translations[ref], f"{table}.{column}")
        out = part if out is None else out.unionByName(part)
    return out


def enum_domain_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy shared enum table as translation entries, one translation table per domain."""
    return enums.domain_entries(read_table(spark, base_dir, "enum_code"))


def translation_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version, next version number and current entry count per translation table."""
    return enums.latest_versions(read_table(spark, base_dir, "code_translation"))


def translation_entry_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Translation versions with missing codes, missing values or repeated codes."""
    return enums.entry_problems(read_table(spark, base_dir, "code_translation"))


# Retirement ---------------------------------------------------------------------------------

def customer_retirement_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts joined to their owners: a customer repeats once per account."""
    accounts = read_table(spark, base_dir, "bank_account").select("account_id", "customer_id", "closure_reason_enum_id")
    customers = read_table(spark, base_dir, "bank_customer").select(
        "customer_id", F.col("status_enum_id").alias("customer_status_enum_id")
    )
    return accounts.join(customers, "customer_id")


RETIREMENT_SOURCES = {
    "account_retirement": (ACCOUNT_RETIREMENT, lambda spark, base: read_table(spark, base, "bank_account")),
    "customer_retirement": (CUSTOMER_RETIREMENT, customer_retirement_source),
}


def audit_log(spark: SparkSession, base_dir: str, ws: Workspace) -> AuditLog:
    """The legacy audit rows plus this workspace's appended audit batches."""
    return AuditLog(read_table(spark, base_dir, "retirement_audit"), ws.table("retirement_audit"))


def run_retirement(spark: SparkSession, base_dir: str, ws: Workspace, job: str, *, mode: str = "execute",
                   source: DataFrame | None = None, audited: DataFrame | None = None) -> dict:
    """Run a retirement job and append its run record; return the run's counts.

    Execute appends the audit rows of this run as one batch; a dry run appends nothing. ``source`` and ``audited``
    stand in for the job's own source and for the audit rows of earlier tools.
    """
    spec, source_of = RETIREMENT_SOURCES[job]
    started, run_id = utc_now(), new_run_id(job)
    entries = enums.load_translation(read_table(spark, base_dir, "code_translation"), spec.reason_translation)
    audit = audit_log(spark, base_dir, ws)
    if audited is not None:
        audit = replace(audit, seed=audited)
    source = source_of(spark, base_dir) if source is None else source
    if mode == "execute":
        done = execute_retirement(spark, source, spec, entries, audit, started, run_id)
        counts = {"considered": done.considered, "retirement_records_written": done.written,
                  "duplicates": done.duplicates, "untranslatable": done.untranslatable,
                  "null_identity": done.null_identity}
    else:
        row = plan_retirement(source, spec, audit.identities(spark), entries).dry_run_counts().first()
        counts = {"considered": row["considered"], "retirement_records_written": 0,
                  "duplicates": row["duplicates"], "untranslatable": row["untranslatable"],
                  "rows_written": row["would_write"]}
    runs.append_records(spark, ws, runs.RUNS, run_id, [
        runs.run_record(run_id, job, mode, started, outcome="completed", **counts)
    ])
    return {"run_id": run_id, **counts}


def drift_report(spark: SparkSession, executes: dict[str, Callable[[], tuple[str, int]]]) -> DataFrame:
    """Run each execute, which gives its outcome and written rows; one row each, with the columns that made it refuse."""
    rows = []
    for job, execute in executes.items():
        missing, error = [], None
        try:
            outcome, written = execute()
        except DriftError as drift:
            outcome, written, missing, error = "failed", 0, drift.missing, "schema_mismatch"
        sides = [",".join(sorted(name for at, name in missing if at == side)) for side in ("source", "target")]
        rows.append((job, *sides, outcome, error, written))
    return spark.createDataFrame(rows, "job string, missing_source string, missing_target string, outcome string, "
                                       "error_code string, rows_written bigint")


def _audit_appended(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    return audit_log(spark, base_dir, ws).appended(spark)


def account_retirement_execute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record every closed account in the audit table; return the appended audit rows."""
    ws = Workspace.isolated(spark, "account_retirement")
    run_retirement(spark, base_dir, ws, "account_retirement")
    return _audit_appended(spark, base_dir, ws)


def retirement_audit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retire closed accounts, then list where the whole audit table and the accounts disagree."""
    ws = Workspace.isolated(spark, "account_retirement")
    run_retirement(spark, base_dir, ws, "account_retirement")
    identities = audit_log(spark, base_dir, ws).identities(spark)
    accounts = read_table(spark, base_dir, "bank_account")
    retired = text_in(F.col(ACCOUNT_RETIREMENT.status), accounts.schema[ACCOUNT_RETIREMENT.status].dataType, list(ACCOUNT_RETIREMENT.retired_codes))
    return audit_issues(identities, accounts, ACCOUNT_RETIREMENT.identity, retired)


def customer_retirement_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retire closed customers from the account-customer join, each customer at most once."""
    ws = Workspace.isolated(spark, "customer_retirement")
    run_retirement(spark, base_dir, ws, "customer_retirement")
    return runs.utc_instants(_audit_appended(spark, base_dir, ws))


def _run_counts(spark: SparkSession, ws: Workspace, run_id: str) -> DataFrame:
    return runs.read_records(spark, ws, runs.RUNS).where(F.col("run_id") == run_id)


def account_retirement_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts an account retirement execute would produce; appends nothing to the audit table."""
    ws = Workspace.isolated(spark, "account_retirement")
    done = run_retirement(spark, base_dir, ws, "account_retirement", mode="dry_run")
    return _run_counts(spark, ws, done["run_id"]).select(
        "mode", "considered", F.col("rows_written").alias("would_write"), "duplicates", "untranslatable"
    )


def customer_retirement_dry_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry-run counts of the customer retirement; repeats within the run are not recognised."""
    ws = Workspace.isolated(spark, "customer_retirement")
    done = run_retirement(spark, base_dir, ws, "customer_retirement", mode="dry_run")
    return _run_counts(spark, ws, done["run_id"]).select(
        "considered", F.col("rows_written").alias("would_write"), "duplicates", "untranslatable"
    )


def retirement_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of one account retirement execute, null identities included."""
    ws = Workspace.isolated(spark, "account_retirement")
    done = run_retirement(spark, base_dir, ws, "account_retirement")
    return _run_counts(spark, ws, done["run_id"]).select(
        "considered", F.col("retirement_records_written").alias("written"), "duplicates", "untranslatable",
        "null_identity",
    )


def retirement_rerun(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the account retirement twice; the second run's counts (it appends nothing)."""
    ws = Workspace.isolated(spark, "account_retirement")
    run_retirement(spark, base_dir, ws, "account_retirement")
    second = run_retirement(spark, base_dir, ws, "account_retirement")
    return _run_counts(spark, ws, second["run_id"]).select(
        "considered", F.col("retirement_records_written").alias("written"), "duplicates", "untranslatable"
    )


# Views over the bank tables -----------------------------------------------------------------

def _col(name: str, sql_type: str) -> LegacyColumn:
    return LegacyColumn(name, sql_type)


ACCOUNT_SUMMARY_VIEW = ViewDefinition(
    "bank_customer_account_summary",
    "legacy_account_summary",
    (
        _col("account_id", "BIGINT"), _col("customer_id", "BIGINT"), _col("full_name", "NVARCHAR(MAX)"),
        _col("email", "NVARCHAR(MAX)"), _col("branch_id", "INT"), _col("branch_name", "NVARCHAR(MAX)"),
        _col("branch_city", "NVARCHAR(MAX)"), _col("account_type_enum_id", "INT"),
        _col("account_status_enum_id", "INT"), _col("balance_cents", "BIGINT"), _col("account_opened_date", "DATE"),
    ),
    (
        ColumnMapping("account_id", "bank_account", "account_id"),
        ColumnMapping("customer_id", "bank_account", "customer_id"),
        ColumnMapping("full_name", "bank_customer", "full_name"),
        ColumnMapping("email", "bank_customer", "email"),
        ColumnMapping("branch_id", "bank_customer", "branch_id"),
        ColumnMapping("branch_name", "branch", "branch_name"),
        ColumnMapping("branch_city", "branch", "branch_city"),
        ColumnMapping("account_type_enum_id", "bank_account", "account_type_enum_id"),
        ColumnMapping("account_status_enum_id", "bank_account", "status_enum_id"),
        ColumnMapping("balance_cents", "bank_account", "balance_cents"),
        ColumnMapping("account_opened_date", "bank_account", "opened_date"),
    ),
    (
        JoinEdge("bank_account", "customer_id", "bank_customer", "customer_id", "inner"),
        JoinEdge("bank_customer", "branch_id", "branch", "branch_id", "inner"),
    ),
)

BRANCH_VIEW = ViewDefinition(
    "legacy_branch_compat",
    "legacy_branch",
    (_col("branch_code", "BIGINT"), _col("branch_label", "NVARCHAR(MAX)"), _col("city", "NVARCHAR(MAX)"),
     _col("opened", "DATE")),
    (
        ColumnMapping("branch_code", "branch", "branch_id"),
        ColumnMapping("branch_label", "branch", "branch_name"),
        ColumnMapping("city", "branch", "branch_city"),
        ColumnMapping("opened", "branch", "opened_date"),
    ),
)

TRANSACTION_CHAIN_VIEW = ViewDefinition(
    "legacy_transaction_wide_compat",
    "legacy_transaction_wide",
    (
        _col("transaction_id", "BIGINT"), _col("account_id", "BIGINT"), _col("amount_cents", "BIGINT"),
        _col("transaction_date", "DATE"), _col("customer_name", "NVARCHAR(MAX)"),
        _col("branch_name", "NVARCHAR(MAX)"), _col("branch_city", "NVARCHAR(MAX)"),
    ),
    (
        ColumnMapping("transaction_id", "bank_transaction", "transaction_id"),
        ColumnMapping("account_id", "bank_transaction", "account_id"),
        ColumnMapping("amount_cents", "bank_transaction", "amount_cents"),
        ColumnMapping("transaction_date", "bank_transaction", "transaction_date"),
        ColumnMapping("customer_name", "bank_customer", "full_name"),
        ColumnMapping("branch_name", "branch", "branch_name"),
        ColumnMapping("branch_city", "branch", "branch_city"),
    ),
    (
        JoinEdge("bank_transaction", "account_id", "bank_account", "account_id", "inner"),
        JoinEdge("bank_account", "customer_id", "bank_customer", "customer_id", "inner"),
        JoinEdge("bank_customer", "branch_id", "branch", "branch_id", "inner"),
    ),
)


def account_summary_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy account summary relation rebuilt from accounts, customers and branches."""
    return account_summary(spark, base_dir)


def view_single_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branches cast to the legacy branch shape; a single table, no join."""
    return compat.build_view({"branch": read_table(spark, base_dir, "branch")}, BRANCH_VIEW)


def view_transaction_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide legacy transaction shape over transaction, account, customer and branch."""
    tables = {t: read_table(spark, base_dir, t) for t in ("bank_transaction", "bank_account", "bank_customer", "branch")}
    return compat.build_view(tables, TRANSACTION_CHAIN_VIEW)


def recon_null_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers reconciled by email, NULL emails forming one identity on each side."""
    customers = read_table(spark, base_dir, "bank_customer")
    branches = read_table(spark, base_dir, "branch").select("branch_id")
    old = customers.select("email", "full_name")
    view = customers.join(branches, "branch_id").select("email", "full_name")
    return recon.reconcile(old, view, "email", ["full_name"]).counts().select(*recon.COUNT_COLUMNS)


def account_transaction_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts reconciled against a faulty view that left-joins transactions in.

    The view repeats each account once per transaction and carries only account columns, so it
    is reconciled from its pre-aggregated form: transactions are counted per account (partial
    counts before the shuffle, whatever the skew) and each account row stands for that many view
    rows. The result equals reconciling the joined rows one by one.
    """
    accounts = read_table(spark, base_dir, "bank_account").select("account_id", "status_enum_id", "balance_cents")
    per_account = read_table(spark, base_dir, "bank_transaction").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("__rows")
    )
    view = accounts.join(per_account, "account_id", "left").withColumn(
        "__weight", F.coalesce(F.col("__rows"), F.lit(1))
    )
    result = recon.reconcile(accounts, view, "account_id", ["status_enum_id", "balance_cents"], view_weight="__weight")
    k = F.col("klass")
    return result.frame.agg(
        F.count_if(k == recon.MATCHED).alias("rows_matched"),
        F.count_if(k == recon.INFLATED).alias("rows_inflated"),
        F.count_if(k == recon.OLD_ONLY).alias("rows_old_only"),
        F.count_if(k == recon.VIEW_ONLY).alias("rows_view_only"),
        F.max("n_view").alias("max_view_rows"),
        F.sum("n_view").alias("total_view_rows"),
    )


def copy_then_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the account copy, then reconcile the written target against the translated source.

    The old side is every account as translated (untranslatable values NULL), keyed by
    account_id; the view side is what the copy wrote, keyed by id. A reconciliation record is
    appended. A correct copy shows only its flagged rows as old-only.
    """
    ws = Workspace.isolated(spark, "copy_then_reconcile")
    written = run_copy(spark, base_dir, ws, ACCOUNT_COPY)
    translated = copy_plan(spark, base_dir, ACCOUNT_COPY).frame.select(
        F.col("__source")["account_id"].alias("account_id"), "customer_id", "account_type", "status", "balance_cents"
    )
    compare = ["customer_id", "account_type", "status", "balance_cents"]
    result = recon.reconcile(translated, written, "account_id", compare, view_identity="id")
    return record_reconciliation(spark, ws, "account_copy", result)


def record_reconciliation(spark: SparkSession, ws: Workspace, definition: str, result: recon.Reconciliation) -> DataFrame:
    """Append the record of a finished comparison, and return its counts from there."""
    row, run_id = result.counts().first(), new_run_id(f"{definition}_reconcile")
    runs.append_records(spark, ws, runs.RECONCILIATIONS, run_id, [{
        "run_id": run_id, "definition": definition, "version": 1, "identity_column": result.identity,
        "started_at": utc_now(), "outcome": "completed", **row.asDict(),
    }])
    return runs.read_records(spark, ws, runs.RECONCILIATIONS).where(F.col("run_id") == run_id).select(*recon.COUNT_COLUMNS)
