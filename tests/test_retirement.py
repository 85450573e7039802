"""Retirement classes against a row-by-row model of the rule, and idempotent reruns."""

import pytest
from pyspark.sql import functions as F

from cutover.operators import enums
from cutover.operators.copy import DriftError
from cutover.operators.retire import RetirementSpec, plan_retirement
from cutover.plans import bank
from cutover.plans.specs import TranslationRef
from cutover.sources.workspace import Workspace


def _model(rows, audited, entries):
    """Rows (identity, reason code, order) in read order: the classes a row-by-row run gives."""
    written, counts, out = set(), {"written": 0, "duplicate": 0, "untranslatable": 0, "null_identity": 0}, {}
    for ident, code, _ in sorted(rows, key=lambda r: (r[2], str(r[0]), str(r[1]))):
        if ident is None:
            counts["null_identity"] += 1
            continue
        text = str(ident)
        if text in audited or text in written:
            counts["duplicate"] += 1
        elif code is None or entries.get(str(code)) is None:
            counts["untranslatable"] += 1
        else:
            counts["written"] += 1
            written.add(text)
            out[text] = entries[str(code)]
    return counts, out


def test_repeats_within_a_run_are_written_once(spark):
    # Identities, statuses and reasons made up for the test, with repeats, NULLs and an audited id.
    rows = [
        (1, 9, None, 1), (1, 9, 70, 2), (1, 9, 71, 3),
        (2, 9, 99, 1), (2, 9, 70, 2),
        (3, 9, 70, 1),
        (4, 9, None, 1),
        (None, 9, 70, 1),
        (5, 1, 70, 1),
    ]
    source = spark.createDataFrame(rows, "ident bigint, status int, reason int, seq int")
    entries_df = spark.createDataFrame(
        [(1, "r", 1, "70", "Fraud"), (2, "r", 1, "71", "Other")],
        "entry_id bigint, translation_table string, version int, code string, translated_value string",
    )
    entries = enums.load_translation(entries_df, TranslationRef("r", 1))
    audit = spark.createDataFrame([("3",), (None,)], "row_identity string")
    spec = RetirementSpec("ident", "status", ("9",), "reason", TranslationRef("r", 1), "v1", ("seq",))
    plan = plan_retirement(source, spec, audit, entries)
    c = plan.counts().first().asDict()
    model_rows = [(r[0], r[2], r[3]) for r in rows if r[1] == 9]
    expected, written = _model(model_rows, {"3"}, {"70": "Fraud", "71": "Other"})
    assert c == {"considered": 8, "written": expected["written"], "duplicates": expected["duplicate"],
                 "untranslatable": expected["untranslatable"], "null_identity": expected["null_identity"]}
    got = {r["row_identity"]: r["retirement_reason"] for r in plan.audit_rows(None).collect()}
    assert got == written == {"1": "Fraud", "2": "Fraud"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_customer_retirement_matches_row_by_row_model(spark, request, which):
    base = request.getfixturevalue(which)
    source = bank.customer_retirement_source(spark, base).where(F.col("customer_status_enum_id") == 102)
    rows = [(r["customer_id"], r["closure_reason_enum_id"], r["account_id"]) for r in source.collect()]
    audited = {r[0] for r in spark.read.parquet(f"{base}/retirement_audit.parquet").select("row_identity").collect()}
    entries = {r["code"]: r["translated_value"] for r in spark.read.parquet(f"{base}/code_translation.parquet")
               .where("translation_table = 'closure_reason' AND version = 2").collect()}
    expected_counts, expected_rows = _model(rows, audited, entries)
    ws = Workspace.isolated(spark, "customer_retirement_test")
    done = bank.run_retirement(spark, base, ws, "customer_retirement")
    appended = bank.audit_log(spark, base, ws).appended(spark).collect()
    assert {r["row_identity"]: r["retirement_reason"] for r in appended} == expected_rows
    assert len(appended) == len(expected_rows)
    assert {"written": done["retirement_records_written"], "duplicate": done["duplicates"],
            "untranslatable": done["untranslatable"], "null_identity": done["null_identity"]} == expected_counts


def test_rows_are_grouped_before_they_are_shuffled(spark, sf001):
    accounts = spark.read.parquet(f"{sf001}/bank_account.parquet")
    entries = enums.load_translation(spark.read.parquet(f"{sf001}/code_translation.parquet"), bank.CLOSURE_REASON_V1)
    audit = spark.read.parquet(f"{sf001}/retirement_audit.parquet")
    plan = plan_retirement(accounts, bank.ACCOUNT_RETIREMENT, audit, entries).audit_rows(None)
    lines = plan._jdf.queryExecution().sparkPlan().toString().splitlines()
    source = next(i for i, line in enumerate(lines) if "account_id" in line and "FileScan" in line)
    above = [line for line in lines[:source] if "Join" in line or "partial_min" in line]
    assert "partial_min" in above[-1] or "partial_min" in above[-2], above


@pytest.mark.parametrize("changed", ["source", "audited"])
def test_missing_column_stops_a_retirement_before_it_writes(spark, sf001, changed):
    ws = Workspace.isolated(spark, "retirement_drift_test")
    table, column = {"source": ("bank_account", "closure_reason_enum_id"),
                     "audited": ("retirement_audit", "mapping_version")}[changed]
    lacking = spark.read.parquet(f"{sf001}/{table}.parquet").drop(column)
    with pytest.raises(DriftError, match=column):
        bank.run_retirement(spark, sf001, ws, "account_retirement", **{changed: lacking})
    assert bank.audit_log(spark, sf001, ws).appended(spark).isEmpty()


def test_rerun_appends_nothing(spark, sf001):
    row = bank.retirement_rerun(spark, sf001).first()
    first = bank.retirement_counters(spark, sf001).first()
    assert row["written"] == 0
    assert row["duplicates"] == first["written"] + first["duplicates"]
    assert row["untranslatable"] == first["untranslatable"]


def test_account_retirement_rows_are_the_written_count(spark, sf001):
    rows = bank.account_retirement_execute(spark, sf001).collect()
    counts = bank.retirement_counters(spark, sf001).first()
    assert len(rows) == counts["written"] == len({r["row_identity"] for r in rows})
    assert {r["mapping_version"] for r in rows} == {"account-retire-v4"}
    assert len({r["retired_at"] for r in rows}) == 1
