"""Catch-ups, copies with foreign keys, drafted translations and repaired loans keep their laws, also when they stop."""

import pytest
from pyspark.sql import functions as F

from cutover.operators import commits, runs
from cutover.operators.copy import WriteRuleError
from cutover.operators.suggest import matching_columns
from cutover.plans import bank, loan_repair, loans, translation_drafts
from cutover.sources.tables import read_table
from cutover.sources.workspace import Workspace, read_batches

COLUMNS = "id bigint, customer_id bigint, account_type string, status string, balance_cents bigint"


def _state(spark, ws, base, job=bank.ACCOUNT_COPY):
    plan = bank.copy_plan(spark, base, job)
    target = commits.target_rows(spark, ws, job.name, plan.written().schema).collect()
    return sorted(map(str, target)), sorted(map(str, commits.set_aside_rows(spark, ws, job.name, plan).collect()))


def _copied(spark, base, source):
    ws = Workspace.isolated(spark, "whole")
    bank.run_copy(spark, base, ws, bank.ACCOUNT_COPY, source=source)
    return _state(spark, ws, base)


def test_catch_ups_end_like_a_copy_of_the_latest_source(spark, odd):
    ws, accounts = Workspace.isolated(spark, "catch_up"), read_table(spark, odd, "bank_account")
    key = F.col("account_id")
    sources = [accounts.where(key % 3 != 0), accounts.withColumn("balance_cents", F.when(key % 5 != 0, F.col("balance_cents"))),
               accounts.where(key % 2 == 0), accounts.withColumn("status_enum_id", F.when(key % 4 != 0, F.col("status_enum_id")))]
    bank.run_copy(spark, odd, ws, bank.ACCOUNT_COPY, source=sources[0])
    for source in sources[1:]:
        touched = bank.catch_up(spark, odd, ws, bank.ACCOUNT_COPY, source)
        counts = {r["change"]: r["count"] for r in touched.groupBy("change").count().collect()}
        record = runs.read_records(spark, ws, runs.RUNS).orderBy(F.col("commit_number").desc()).first()
        assert {k: n for k, n in record["changes"].items() if n} == counts
        assert _state(spark, ws, odd) == _copied(spark, odd, source)
        assert bank.catch_up(spark, odd, ws, bank.ACCOUNT_COPY, source).isEmpty()
    bank.run_copy(spark, odd, ws, bank.ACCOUNT_COPY, source=sources[0])
    assert _state(spark, ws, odd) == _copied(spark, odd, sources[0])


def test_catch_up_fills_an_empty_target_and_empties_it(spark, sf001):
    ws, accounts = Workspace.isolated(spark, "catch_up"), read_table(spark, sf001, "bank_account")
    bank.catch_up(spark, sf001, ws, bank.ACCOUNT_COPY)
    assert _state(spark, ws, sf001) == _copied(spark, sf001, accounts)
    bank.catch_up(spark, sf001, ws, bank.ACCOUNT_COPY, accounts.limit(0))
    assert _state(spark, ws, sf001) == ([], [])


def test_failed_catch_up_changes_nothing(spark, sf001, monkeypatch):
    ws, accounts = Workspace.isolated(spark, "catch_up"), read_table(spark, sf001, "bank_account")
    bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY, source=accounts.where("account_id % 3 = 0"))
    before = _state(spark, ws, sf001)
    with pytest.raises(WriteRuleError, match="duplicate_key:id"):
        bank.catch_up(spark, sf001, ws, bank.ACCOUNT_COPY, accounts.union(accounts.limit(1)))
    with monkeypatch.context() as patch:
        patch.setattr("cutover.operators.commits.runs.append_records", lambda *a: (_ for _ in ()).throw(OSError))
        with pytest.raises(OSError):
            bank.catch_up(spark, sf001, ws, bank.ACCOUNT_COPY)
    assert _state(spark, ws, sf001) == before


def test_second_draft_adds_nothing(spark, odd):
    ws = Workspace.isolated(spark, "drafts")
    assert not translation_drafts.draft_versions(spark, odd, ws).isEmpty()
    assert translation_drafts.draft_versions(spark, odd, ws).isEmpty()
    unknown = read_batches(spark, ws.table(translation_drafts.UNKNOWN_CODES), translation_drafts.UNKNOWN_SCHEMA)
    assert unknown.where("translation_table = 'closure_reason' AND code = '799' AND rows > 0").count() == 2


def test_repair_keeps_other_classes_and_new_ids_apart(spark, sf001):
    ws = Workspace.isolated(spark, "repair")
    repaired = loan_repair.repair(spark, sf001, ws).collect()
    counts = [r.asDict() for r in runs.read_records(spark, ws, runs.RECONCILIATIONS).orderBy("started_at").collect()]
    assert len(counts) == 2 and counts[0]["rows_old_only"] == len(repaired) and counts[1]["rows_old_only"] == 0
    assert all(counts[0][c] == counts[1][c] for c in ("rows_view_only", "rows_inflated"))
    collateral = loan_repair.repaired_tables(spark, sf001, ws)["loan_collateral"]
    assert collateral.count() == collateral.select("collateral_id").distinct().count() > read_table(spark, sf001, "loan_collateral").count()


def test_loans_without_a_status_code_get_no_rows(spark):
    old = ", ".join(f"cast(null as string) {m.legacy_column}" for m in loans.LOAN_MAPPINGS if m.legacy_column not in ("application_id", "status", "collateral_type"))
    old_only = spark.sql(f"SELECT *, {old} FROM VALUES (1, 'Open', 'car'), (2, 'Lost', null), (3, null, 'car') t(application_id, status, collateral_type)")
    entries = spark.createDataFrame([("B", "Open"), ("A", "Open"), ("C", None)], "code string, translated_value string")
    tables = {name: spark.createDataFrame(ids, "application_id int") for name, ids in
              zip(loans.NEW_TABLES, ([(3,)], [(1,), (1,)], [(9,)]), strict=True)}
    found = {r["application_id"]: (r["status_code"], r["needs"]) for r in loan_repair.missing_rows(old_only, tables, entries).collect()}
    assert found == {1: ("A", ["loan_application", "loan_collateral"]), 2: (None, ["loan_application", "loan_applicant"]),
                     3: (None, ["loan_applicant", "loan_collateral"])}


def test_column_suggestions_count_an_identity_once(spark):
    old = spark.createDataFrame([(1, "a", 5, None), (2, "b", 6, "x"), (3, None, 7, "y")], "id int, name string, size int, gone string")
    tables = {"t": spark.createDataFrame([(1, "a", "a"), (1, "a", "5"), (2, "b", "6")], "id int, label string, mixed string"),
              "s": spark.createDataFrame([(1, "a"), (3, None)], "id int, label string")}
    found = {r[0]: tuple(r)[1:] for r in matching_columns(old, tables, "id").collect()}
    assert found == {"name": ("t", "label", 2, 2), "size": ("t", "mixed", 2, 2), "gone": (None, None, 0, 0)}


def test_column_suggestions_shuffle_each_row_once(spark):
    old = spark.sql("SELECT * FROM VALUES (1, 'a', 7), (1, 'b', 7), (2, 'b', null), (null, 'c', 8) t(id, name, size)")
    same = {name: old.selectExpr("id", f"name {name}_name", f"cast(size AS string) {name}_size") for name in ("s", "t")}
    found = matching_columns(old, same, "id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("name", "s", "s_name", 2, 2), ("size", "s", "s_size", 1, 1)]
    assert plan.count("SortMergeJoin [identity") == 1 and plan.count("Exchange hashpartitioning(identity") == 2
