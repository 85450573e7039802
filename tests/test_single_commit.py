"""A copy that stops at any step leaves the target, the set-aside rows and the records as they were."""

import pytest

from cutover.operators import commits, runs
from cutover.operators.copy import WriteRuleError, WriteRules, rule_violations
from cutover.plans import bank
from cutover.sources.workspace import Workspace

COLUMNS = "id bigint, customer_id bigint, account_type string, status string, balance_cents bigint"


def _state(spark, ws, base):
    plan = bank.copy_plan(spark, base, bank.ACCOUNT_COPY)
    target = commits.target_rows(spark, ws, "account_copy", COLUMNS).collect()
    aside = commits.set_aside_rows(spark, ws, "account_copy", plan).collect()
    return sorted(map(str, target)), sorted(map(str, aside))


class Stopped(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stopped


@pytest.mark.parametrize("step", ["stage_copy", "runs.append_records", "CopyPlan.sample"])
def test_stopped_copy_changes_nothing(spark, sf001, monkeypatch, step):
    ws = Workspace.isolated(spark, "stopped")
    assert _state(spark, ws, sf001) == ([], [])
    bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    before = _state(spark, ws, sf001)
    with monkeypatch.context() as patch:
        patch.setattr(f"cutover.operators.commits.{step}", _stop)
        with pytest.raises(Stopped):
            bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    assert _state(spark, ws, sf001) == before and len(before[0]) and len(before[1])
    assert runs.read_records(spark, ws, runs.RUNS).count() == 1
    bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    assert _state(spark, ws, sf001) == before


def test_refused_copy_changes_nothing_and_names_the_rules(spark, sf001):
    ws = Workspace.isolated(spark, "refused")
    bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    before = _state(spark, ws, sf001)
    with pytest.raises(WriteRuleError, match="not_null:balance_cents") as refused:
        bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY, enforce=True)
    assert refused.value.rows_violating > 0 and _state(spark, ws, sf001) == before


def test_each_bad_row_counts_once(spark):
    batch = spark.createDataFrame([(1, "a"), (1, None), (2, None), (None, None), (3, "c"), (4, "d")], "id int, status string")
    existing = spark.createDataFrame([(4, "x")], "id int, status string")
    found = rule_violations(batch, WriteRules(("id",), ("status",)), existing).first()
    assert found.rows_violating == 5
    assert [tuple(b) for b in found.broken] == [("not_null", "id", 1), ("not_null", "status", 3), ("duplicate_key", "id", 3)]
    assert rule_violations(batch.where("id = 3"), WriteRules(("id",), ("status",))).first().rows_violating == 0


def test_replayed_rows_leave_the_set_aside_ones(spark, sf001):
    ws = Workspace.isolated(spark, "replay")
    bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    target, aside = _state(spark, ws, sf001)
    versions = {"account_type": 3, "account_status": 3}
    added = bank.replay_set_aside(spark, sf001, ws, bank.ACCOUNT_COPY, versions).count()
    then = _state(spark, ws, sf001)
    assert added and len(then[0]) == len(target) + added and len(then[1]) == len(aside) - added and set(target) <= set(then[0])
    assert bank.replay_set_aside(spark, sf001, ws, bank.ACCOUNT_COPY, versions).isEmpty() and _state(spark, ws, sf001) == then
    assert runs.read_records(spark, ws, runs.RUNS).where("mode = 'replay'").count() == 2
