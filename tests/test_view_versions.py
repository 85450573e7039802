"""Deployed view versions: each keeps its own definition, in this session and in later ones."""

from dataclasses import replace

import pytest

from cutover.operators import commits, recon, runs
from cutover.operators.copy import DriftError
from cutover.plans import bank, loans, wave
from cutover.plans.specs import ViewDefinition
from cutover.sources.workspace import Workspace


def test_each_version_is_compared_by_its_own_definition(spark, sf001):
    rows = {r["version"]: r for r in loans.view_version_reconcile(spark, sf001).collect()}
    whole, retired = loans.loan_reconcile(spark, sf001).first(), loans.recon_retired_exemption(spark, sf001).first()
    assert [rows[1][c] for c in recon.COUNT_COLUMNS] == [whole[c] for c in recon.COUNT_COLUMNS]
    assert [rows[2][c] for c in recon.COUNT_COLUMNS] == [retired[c] for c in recon.COUNT_COLUMNS]
    assert [(r["retired_columns"], r["outcome"]) for r in rows.values()] == [(0, "completed"), (4, "completed"), (0, "not_deployed")]
    assert rows[3]["rows_matched"] is None


def test_another_session_opens_a_deployed_version(spark, sf001):
    ws = Workspace.isolated(spark, "versions")
    rows = loans.deploy(spark, sf001, ws).count()
    later = spark.newSession()
    definition, view = loans.open_deployed(later, sf001, ws, 1)
    assert view.count() == rows and definition == ViewDefinition.from_json(definition.to_json())
    with pytest.raises(PermissionError):
        loans.open_deployed(later, sf001, ws, 2)


def test_deploys_record_what_changed_and_saved_versions_stay(spark, sf001):
    ws = Workspace.isolated(spark, "versions")
    whole = loans.loan_definition(spark, sf001)
    short = replace(whole, shape=whole.shape[:-1], mappings=whole.mappings[:-1])
    loans.deploy(spark, sf001, ws, version=1, definition=short)
    loans.deploy(spark, sf001, ws, version=2)
    added = {r["version"]: r["columns_added"] for r in runs.read_records(spark, ws, runs.DEPLOYMENTS).collect()}
    assert added == {1: None, 2: "status"}
    with pytest.raises(ValueError, match="another definition"):
        loans.deploy(spark, sf001, ws, version=1)
    rules = runs.read_records(spark, ws, runs.COLUMN_RULES)
    assert rules.groupBy("version").count().orderBy("version").collect() == [(1, len(short.shape)), (2, len(whole.shape))]


def test_copy_refuses_a_target_without_a_linked_column(spark, sf001):
    ws = Workspace.isolated(spark, "copy_drift_test")
    links = tuple(link for link in bank.ACCOUNT_COPY.links if link.target in ("id", "customer_id", "status"))
    earlier = replace(bank.ACCOUNT_COPY, links=links, target_columns=("id", "customer_id", "status"))
    rows = bank.run_copy(spark, sf001, ws, earlier).count()
    with pytest.raises(DriftError) as refused:
        bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY)
    assert refused.value.missing == [("target", "account_type"), ("target", "balance_cents")]
    assert commits.target_rows(spark, ws, "account_copy", "id bigint, status string").count() == rows


def test_wave_stops_at_the_first_step_that_fails(spark, sf001):
    ws = Workspace.isolated(spark, "wave_test")
    outcomes = {r["name"]: r["outcome"] for r in wave.migration_wave(spark, sf001, ws).orderBy("step").collect()}
    # Some accounts have no balance, which the target's rules refuse.
    assert outcomes["customer_copy"] == "partially_completed" and outcomes["account_copy"] == "failed"
    assert set(list(outcomes.values())[5:]) == {"skipped"}
    assert runs.read_records(spark, ws, runs.RUNS).select("definition", "outcome").orderBy("started_at").collect() == [
        ("customer_copy", "partially_completed"), ("account_copy", "failed")]
