"""Exported discrepancies, views that other sessions read, and captured number types."""

import json

from cutover.functions.text import parse_code_list
from cutover.functions.types import engine_type
from cutover.operators import runs, shape
from cutover.plans import loans
from cutover.sources.workspace import Workspace


def test_export_holds_every_discrepancy_with_its_type(spark, sf001):
    ws = Workspace.isolated(spark, "export")
    loans.deploy(spark, sf001, ws)
    loans.reconcile_deployed(spark, sf001, ws)
    folder = runs.read_records(spark, ws, runs.RECONCILIATIONS).first()["detail_path"]
    lines = [json.loads(r.value) for r in spark.read.text(f"{folder}/json").collect()]
    assert all(list(line) == ["identity", "column", "old_value", "view_value"] and isinstance(line["identity"], int) for line in lines)
    kinds = {line["column"]: type(line["old_value"]) for line in lines if line["old_value"] is not None}
    assert kinds["underwriting_score"] is int and kinds["loan_purpose"] is str and kinds[None] is str
    exported = sorted((str(r.identity), r.column_name, r.old_value, r.view_value) for r in loans.recon_detail_export(spark, sf001).collect() if r.column_name)
    detail = loans.loan_reconciliation(spark, sf001).detail(None).where("column_name IS NOT NULL")
    assert exported == sorted((r.identity, r.column_name, r.old_value, r.view_value) for r in detail.collect())
    assert len(lines) == loans.loan_reconciliation(spark, sf001).detail(None).count()


def test_another_session_reads_each_version_by_name(spark, sf001):
    ws = Workspace.isolated(spark, "views")
    for version, retired in ((1, ()), (2, loans.RETIRED_IN_V2)):
        loans.deploy(spark, sf001, ws, version=version, retired=retired)
        built = loans.build_loan_view(spark, sf001, retired=retired)
        read = spark.newSession().sql(f"SELECT * FROM loan_application_compat_v{version}")
        assert read.dtypes == built.dtypes and sorted(map(str, read.collect())) == sorted(map(str, built.collect()))


def test_single_precision_stays_single(spark):
    captured = shape.capture(spark.createDataFrame([], "a float, b double"))
    assert [engine_type(c.sql_type).spark_type for c in captured] == ["float", "double"]


def test_code_lists_are_trimmed(spark):
    text = spark.createDataFrame([(" 202, 203 ,,",)], "codes string")
    assert text.select(parse_code_list(text.codes)).first()[0] == ["202", "203"]


def test_split_loans_are_merged_not_broadcast(spark, sf001):
    rebuilt = loans.loan_split_roundtrip(spark, sf001)
    assert "Broadcast" not in rebuilt._jdf.queryExecution().executedPlan().toString()
