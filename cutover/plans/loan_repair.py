"""Loans that only the old table holds, copied into the new tables; a second comparison shows that they arrived."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import recon
from cutover.operators.enums import version_rows
from cutover.plans import loans
from cutover.plans.specs import ViewDefinition
from cutover.sources.tables import read_table
from cutover.sources.workspace import Workspace, new_run_id, read_batches, write_batch

ID, STATUS_CODE = loans.IDENTITY, "status_code"
#: Applications that need a row whose status has no code, with their old status.
NO_CODE = "loans_without_status_code"


def _definition(spark: SparkSession, base_dir: str) -> ViewDefinition:
    """The loan view with version 2 of the status translation, which knows every status."""
    plain = loans.loan_definition(spark, base_dir)
    return replace(plain, mappings=tuple(replace(m, translation=loans.LOAN_STATUS_V2) if m.translation else m for m in plain.mappings))


def repaired_tables(spark: SparkSession, base_dir: str, ws: Workspace) -> dict[str, DataFrame]:
    """The new tables with the rows that repairs in this workspace have added."""
    given = {name: read_table(spark, base_dir, name) for name in loans.NEW_TABLES}
    return {name: table.unionByName(read_batches(spark, ws.table(name), table.schema)) for name, table in given.items()}


def _compare(spark: SparkSession, base_dir: str, ws: Workspace, definition: ViewDefinition) -> DataFrame:
    """Compare the old table with the view over the tables as they are now, and record it; the identities that don't match."""
    view = loans.view_rows(spark, base_dir, definition, repaired_tables(spark, base_dir, ws))
    result = loans.loan_reconciliation(spark, base_dir, view=view, view_by_identity=True)
    return loans.record_comparison(spark, ws, result, loans.LOAN_STATUS_V2.version)[1].frame


def missing_rows(old_only: DataFrame, tables: dict[str, DataFrame], entries: DataFrame) -> DataFrame:
    """Which new tables lack a row for each application of ``old_only``, as ``needs``, and the code of its status.

    ``old_only`` has the old table's columns, one row for each application. Collateral is needed only where an old collateral column
    has a value. Of several codes for a status, the smallest counts.
    """
    codes = entries.where(F.col("code").isNotNull()).groupBy(F.col("translated_value").alias("status")).agg(F.min("code").alias(STATUS_CODE))
    rows = old_only.join(codes, "status", "left")
    for name, table in tables.items():
        present = table.join(rows.select(ID), ID, "left_semi").select(ID).distinct().withColumn(f"has_{name}", F.lit(True))
        rows = rows.join(present, ID, "left")
    has_collateral = F.coalesce(*[F.col(m.legacy_column).cast("string") for m in loans.LOAN_MAPPINGS if m.source_table == "loan_collateral"]).isNotNull()
    needs = [F.when(F.col(f"has_{name}").isNull() & (has_collateral if name == "loan_collateral" else F.lit(True)), name) for name in tables]
    return rows.select(*old_only.columns, STATUS_CODE, F.array_compact(F.array(*needs)).alias("needs"))


def repair(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Add what the new tables lack of the loans found only in the old one; return what each got and its class afterwards.

    An application that needs a ``loan_application`` row but whose status has no code gets no rows and is set aside. The old and the
    given new tables stay as they are: added rows are batches in the workspace (``repaired_tables``). A comparison is recorded before and
    after.
    """
    run_id, definition = new_run_id("loan_repair"), _definition(spark, base_dir)
    old_only = _compare(spark, base_dir, ws, definition).where(F.col("klass") == recon.OLD_ONLY).select(F.col("__id").alias(ID), "old.*")
    tables = repaired_tables(spark, base_dir, ws)
    entries = version_rows(read_table(spark, base_dir, "code_translation"), loans.LOAN_STATUS_V2)
    found = missing_rows(old_only, tables, entries)
    plan = spark.read.schema(found.schema).parquet(write_batch(found, ws.table("loan_repairs"), run_id))

    no_code = F.array_contains("needs", "loan_application") & F.col(STATUS_CODE).isNull()
    write_batch(plan.where(no_code).select(ID, "status"), ws.table(NO_CODE), run_id)
    first_free = tables["loan_collateral"].agg(F.coalesce(F.max("collateral_id"), F.lit(0)) + 1).first()[0]
    lowest = plan.agg(F.min(ID)).first()[0]
    # One row for each application, so an offset by its id keeps the new ids apart, also when a task runs again.
    values = {"collateral_id": F.col(ID) - F.lit(lowest) + F.lit(first_free), STATUS_CODE: F.col(STATUS_CODE), ID: F.col(ID)}
    for name, table in tables.items():
        old_names = {m.source: m.legacy_column for m in loans.LOAN_MAPPINGS if m.source_table == name}
        columns = [values.get(f.name, F.col(old_names.get(f.name, f.name))).cast(f.dataType).alias(f.name) for f in table.schema.fields]
        write_batch(plan.where(~no_code & F.array_contains("needs", name)).select(*columns), ws.table(name), run_id)

    after = _compare(spark, base_dir, ws, definition).select(F.col("__id").alias(ID), "klass")
    added = F.when(no_code, "").otherwise(F.array_join("needs", ","))
    return plan.join(after, ID, "left").select(ID, added.alias("added"), F.coalesce("klass", F.lit(recon.MATCHED)).alias("result"))


def loan_missing_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the new loan tables in a fresh workspace."""
    return repair(spark, base_dir, Workspace.isolated(spark, "loan_repair"))
