"""Loading the legacy extracts: read with declared schemas, check shapes, publish as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import runs, shape
from cutover.sources.tables import declared_schema, read_declared, read_table
from cutover.sources.workspace import Workspace, new_run_id, utc_now

LEGACY_EXTRACTS = (
    "bank_customer", "bank_account", "bank_transaction", "branch", "enum_code",
    "legacy_loan_application", "application_xml",
)


def load_extracts(spark: SparkSession, base_dir: str, ws: Workspace, names=LEGACY_EXTRACTS) -> DataFrame:
    """Check each extract's file shape against its declared schema and publish the good ones.

    An extract whose columns equal the declared ones in name, order and type is registered as a
    table of the session under its own name, read with the declared schema; any other is not
    published, so jobs reading it cannot start. Each captured file shape is stored as a snapshot.
    Row counts are one small aggregate per extract, unioned into a single job.
    """
    captured_at = utc_now()
    counts = None
    for name in names:
        stored = read_table(spark, base_dir, name)
        declared = declared_schema(name)
        found = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
        wanted = [(f.name, f.dataType.simpleString()) for f in declared.fields]
        ok = found == wanted
        if ok:
            read_declared(spark, base_dir, name).createOrReplaceTempView(name)
        snapshot = shape.shape_frame(spark, shape.capture(stored)).select(
            F.lit(name).alias("snapshot"), F.lit(captured_at).cast("timestamp_ntz").alias("captured_at"), "*"
        )
        runs.append_frame(snapshot, ws, runs.SHAPES, new_run_id(f"shape-{name}"))
        part = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(found)).alias("columns"), F.lit(ok).alias("shape_ok")
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def legacy_extract_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the legacy extracts into a fresh workspace; one row per extract."""
    return load_extracts(spark, base_dir, Workspace.isolated(spark, "legacy_extract_load"))
