"""Append-only run records of the jobs, and the histories read from them.

Each job appends one small record per run (counts, outcome, mode) as its own batch of a Parquet
table in the workspace. Listings filter, order and number those records with Spark.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutover.plans.specs import ViewDefinition
from cutover.sources.workspace import Workspace, finished_batches, read_batches, write_batch

RUN_SCHEMA = (
    "run_id string, definition string, mode string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, outcome string, rows_read bigint, rows_written bigint, "
    "rows_flagged bigint, considered bigint, retirement_records_written bigint, "
    "duplicates bigint, untranslatable bigint, null_identity bigint, "
    "rows_violating bigint, error_code string, commit_number bigint, folder string, replaces string, "
    "sample array<struct<source:map<string,string>,target:map<string,string>,untranslatable_columns:string>>, "
    "changes map<string,bigint>"
)
DEPLOYMENT_SCHEMA = (
    "run_id string, definition string, version int, mode string, outcome string, "
    "started_at timestamp_ntz, view_name string, columns_added string, "
    "columns_removed string, columns_reordered string"
)
RECONCILIATION_SCHEMA = (
    "run_id string, definition string, version int, identity_column string, "
    "started_at timestamp_ntz, outcome string, rows_matched bigint, rows_old_only bigint, "
    "rows_view_only bigint, rows_with_column_mismatch bigint, rows_inflated bigint, "
    "row_inflation_flagged boolean, has_discrepancies boolean, detail_path string"
)
COLUMN_RULE_SCHEMA = (
    "definition string, version int, ordinal int, column_name string, column_status string, "
    "expected_null boolean"
)
VIEW_VERSION_SCHEMA = "definition string, version int, body string"
SHAPE_SCHEMA = (
    "snapshot string, captured_at timestamp_ntz, ordinal int, column_name string, "
    "column_type string, nullable boolean"
)

RUNS, DEPLOYMENTS, RECONCILIATIONS, COLUMN_RULES, VIEW_VERSIONS, SHAPES = (
    "runs", "deployments", "reconciliations", "column_rules", "view_versions", "shapes"
)
_SCHEMAS = {
    RUNS: RUN_SCHEMA,
    DEPLOYMENTS: DEPLOYMENT_SCHEMA,
    RECONCILIATIONS: RECONCILIATION_SCHEMA,
    COLUMN_RULES: COLUMN_RULE_SCHEMA,
    VIEW_VERSIONS: VIEW_VERSION_SCHEMA,
    SHAPES: SHAPE_SCHEMA,
}


def append_records(spark: SparkSession, ws: Workspace, table: str, batch_id: str, rows: list[dict]) -> None:
    """Append records (dicts keyed by column) to a record table as one idempotent batch."""
    schema = StructType.fromDDL(_SCHEMAS[table])
    tuples = [tuple(row.get(n) for n in schema.names) for row in rows]
    write_batch(spark.createDataFrame(tuples, schema).coalesce(1), ws.records(table), batch_id)


def append_frame(df: DataFrame, ws: Workspace, table: str, batch_id: str) -> None:
    """Append records computed by Spark (already in the table's schema) as one batch."""
    names = StructType.fromDDL(_SCHEMAS[table]).names
    write_batch(df.select(*names).coalesce(1), ws.records(table), batch_id)


def read_records(spark: SparkSession, ws: Workspace, table: str) -> DataFrame:
    return read_batches(spark, ws.records(table), _SCHEMAS[table])


def run_record(run_id: str, definition: str, mode: str, started_at: _dt.datetime, **counts) -> dict:
    return {
        "run_id": run_id, "definition": definition, "mode": mode, "started_at": started_at,
        "finished_at": _dt.datetime.now(_dt.UTC).replace(tzinfo=None), **counts,
    }


def utc_instants(df: DataFrame) -> DataFrame:
    """``df`` with its zone-less times, which are stored in UTC, as timestamps; independent of the session's zone."""
    zoned = {
        f.name: F.from_utc_timestamp(F.col(f.name).cast("timestamp"), F.current_timezone())
        for f in df.schema.fields if f.dataType.simpleString() == "timestamp_ntz"
    }
    return df.withColumns(zoned) if zoned else df


def numbered(df: DataFrame, order: list) -> DataFrame:
    """Number records 1..n in ``order`` as ``position``.

    Record tables hold one row per job run, so a single ordered window over a filtered listing
    stays small.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def run_history(runs: DataFrame, definition: str, mode: str | None = None) -> DataFrame:
    """Run records of one job definition (and mode), newest first, numbered from 1."""
    cond = F.col("definition") == F.lit(definition)
    if mode is not None:
        cond = cond & (F.col("mode") == F.lit(mode))
    listed = numbered(runs.where(cond), [F.col("started_at").desc(), F.col("rows_read").desc_nulls_last()])
    return utc_instants(listed.select("position", "definition", "mode", "started_at", "outcome", "rows_read", "rows_written"))


def reconciliation_history(records: DataFrame, definition: str) -> DataFrame:
    """Reconciliation runs of one view definition, oldest first, numbered from 1."""
    listed = numbered(records.where(F.col("definition") == F.lit(definition)), [F.col("started_at"), F.col("version")])
    return utc_instants(listed.select("position", "version", "started_at", "rows_matched", "rows_with_column_mismatch"))


def latest_deployments(deployments: DataFrame) -> DataFrame:
    """Per definition, the completed deploy with the latest start (ties: higher version)."""
    done = deployments.where((F.col("mode") == "deploy") & (F.col("outcome") == "completed"))
    top = done.groupBy("definition").agg(F.max(F.struct("started_at", "version")).alias("top"))
    return utc_instants(top.select("definition", F.col("top.version").alias("version"), F.col("top.started_at").alias("started_at")))


def eligible_requests(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Reconcile requests with ``eligible`` = some completed deploy exists for their version."""
    deployed = (
        deployments.where((F.col("mode") == "deploy") & (F.col("outcome") == "completed"))
        .select(F.col("view_version").alias("__v")).distinct().withColumn("__deployed", F.lit(True))
    )
    return requests.join(deployed, requests["view_version"] == F.col("__v"), "left").select(
        "request_id", "view_version", F.coalesce(F.col("__deployed"), F.lit(False)).alias("eligible")
    )


def rule_history(rules: DataFrame) -> DataFrame:
    """Column rule rows of every version, with ``changed`` where a column's status moved.

    The window is partitioned by column, so each task sees one column's versions.
    """
    w = Window.partitionBy("definition", "column_name").orderBy("version")
    prev = F.lag("column_status").over(w)
    return rules.select(
        "column_name", "version", "column_status", "expected_null",
        F.coalesce(prev != F.col("column_status"), F.lit(False)).alias("changed"),
    )


def save_column_rules(spark: SparkSession, ws: Workspace, definition: str, version: int,
                      statuses: list[tuple[str, str]]) -> None:
    """Append the rule rows of one saved view version: per column its status and expected NULL.

    Rows of older versions stay; each version is its own batch.
    """
    rows = [
        {"definition": definition, "version": version, "ordinal": i + 1, "column_name": name,
         "column_status": status, "expected_null": status == "Retired"}
        for i, (name, status) in enumerate(statuses)
    ]
    append_records(spark, ws, COLUMN_RULES, f"{definition}-v{version}", rows)


def saved_view(spark: SparkSession, ws: Workspace, name: str, version: int) -> ViewDefinition | None:
    """The definition saved as ``version`` of a view, if there is one."""
    if not finished_batches(spark, ws.records(VIEW_VERSIONS)):
        return None
    saved = read_records(spark, ws, VIEW_VERSIONS).where((F.col("definition") == name) & (F.col("version") == version)).first()
    return ViewDefinition.from_json(saved["body"]) if saved else None


def save_view(spark: SparkSession, ws: Workspace, definition: ViewDefinition, version: int) -> None:
    """Save a view version with its column rules. A saved version never changes: another definition is refused."""
    saved = saved_view(spark, ws, definition.name, version)
    if saved not in (None, definition):
        raise ValueError(f"version {version} of {definition.name} is saved with another definition")
    if saved is None:
        save_column_rules(spark, ws, definition.name, version, [(m.legacy_column, m.status) for m in definition.mappings])
        append_records(spark, ws, VIEW_VERSIONS, f"{definition.name}-v{version}",
                       [{"definition": definition.name, "version": version, "body": definition.to_json()}])
