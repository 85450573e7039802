"""The retirement audit as a Structured Streaming job over arriving source rows.

Every micro-batch is retired against the audit table as it stands, including the rows earlier
micro-batches appended, so an identity is recorded once whatever the batching. A replayed
micro-batch ignores its own earlier output when testing for duplicates and rewrites its own
batch folder, so restarts never append an identity twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutover.operators import runs
from cutover.operators.retire import AuditLog, RetirementSpec, execute_retirement
from cutover.sources.workspace import Workspace, utc_now


def start_retirement_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    name: str,
    spec: RetirementSpec,
    entries: DataFrame,
    audit: AuditLog,
    ws: Workspace,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the retirement stream over Parquet files at ``source_path``; returns the query."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    columns = spec.source_columns()
    stream = reader.parquet(source_path).select(*columns)

    def retire_batch(batch: DataFrame, batch_id: int) -> None:
        started = utc_now()
        batch_name = f"{name}-stream-{batch_id:012d}"
        done = execute_retirement(spark, batch, spec, entries, audit, started, batch_name)
        runs.append_records(spark, ws, runs.RUNS, batch_name, [runs.run_record(
            batch_name, name, "stream", started, outcome="completed", considered=done.considered,
            retirement_records_written=done.written, duplicates=done.duplicates,
            untranslatable=done.untranslatable, null_identity=done.null_identity,
        )])

    writer = stream.writeStream.foreachBatch(retire_batch).option("checkpointLocation", ws.stream_state(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_counts(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """One row: the counts of all micro-batches of a retirement stream. A batch that ran again counts once."""
    batches = runs.read_records(spark, ws, runs.RUNS).where((F.col("definition") == name) & (F.col("mode") == "stream"))
    counts = {"considered": "considered", "written": "retirement_records_written", "duplicates": "duplicates", "untranslatable": "untranslatable"}
    return batches.agg(*[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(n) for n, c in counts.items()])
