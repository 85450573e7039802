"""The mapped copy as a Structured Streaming job over arriving extract files.

Each micro-batch is translated exactly as the batch copy translates a table, and committed with its run record, named by the
micro-batch id. Spark's checkpoint records which files were processed, so a restart resumes where it stopped; a
micro-batch that comes again is left out when it is committed already.
No watermark or window is involved, so late-posted rows are copied like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutover.operators import commits, runs
from cutover.operators.copy import plan_copy
from cutover.plans.specs import ColumnLink, TranslationRef
from cutover.sources.workspace import Workspace, utc_now


def start_copy_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    name: str,
    links: list[ColumnLink],
    translations: dict[TranslationRef, DataFrame],
    ws: Workspace,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the copy stream over Parquet files at ``source_path`` (a folder or glob).

    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running. Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)

    def copy_batch(batch: DataFrame, batch_id: int) -> None:
        plan = plan_copy(batch, links, translations)
        commits.execute_copy(spark, ws, name, plan, f"{name}-stream-{batch_id:012d}", utc_now(), mode="stream",
                             replaces=commits.NOTHING, sample=False)

    writer = stream.writeStream.foreachBatch(copy_batch).option(
        "checkpointLocation", ws.stream_state(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def copied_rows(spark: SparkSession, ws: Workspace, name: str, schema) -> DataFrame:
    """Everything the stream has written to the target so far."""
    return commits.target_rows(spark, ws, name, schema)


def stream_counts(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    """Counts summed over the stream's micro-batch run records."""
    recs = runs.read_records(spark, ws, runs.RUNS).where(
        (F.col("definition") == name) & (F.col("mode") == "stream")
    )
    return recs.agg(*[F.sum(c).alias(c) for c in ("rows_read", "rows_written", "rows_flagged")])
