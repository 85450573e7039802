"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cutover.sources.workspace import Workspace


_in_worker: dict[str, Any] = {}


def shared_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for the later tasks of this Python worker until one of them asks for another name.

    Spark uses a worker for one stage after another. So what one stage remembers does not take memory from the next.
    """
    if name not in _in_worker:
        _in_worker.clear()
        _in_worker[name] = make()
    return _in_worker[name]


def forget_shared() -> None:
    """Free what earlier stages left in this Python worker, for tasks that share nothing."""
    _in_worker.clear()


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows``, so that a task holds Python objects of few texts at once."""
    for batch in batches:
        yield from (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared workspace and read it back.

    This cuts the lineage: what follows reads the table, and a lost executor costs no earlier
    stage. Each call takes a new folder.
    """
    spark = df.sparkSession
    path = Workspace.isolated(spark, label).table(label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
