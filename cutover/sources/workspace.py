"""The workspace: the shared folder where jobs write targets, set-aside rows, audit rows and records.

Every job writes below one root that all executors can reach. The root comes from the session:
``spark.cutover.workspace`` when set, else a ``cutover`` folder below ``spark.checkpoint.dir``.
Paths are only ever handed to Spark's writers and readers, so the root may be any file system
Spark understands (HDFS, object stores, a local folder in tests).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.cutover.workspace"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from ``spark.checkpoint.dir`` or the SparkContext."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    return ctx_dir.rstrip("/") if ctx_dir else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder; fail clearly when the cluster names none."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def workspace_root(spark: SparkSession) -> str:
    """Root folder of all job output, read from the session settings."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    return ensure_checkpoint_dir(spark) + "/cutover"


def _stamp() -> str:
    return _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")


def new_run_id(prefix: str) -> str:
    """A unique, sortable run id such as ``account_copy-20250101T120000-1a2b3c4d``."""
    return f"{prefix}-{_stamp()}-{uuid.uuid4().hex[:8]}"


def utc_now() -> _dt.datetime:
    """Start time of a run as a naive UTC timestamp, matching the tables' zone-less times."""
    return _dt.datetime.now(_dt.UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one migration workspace."""

    root: str

    @classmethod
    def from_session(cls, spark: SparkSession) -> Workspace:
        return cls(workspace_root(spark))

    @classmethod
    def isolated(cls, spark: SparkSession, label: str) -> Workspace:
        """A fresh workspace below the session root, for a run that must not see earlier runs."""
        return cls(f"{workspace_root(spark)}/isolated/{new_run_id(label)}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def copies(self, job: str) -> str:
        return self.path("copies", job)

    def table(self, name: str) -> str:
        return self.path("tables", name)

    def records(self, name: str) -> str:
        return self.path("records", name)

    def stream_state(self, name: str) -> str:
        return self.path("streams", name)


def write_batch(df: DataFrame, table_dir: str, batch_id: str) -> str:
    """Write ``df`` as one batch of an append-only table, idempotently.

    The batch lands in ``<table_dir>/batch=<batch_id>`` and replaces only that folder, so
    repeating a batch after a failure (same id) writes its rows once. ``read_batches`` sees the
    batch only once its write has finished.
    """
    path = f"{table_dir}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has made itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def finished_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the batches whose write was committed; Spark marks those with a ``_SUCCESS`` file."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/batch=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(marks) or [])


def read_batches(spark: SparkSession, table_dir: str, schema, keep_batch: bool = False) -> DataFrame:
    """All finished batches of an append-only table, by default without the batch column.

    ``schema`` must name the ``batch`` column when ``keep_batch`` is set. A table that has no
    finished batch yet reads as empty with the given schema.
    """
    batches = finished_batches(spark, table_dir)
    if not batches:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", table_dir).parquet(*batches)
    return df.select(*[f.name for f in df.schema.fields if keep_batch or f.name != "batch"])
