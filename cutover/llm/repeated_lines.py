"""Removes lines that repeat across documents, such as menus and notices, from all documents but one."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, in_slices, stored

#: Characters that do not count at both ends of a line.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters of the shortest line that can go, and documents that must hold it.
LEAST_LENGTH, LEAST_DOCUMENTS = 10, 2
#: Texts put together again at once.
ROWS = 500


def keyed_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each line that can go: ``id`` and ``text_hash`` of its row, its ``position``, and two hashes of its normal form."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("position", "line"))
    lines = lines.withColumn("line", F.translate(F.btrim("line", F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase))
    hashes = F.xxhash64("line").alias("hash1"), F.xxhash64(F.lit(1), "line").alias("hash2")
    return lines.where(F.length("line") >= LEAST_LENGTH).select("id", "text_hash", "position", *hashes)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that ``LEAST_DOCUMENTS`` different ids hold, with the smallest of these, ``keeper``."""
    without_id = F.max(F.col("id").isNull().cast("int"))
    holders = lines.groupBy(F.col("hash1").alias("of1"), F.col("hash2").alias("of2")).agg(
        (F.count_distinct("id") + without_id).alias("holders"), F.min("id").alias("keeper")
    )
    return holders.where(F.col("holders") >= LEAST_DOCUMENTS).drop("holders")


def drop_repeated_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id column, ``n_lines`` of each text, ``n_dropped``, and the text as ``kept`` without its dropped lines.

    A text is parted at each line feed. Lines are equal when they match without white space at both ends and without
    the case of A-Z. A line of ``LEAST_LENGTH`` characters or more that ``LEAST_DOCUMENTS`` documents hold stays, each time
    it occurs, in the document with the smallest id only. Other lines stay, in their order.

    A null or empty text is one empty line. Rows that share an id are one document, and so are all rows without an id,
    which come last. Other columns are ignored. An empty table gives no rows.
    """
    lines = stored(keyed_lines(docs, id_column, text_column), "keyed_lines")
    # A table of its own: the join below then has plain inputs, so Spark splits a line that very many documents hold.
    repeated = stored(repeated_lines(lines), "repeated_lines")
    elsewhere = lines.join(repeated, (F.col("hash1") == F.col("of1")) & (F.col("hash2") == F.col("of2"))).where(~F.col("id").eqNullSafe(F.col("keeper")))
    dropped = stored(
        elsewhere.groupBy(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(F.collect_set("position").alias("dropped")),
        "dropped_lines",
    )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = rows.join(dropped, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left").select("id", "text", "dropped")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, ROWS):
            kept, counts = [], []
            for text, places in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                lines, gone = text.as_py().split(b"\n"), set(places.as_py() or ())
                kept.append(b"\n".join([line for place, line in enumerate(lines) if place not in gone]))
                counts.append((len(lines), len(gone)))
            columns = [batch.column(0), *(pa.array(column, pa.int64()) for column in zip(*counts)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_lines", "n_dropped", "kept"])

    kind = f"id {rows.schema['id'].dataType.simpleString()}, n_lines bigint, n_dropped bigint, kept string"
    return rows.mapInArrow(reassemble, kind).withColumnRenamed("id", id_column)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of all of ``documents`` that go because another document holds them; the texts left are shown by their digest."""
    found = drop_repeated_lines(documents(spark, base_dir), "doc_id", "text")
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
