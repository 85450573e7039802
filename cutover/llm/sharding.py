"""Shards of nearly equal bytes, by sampled splitters and exact offsets."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutover.llm.common import documents, stored

#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Rows that a range holds at most, about, and keys sampled for each range.
ROWS_PER_RANGE = 500_000
SAMPLES_PER_RANGE = 40
#: Ranges at least for each shard, and at most in all before overfull ones are subdivided.
RANGES_PER_SHARD = 4
MOST_RANGES = 40_000


def spread_key(group: Column, *row: Column) -> Column:
    """A range key whose upper bits come from the group and whose lower 24 from the row.

    Rows of a group are neighbours, yet splitters can part a group that holds much of the data.
    """
    low = (1 << 24) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(*row).bitwiseAND(F.lit(low)))


def sampled_splitters(rows: DataFrame, key: str, size: str, ranges: int, total: int) -> list[int]:
    """Boundaries that part ``rows`` into ranges of about equal size.

    A row is drawn with a chance in proportion to its size; one larger than the sampling step is drawn
    several times. The sample's quantiles are the boundaries.
    """
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    times = F.floor(F.col(size) / step + F.rand(seed=7)).cast("int")
    drawn = sorted(
        row[0] for row in rows.select(key, times.alias("times")).where("times > 0").toLocalIterator() for _ in range(row[1])
    )
    return sorted({drawn[n * len(drawn) // ranges] for n in range(1, ranges)}) if drawn else []


def range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, found in two steps: the block, then the place in it."""
    if not splitters:
        return F.lit(0)
    width = max(1, round(len(splitters) ** 0.5))
    blocks = [splitters[n : n + width] for n in range(0, len(splitters), width)]
    table = F.from_json(F.lit(json.dumps(blocks)), "array<array<bigint>>")
    heads = F.from_json(F.lit(json.dumps([block[0] for block in blocks])), "array<bigint>")
    block = F.size(F.filter(heads, lambda head: head <= key))
    inside = F.size(F.filter(F.get(table, block - 1), lambda splitter: splitter <= key))
    return F.when(block == 0, 0).otherwise((block - 1) * width + inside)


def even_splitters(rows: DataFrame, ranges: int, total: int) -> list[int]:
    """Boundaries of ranges that are even in bytes, in which ranges of too many rows are subdivided.

    ``rows`` have a ``key`` and a ``size``. Where small records crowd, such as a third of all texts being empty, ranges of equal
    bytes hold very unequal numbers of rows. Those above ``ROWS_PER_RANGE`` get further boundaries, from a sample of
    their rows.
    """
    splitters = sampled_splitters(rows, "key", "size", ranges, total)
    in_range = rows.select("key", F.lit(1).alias("one"), range_of(F.col("key"), splitters).alias("range"))
    overfull = in_range.groupBy("range").count().where(F.col("count") > ROWS_PER_RANGE).collect()
    if not overfull:
        return splitters
    crowded = sum(row["count"] for row in overfull)
    held = in_range.where(F.col("range").isin([row["range"] for row in overfull]))
    return sorted({*splitters, *sampled_splitters(held, "key", "one", 2 * crowded // ROWS_PER_RANGE + 1, crowded)})


def shard_by_bytes(docs: DataFrame, shards: int, size: Column, group: Column, keep: list[Column]) -> DataFrame:
    """Deal all rows to ``shards`` shards whose summed sizes differ by about one row.

    Rows are ordered by a key that keeps a ``group`` together. Splitters from a size-weighted sample part
    them into ranges. Exact sums over the ranges and within each then say where a row's middle lies in all
    the data, and so its shard; a range may be parted there. Returns the columns ``keep``, ``size``,
    ``shard`` and ``slot``, the row's place in its shard without gaps.

    A null or negative size counts as 0. Null groups form one group. Repeated rows are dealt one by one. An empty
    table gives no rows.
    """
    reading = F.monotonically_increasing_id()
    rows = stored(
        docs.select(
            F.struct(*keep).alias("kept"),
            F.greatest(F.coalesce(size, F.lit(0)), F.lit(0)).cast("bigint").alias("size"),
            reading.alias("row_number"),
            group.alias("group"),
        ).select("kept", "size", "row_number", spread_key(F.col("group"), F.col("row_number")).alias("key")),
        "shard_keys",
    )
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, max(RANGES_PER_SHARD * shards, count // ROWS_PER_RANGE))
    in_range = rows.withColumn("range", range_of(F.col("key"), even_splitters(rows, ranges, total)))

    # One row a range, so this window sees few rows.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = in_range.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = sums.select(
        "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows"))
    )
    order = Window.partitionBy("range").orderBy("key", "row_number")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(until) - F.col("size") / 2
    placed = stored(
        in_range.join(F.broadcast(offsets), "range").select(
            "kept", "size",
            F.least(F.floor(middle * shards / max(1, total)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(order)).alias("place"),
        ),
        "placed_rows",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "kept.*", "size", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All of ``documents`` in 40 shards of nearly equal bytes; copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    keep = [F.col("doc_id"), F.crc32(text).alias("text_crc32")]
    shards = shard_by_bytes(documents(spark, base_dir), 40, F.octet_length(text) + RECORD_BYTES, text, keep)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
