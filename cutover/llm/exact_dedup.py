"""Exact duplicates by a two-pass Bloom filter: only texts that may repeat are shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, stored

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Filter bits for each row, and the most that a filter takes. It is broadcast as words of 64 bits,
#: so it never holds more than ``MOST_BITS / 64`` rows of 16 bytes. A fuller filter lets more rows into the
#: shuffle; results stay the same.
BITS_PER_ROW = 16
MOST_BITS = 1 << 28


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    bare = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        bare = F.replace(bare, F.lit(character), F.lit(""))
    return F.sha2(bare, 256)


def _places(digest: Column, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(n)), F.lit(bits)) for n in range(2)]


def repeated_bits(digests: DataFrame, digest: str) -> tuple[DataFrame, int]:
    """First pass: the filter's bits that two or more rows set, as words of 64 bits, and its size.

    Bits are counted in the tasks before anything is shuffled, so a text copied a million times adds
    one count a task.
    """
    rows = digests.count()
    bits = min(MOST_BITS, max(1 << 16, 1 << math.ceil(math.log2(BITS_PER_ROW * rows + 1))))
    place = F.explode(F.array_distinct(F.array(*_places(F.col(digest), bits)))).alias("place")
    again = digests.select(place).groupBy("place").count().where("count > 1")
    word, bit = F.shiftright("place", 6), F.expr("shiftleft(1L, cast(place & 63 as int))")
    return again.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("set_bits")), bits


def split_by_filter(rows: DataFrame, digest: str, words: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: the rows whose digest may repeat, and those whose digest surely does not."""
    held = rows.select(F.struct("*").alias("row"), *(p.alias(f"place{n}") for n, p in enumerate(_places(F.col(digest), bits))))
    for n in range(2):
        found = F.broadcast(words.select(F.col("word").alias(f"word{n}"), F.col("set_bits").alias(f"bits{n}")))
        held = held.join(found, F.shiftright(f"place{n}", 6) == F.col(f"word{n}"), "left")
    bit_set = [F.expr(f"coalesce(getbit(bits{n}, cast(place{n} & 63 as int)), 0) = 1") for n in range(2)]
    may_repeat = bit_set[0] & bit_set[1]
    return held.where(may_repeat).select("row.*"), held.where(~may_repeat).select("row.*")


def _best(size: Column, key: Column, *more: Column) -> Column:
    """Sorts first for the longest text, then the smallest key."""
    return F.min(F.struct((-size).alias("shortness"), key.alias("key"), *more))


def duplicate_groups(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Texts are equal when they match without ``WHITE_SPACE``; null counts as empty. The row with the longest
    original text stays, then the smallest id (null first). Returns the id column, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Of rows that repeat both id and text exactly one has
    ``kept`` set. Other columns are ignored. An empty table gives no rows.
    """
    text = F.col(text_column)
    keyed = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.length(F.coalesce(text, F.lit(""))).alias("length"),
            text_digest(text).alias("digest"),
            F.monotonically_increasing_id().alias("row_number"),
        ),
        "text_digests",
    )
    words, bits = repeated_bits(keyed, "digest")
    may_repeat, single = split_by_filter(keyed, "digest", stored(words, "repeated_bits"), bits)
    # A table of its own: the join below then has plain inputs, whose hot digests Spark splits.
    groups = stored(
        may_repeat.groupBy("digest").agg(
            _best(F.col("length"), F.col("id"), F.col("row_number")).alias("best"), F.count("*").alias("group_size")
        ),
        "digest_groups",
    )
    grouped = may_repeat.join(groups, "digest").select(
        "id", F.col("best.key").alias("keep_id"), "group_size",
        (F.col("row_number") == F.col("best.row_number")).alias("kept"), "digest",
    )
    alone = single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint"), F.lit(True), "digest")
    return alone.union(grouped).toDF(id_column, "keep_id", "group_size", "kept", "text_sha256")


def keep_distinct_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rules as in ``duplicate_groups``.

    Rows whose text surely does not repeat are passed on where they were read.
    """
    text = F.col(f"row.{text_column}")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{id_column}").alias("id"), F.length(F.coalesce(text, F.lit(""))).alias("length"), text_digest(text).alias("digest")
    )
    keyed = stored(rows.drop("row"), "text_digests")
    words, bits = repeated_bits(keyed, "digest")
    words = stored(words, "repeated_bits")
    best = stored(
        split_by_filter(keyed, "digest", words, bits)[0].groupBy("digest").agg(_best(F.col("length"), F.col("id")).alias("best")),
        "digest_groups",
    ).select(F.col("digest").alias("of"), "best")
    may_repeat, single = split_by_filter(rows, "digest", words, bits)
    is_best = (F.col("digest") == F.col("of")) & (-F.col("length") == F.col("best.shortness")) & F.col("id").eqNullSafe(F.col("best.key"))
    stays = may_repeat.join(best, is_best, "left_semi").groupBy("digest").agg(F.first("row").alias("row"))
    return single.select("row.*").union(stays.select("row.*"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts over all of ``documents``."""
    return duplicate_groups(documents(spark, base_dir), "doc_id", "text")
