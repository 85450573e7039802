"""Suggest which new column holds the values of an old one, by comparing the rows of the same identity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matching_columns(old: DataFrame, tables: dict[str, DataFrame], identity: str) -> DataFrame:
    """For each column of ``old``, the column of ``tables`` that agrees with it for most identities.

    Columns: ``legacy_column``, ``source_table``, ``source_column``, ``agreeing`` and ``compared`` (identities with an old value and a
    row in that table). Values agree if neither is NULL and their texts are equal. Ties go to the first table, then column, by name.
    Without any agreement the names are NULL and both counts 0. An identity counts once, however many rows it has.
    All column pairs are compared in one join by identity; only the numbers of pairs that agree leave it.
    """
    legacy = [c for c in old.columns if c != identity]
    found = _agreeing(old, legacy, tables, identity)
    count, column = F.col("identities"), F.col("source_column")
    by_table = found.groupBy("legacy_column", "source_table").agg(
        F.min(F.when(column.isNotNull(), F.struct((-count).alias("rank"), column))).alias("top"),
        F.max(F.when(column.isNull(), count)).alias("compared"))
    best = by_table.where(F.col("top").isNotNull()).groupBy("legacy_column").agg(
        F.min(F.struct("top.rank", "source_table", "top.source_column", "compared")).alias("best")
    ).select("legacy_column", "best.*").withColumn("agreeing", -F.col("rank"))
    names = old.sparkSession.createDataFrame([(c,) for c in legacy], "legacy_column string")
    return names.join(best, "legacy_column", "left").select(
        "legacy_column", "source_table", "source_column",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("agreeing", "compared")])


def _agreeing(old: DataFrame, legacy: list[str], tables: dict[str, DataFrame], identity: str) -> DataFrame:
    """Identities for each pair of columns that agrees; a pair without new column counts those with an old value.

    The rows of all new tables meet the old ones in one join, so each row is shuffled once. New tables are as long as the old one, however
    small their files are, so they are sorted and merged, never broadcast.
    """
    def renamed(table: DataFrame, columns: list[str], prefix: str) -> DataFrame:
        return table.select(F.col(f"`{identity}`").alias("identity"), *[F.col(f"`{c}`").alias(f"{prefix}_{i}") for i, c in enumerate(columns)])

    new = {name: [c for c in table.columns if c != identity] for name, table in tables.items()}
    sides = [renamed(table, new[name], f"new_{t}").withColumn("table", F.lit(t)) for t, (name, table) in enumerate(tables.items())]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides)
    joined = renamed(old, legacy, "old").join(rows.hint("merge"), "identity")
    # Values become texts after the join: as numbers and dates they are shorter.
    texts = joined.select("identity", "table", *[F.col(c).cast("string").alias(c) for c in joined.columns if c not in ("identity", "table")])

    pairs, agreeing = [], F.lit(None)
    for t, (name, columns) in enumerate(new.items()):
        hits = []
        for i, c in enumerate(legacy):
            value = F.col(f"old_{i}")
            for n, hit in [(None, value.isNotNull()), *[(n, value == F.col(f"new_{t}_{k}")) for k, n in enumerate(columns)]]:
                hits.append(F.when(hit, F.lit(len(pairs))))
                pairs.append((name, c, n))
        agreeing = F.when(F.col("table") == t, F.array_compact(F.array(*hits))).otherwise(agreeing)
    once = texts.select("identity", agreeing.alias("pairs")).groupBy("identity").agg(F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    named = F.array(*[F.struct(*[F.lit(v).cast("string").alias(k) for k, v in zip(("source_table", "legacy_column", "source_column"), p)]) for p in pairs])
    return once.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("identities")).select(
        F.element_at(named, F.col("pair") + 1).alias("names"), "identities").select("names.*", "identities")
