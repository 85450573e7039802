"""Checks between written tables: parents that are missing, and what the audit table says about each source row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_parents(children: DataFrame, parent_key: str, parents: DataFrame, source: DataFrame) -> DataFrame:
    """Parents that written rows point to but that are not written: ``parent_id``, ``cause`` and ``child_rows``.

    ``parents`` and ``source`` have one column each: the keys of the written parents, and those of the source's. The cause is
    ``set_aside`` when the source has the parent, else ``absent``. Children are counted for each parent before anything is
    joined, so a parent of very many children costs no more than others. A NULL key points to no parent.
    """
    counted = children.where(F.col(parent_key).isNotNull()).groupBy(F.col(parent_key).alias("parent_id")).agg(F.count("*").alias("child_rows"))
    missing = counted.join(parents.toDF("parent_id"), "parent_id", "left_anti")
    known = source.toDF("parent_id").distinct().withColumn("known", F.lit(True))
    cause = F.when(F.col("known"), "set_aside").otherwise("absent")
    return missing.join(known, "parent_id", "left").select("parent_id", cause.alias("cause"), "child_rows")


def audit_issues(audit: DataFrame, source: DataFrame, identity: str, retired: Column) -> DataFrame:
    """Where the audit table and the source disagree: ``row_identity``, ``issue`` and ``audit_rows``.

    * ``not_audited``: a retired source row without an audit row;
    * ``not_closed``: an audited source row that isn't retired;
    * ``unknown_account``: an audited identity that the source lacks;
    * ``repeated``: an identity with two or more audit rows.

    Both sides are counted by identity, as text, before they meet.
    """
    audited = audit.groupBy("row_identity").agg(F.count("*").alias("audit_rows"))
    held = source.groupBy(F.col(identity).cast("string").alias("row_identity")).agg(F.max(F.coalesce(retired, F.lit(False))).alias("retired"))
    both = audited.join(held, "row_identity", "full").withColumn("audit_rows", F.coalesce("audit_rows", F.lit(0).cast("bigint")))
    rows = F.col("audit_rows")
    first = (F.when(F.col("retired") & (rows == 0), "not_audited").when(~F.col("retired") & (rows > 0), "not_closed")
             .when(F.col("retired").isNull(), "unknown_account"))
    issues = F.array_compact(F.array(first, F.when(rows > 1, "repeated")))
    return both.select("row_identity", F.explode(issues).alias("issue"), "audit_rows")
