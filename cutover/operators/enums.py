"""Versioned code translation: load one version, translate columns, check and profile entries.

A translation table holds entries ``(translation_table, version, code, translated_value)``.
A code translates when its text equals an entry's code exactly (case and blanks count) in the
pinned version; the value is the entry's ``translated_value``. A NULL code, a code without
entry, or an entry whose value is NULL leaves the column untranslatable: nothing is guessed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.text import code_text
from cutover.plans.specs import TranslationRef

# A version with at most this many entries is broadcast to every task; larger ones are joined
# with a shuffle. Entry tables are lookups of a few hundred rows in practice.
BROADCAST_MAX_ENTRIES = 200_000


class TranslationError(ValueError):
    """A job names a translation version that does not exist or cannot be used."""


def version_rows(code_translation: DataFrame, ref: TranslationRef) -> DataFrame:
    """All entry rows of one translation version, as stored."""
    return code_translation.where(
        (F.col("translation_table") == F.lit(ref.table)) & (F.col("version") == F.lit(ref.version))
    )


def load_translations(code_translation: DataFrame, refs: list[TranslationRef], *, strict: bool = True) -> dict[TranslationRef, DataFrame]:
    """Entries ``(code, translated_value)`` of each version, one row per code, ready to join.

    One small aggregate over all their rows checks them first: a version that does not exist
    is refused, and with ``strict`` so is one where a code is missing or given twice (its
    meaning would be ambiguous). Without ``strict`` a repeated code keeps its latest entry.
    The entries are broadcast only when their count is within ``BROADCAST_MAX_ENTRIES``.
    """
    if not refs:
        return {}
    named = reduce(DataFrame.union, [version_rows(code_translation, ref).withColumn("ref", F.lit(n)) for n, ref in enumerate(refs)])
    stats = {row["ref"]: row for row in named.groupBy("ref").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("code").isNull()).alias("null_codes"),
        (F.count("code") - F.count_distinct("code")).alias("repeated_codes"),
    ).collect()}
    loaded = {}
    for n, ref in enumerate(refs):
        if n not in stats:
            raise TranslationError(f"translation {ref.table} version {ref.version} does not exist")
        found = stats[n]
        if strict and (found["null_codes"] or found["repeated_codes"]):
            raise TranslationError(
                f"translation {ref.table} version {ref.version} is invalid: "
                f"{found['null_codes']} entries without code, {found['repeated_codes']} repeated codes"
            )
        entries = (
            version_rows(code_translation, ref).where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.max_by("translated_value", "entry_id").alias("translated_value"))
        )
        loaded[ref] = F.broadcast(entries) if found["entries"] <= BROADCAST_MAX_ENTRIES else entries
    return loaded


def load_translation(code_translation: DataFrame, ref: TranslationRef, *, strict: bool = True) -> DataFrame:
    """Entries of one version; see ``load_translations``."""
    return load_translations(code_translation, [ref], strict=strict)[ref]


def translate(df: DataFrame, code: Column, entries: DataFrame, value_name: str) -> DataFrame:
    """Add ``value_name``: the translation of ``code``'s text, NULL when it does not translate.

    A left join against the (broadcast) entries, so every input row is kept exactly once.
    """
    key = f"__code_{value_name}"
    lookup = entries.select(F.col("code").alias(key), F.col("translated_value").alias(value_name))
    return df.join(lookup, code_text(code) == F.col(key), "left").drop(key)


def domain_entries(enum_code: DataFrame, version: int = 1) -> DataFrame:
    """The legacy shared enum table as translation entries, one translation table per domain."""
    return enum_code.select(
        F.col("domain").alias("translation_table"),
        F.lit(version).cast("int").alias("version"),
        F.col("enum_id").cast("string").alias("code"),
        F.col("value").alias("translated_value"),
    )


def latest_versions(code_translation: DataFrame) -> DataFrame:
    """Per translation table: the current (highest) version, the next number, current entries."""
    per_version = code_translation.groupBy("translation_table", "version").agg(
        F.count(F.lit(1)).alias("entry_count")
    )
    latest = per_version.groupBy("translation_table").agg(
        F.max(F.struct("version", "entry_count")).alias("top")
    )
    return latest.select(
        "translation_table",
        F.col("top.version").alias("latest_version"),
        (F.col("top.version") + 1).alias("next_version"),
        F.col("top.entry_count").alias("entry_count"),
    )


def entry_problems(code_translation: DataFrame) -> DataFrame:
    """Invalid entries per version: codes missing, values missing, codes given twice.

    One aggregation by ``(translation_table, version, code)``; each group then yields up to two
    problem rows. Codes compare exactly as text.
    """
    groups = code_translation.groupBy("translation_table", "version", "code").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("translated_value").isNull()).alias("null_values"),
    )
    problem = F.struct
    candidates = F.array(
        problem(F.lit("missing_code").alias("problem"), F.col("entries").alias("occurrences"),
                F.col("code").isNull().alias("hit")),
        problem(F.lit("missing_value").alias("problem"), F.col("null_values").alias("occurrences"),
                (F.col("code").isNotNull() & (F.col("null_values") > 0)).alias("hit")),
        problem(F.lit("duplicate_code").alias("problem"), F.col("entries").alias("occurrences"),
                (F.col("code").isNotNull() & (F.col("entries") > 1)).alias("hit")),
    )
    return (
        groups.select("translation_table", "version", "code",
                      F.explode(F.filter(candidates, lambda p: p["hit"])).alias("p"))
        .select("translation_table", "version", "code",
                F.col("p.problem").alias("problem"), F.col("p.occurrences").cast("bigint").alias("occurrences"))
    )


def dangling_references(references: DataFrame, code_translation: DataFrame) -> DataFrame:
    """References ``(job, translation_table, version)`` naming a version with no entry row."""
    versions = code_translation.select("translation_table", "version").distinct()
    return references.join(versions, ["translation_table", "version"], "left_anti").select(
        "job", "translation_table", "version"
    )


def coverage_profile(column_values: DataFrame, entries: DataFrame, source_column: str) -> DataFrame:
    """Profile one coded column: rows per distinct value (NULL included) and whether it translates.

    ``column_values`` has one column ``code`` holding the source values. Rows are counted per
    value with a partial aggregate before the shuffle, so a hot code costs no more than a rare one.
    """
    counted = column_values.groupBy(code_text(F.col("code")).alias("code")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    marked = entries.withColumn("__has_entry", F.lit(True))
    lookup = marked.select(F.col("code").alias("__entry_code"), "translated_value", "__has_entry")
    joined = counted.join(lookup, F.col("code") == F.col("__entry_code"), "left")
    return joined.select(
        F.lit(source_column).alias("source_column"),
        "code",
        "rows",
        "translated_value",
        (F.col("code").isNotNull() & F.coalesce(F.col("__has_entry"), F.lit(False))).alias("translates"),
    )


def coded_values(column_values: DataFrame, table: str, domain: str) -> DataFrame:
    """Rows per distinct code of one coded column: ``(translation_table, domain, code, rows)``; NULL codes are left out."""
    counted = column_values.groupBy(code_text(F.col("code")).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("code").isNotNull()).select(
        F.lit(table).alias("translation_table"), F.lit(domain).alias("domain"), "code", "rows")


def next_versions(entries: DataFrame, used: DataFrame, enum_code: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Draft the next version of every translation table that lacks codes which the data use.

    A new version keeps the latest version's entries that have a value, of a repeated code the one with the highest
    ``entry_id``, and adds the missing codes that ``enum_code`` labels in the column's domain. ``used`` comes from ``coded_values``.
    Returns the entries of the new versions and the codes that stay unknown with their rows. Tables that gain no code have neither
    a version nor entries.
    """
    latest = entries.groupBy("translation_table").agg(F.max("version").alias("version"))
    kept = entries.where(F.col("translated_value").isNotNull()).join(latest, ["translation_table", "version"], "left_semi").groupBy(
        "translation_table", "code").agg(F.max(F.struct("entry_id", "translated_value"))["translated_value"].alias("translated_value"))
    labels = enum_code.groupBy("domain", code_text(F.col("enum_id")).alias("code")).agg(F.min("value").alias("translated_value"))
    missing = used.join(kept, ["translation_table", "code"], "left_anti").join(labels, ["domain", "code"], "left")
    added = missing.where(F.col("translated_value").isNotNull())
    columns = ["translation_table", "code", "translated_value"]
    drafted = kept.join(added, "translation_table", "left_semi").select(*columns, F.lit("kept").alias("origin")).union(
        added.select(*columns, F.lit("added")))
    versions = drafted.join(latest, "translation_table").select(
        "translation_table", (F.col("version") + 1).cast("int").alias("version"), "code", "translated_value", "origin")
    unknown = missing.where(F.col("translated_value").isNull()).select("translation_table", "code", "rows")
    return versions, unknown
