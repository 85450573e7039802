"""Mapped copy: rename and translate source columns into a target, setting aside untranslatable rows.

``plan_copy`` builds one lazy frame holding, per source row, the target columns, the source
values of every link and the list of source columns that did not translate. Everything else
(rows to write, rows set aside, counters, sample, the execute itself) derives from that frame,
so the source is scanned once per output and never collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators.enums import translate
from cutover.plans.specs import ColumnLink, TranslationRef

UNTRANSLATABLE = "__untranslatable"
SOURCE = "__source"


class DriftError(RuntimeError):
    """Needed columns are missing from the live source or target; nothing was written."""

    def __init__(self, job: str, missing: list[tuple[str, str]]):
        super().__init__(f"{job}: columns missing: " + ", ".join(f"{side} {name}" for side, name in missing))
        self.missing = missing


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def missing_columns(links: list[ColumnLink], source_columns: list[str], target_columns: list[str] | None) -> list[tuple[str, str]]:
    """Linked columns absent from the live relations, as ``(side, column)`` pairs in link order.

    Names compare exactly. A target column is only checked when the target's columns are known.
    """
    source_set, missing = set(source_columns), []
    for link in links:
        if link.source not in source_set and ("source", link.source) not in missing:
            missing.append(("source", link.source))
    if target_columns is not None:
        target_set = set(target_columns)
        for link in links:
            if link.target not in target_set and ("target", link.target) not in missing:
                missing.append(("target", link.target))
    return missing


def drift_frame(spark: SparkSession, links: list[ColumnLink], source: DataFrame, target_columns: list[str]) -> DataFrame:
    """The pre-execute drift check as a DataFrame ``(side, column_name)``; reads no data rows."""
    rows = missing_columns(links, source.columns, target_columns)
    return spark.createDataFrame(rows, "side string, column_name string")


@dataclass
class CopyPlan:
    """The translated frame of one mapped copy and the views derived from it."""

    frame: DataFrame
    targets: list[str]
    sources: list[str]

    def flagged(self) -> Column:
        return F.size(F.col(UNTRANSLATABLE)) > 0

    def written(self) -> DataFrame:
        """Rows an execute writes: every link translated. Target columns only."""
        return self.frame.where(~self.flagged()).select(*[_quoted(t) for t in self.targets])

    def set_aside(self) -> DataFrame:
        """Rows left out: the linked source values and the untranslatable columns, comma-joined."""
        return self.frame.where(self.flagged()).select(
            *[F.col(SOURCE)[s].alias(s) for s in self.sources],
            F.array_join(F.col(UNTRANSLATABLE), ",").alias("untranslatable_columns"),
        )

    def aside_row(self, **more: Column) -> Column:
        """What is kept of a row that is set aside: source values, untranslatable columns and ``more``."""
        return F.struct(*[F.col(SOURCE)[s].alias(s) for s in self.sources],
                        F.array_join(F.col(UNTRANSLATABLE), ",").alias("untranslatable_columns"),
                        *[value.alias(name) for name, value in more.items()])

    def stored(self, cause: Column | None = None) -> DataFrame:
        """Every row as a run stores it, in one pass over the source.

        Rows to write have the target columns; rows ``set_aside`` have their source values and untranslatable columns
        as ``set_aside_row`` instead. With ``cause``, rows that have one are set aside, and it is kept with them.
        """
        flagged = self.flagged() if cause is None else cause.isNotNull()
        aside = self.aside_row() if cause is None else self.aside_row(cause=cause)
        return self.frame.select(*[F.when(~flagged, _quoted(t)).alias(t) for t in self.targets],
                                 F.when(flagged, aside).alias("set_aside_row"), flagged.alias("set_aside"))

    def sample(self, rows: int) -> list[dict]:
        """The rows with the smallest values of the first linked column, set-aside ones included, as text.

        The smallest values are found first, from that column alone; only their rows are translated.
        """
        key = F.col(SOURCE)[self.sources[0]]
        smallest = [r[0] for r in self.frame.select(key).orderBy(key.asc_nulls_last()).limit(rows).collect() if r[0] is not None]

        def as_text(names: list[str], values) -> Column:
            return F.create_map(*[part for n in names for part in (F.lit(n), values(n).cast("string"))])

        first = self.frame.where(key.isin(smallest)).orderBy(key, F.col(SOURCE)).limit(rows)
        return [r.asDict(recursive=True) for r in first.select(
            as_text(self.sources, lambda n: F.col(SOURCE)[n]).alias("source"),
            F.when(~self.flagged(), as_text(self.targets, _quoted)).alias("target"),
            F.array_join(F.col(UNTRANSLATABLE), ",").alias("untranslatable_columns"),
        ).collect()]

    def preview(self) -> DataFrame:
        """Every row with its translated form and flags, as a dry run shows it."""
        return self.frame.select(
            *[F.col(SOURCE)[s].alias(f"source_{s}") for s in self.sources],
            *[_quoted(t) for t in self.targets],
            F.array_join(F.col(UNTRANSLATABLE), ",").alias("untranslatable_columns"),
            self.flagged().alias("flagged"),
        )

    def counters(self, mode: str | None = None) -> DataFrame:
        """One row: rows read, written (or would-be written) and flagged, and the run outcome."""
        agg = self.frame.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(self.flagged()).alias("rows_flagged"),
        )
        cols = [] if mode is None else [F.lit(mode).alias("mode")]
        return agg.select(
            *cols,
            "rows_read",
            (F.col("rows_read") - F.col("rows_flagged")).alias("rows_written"),
            "rows_flagged",
            outcome(F.col("rows_flagged")).alias("outcome"),
        )


def outcome(rows_flagged: Column) -> Column:
    """'completed' when nothing was flagged, else 'partially_completed'."""
    return F.when(rows_flagged == 0, F.lit("completed")).otherwise(F.lit("partially_completed"))


def plan_copy(
    source: DataFrame,
    links: list[ColumnLink],
    translations: dict[TranslationRef, DataFrame],
    *,
    absent_as_null: bool = False,
) -> CopyPlan:
    """Translate ``source`` through ``links``.

    * A target linked twice takes the value of the later link (the earlier one is not written).
    * A link with a translation looks the source value's text up in that version's entries;
      NULL, unknown codes and NULL values are untranslatable and the source column is listed,
      in link order, in the row's untranslatable list (a source linked twice is listed twice).
    * ``absent_as_null`` lets a dry run read a source column that does not exist as NULL;
      otherwise a missing column raises ``DriftError`` before anything is read.
    """
    missing = [c for side, c in missing_columns(links, source.columns, None) if side == "source"]
    if missing and not absent_as_null:
        raise DriftError("copy", [("source", c) for c in missing])

    df = source
    values: dict[str, Column] = {}
    bad: list[tuple[str, Column]] = []
    sources: list[str] = []
    for i, link in enumerate(links):
        src = _quoted(link.source) if link.source not in missing else F.lit(None).cast("string")
        if link.source not in sources:
            sources.append(link.source)
        if link.translation is not None:
            name = f"__value{i}"
            df = translate(df, src, translations[link.translation], name)
            value = F.col(name)
            bad.append((link.source, value.isNull()))
        else:
            value = src
        values[link.target] = value

    if bad:
        untranslatable = F.filter(F.array(*[F.when(b, F.lit(n)) for n, b in bad]), lambda x: x.isNotNull())
    else:
        untranslatable = F.array().cast("array<string>")
    source_struct = F.struct(*[
        (_quoted(s) if s not in missing else F.lit(None).cast("string")).alias(s) for s in sources
    ])
    frame = df.select(
        *[v.alias(t) for t, v in values.items()],
        source_struct.alias(SOURCE),
        untranslatable.alias(UNTRANSLATABLE),
    )
    return CopyPlan(frame=frame, targets=list(values), sources=sources)


@dataclass(frozen=True)
class WriteRules:
    """What a target demands of its rows: key columns, filled and unique together, and further filled columns."""

    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()

    def required(self) -> list[str]:
        return list(dict.fromkeys([*self.primary_key, *self.not_null]))


class WriteRuleError(RuntimeError):
    """The target's rules reject rows of the batch; nothing was published."""

    def __init__(self, job: str, rows_violating: int, broken: list[tuple[str, str, int]]):
        super().__init__(f"{job}: {rows_violating} rows break " + ", ".join(f"{rule}:{column}:{rows}" for rule, column, rows in broken))
        self.rows_violating, self.broken = rows_violating, broken


def rule_violations(batch: DataFrame, rules: WriteRules, existing: DataFrame | None = None) -> DataFrame:
    """One row: ``rows_violating``, each bad row counted once, and ``broken`` with a count for each rule and column.

    * ``not_null``: rows with NULL in a required column;
    * ``duplicate_key``: rows whose key occurs more than once in the batch, plus, when the
      target's current rows are given, rows whose key is already there.

    All comes from one grouping by the key, with partial counts before the shuffle, so a hot key costs no more than others.
    """
    required, keys = rules.required(), [_quoted(k) for k in rules.primary_key]
    null_in = [F.count_if(_quoted(c).isNull()).alias(f"null{i}") for i, c in enumerate(required)]
    any_null = reduce(Column.__or__, [_quoted(c).isNull() for c in required], F.lit(False))
    groups = batch.groupBy(*[k.alias(f"key{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"), *null_in
    )
    repeated = F.lit(False)
    if keys:
        repeated = reduce(Column.__and__, [F.col(f"key{i}").isNotNull() for i in range(len(keys))]) & (F.col("n") > 1)
    if keys and existing is not None:
        present = existing.select(*[k.alias(f"key{i}") for i, k in enumerate(keys)]).distinct().withColumn("present", F.lit(True))
        groups = groups.join(present, [f"key{i}" for i in range(len(keys))], "left")
        repeated = repeated | F.col("present").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    counts = [("not_null", c, total(F.col(f"null{i}"))) for i, c in enumerate(required)]
    if keys:
        counts.append(("duplicate_key", ",".join(rules.primary_key), total(F.when(repeated, F.col("n")))))
    entries = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), n.alias("violating_rows")) for rule, c, n in counts]
    violating = total(F.when(repeated, F.col("n")).otherwise(F.col("nulls"))).alias("rows_violating")
    if not entries:
        return groups.agg(violating, F.array().cast("array<struct<rule:string,column_name:string,violating_rows:bigint>>").alias("broken"))
    found = groups.agg(violating, F.array(*entries).alias("broken"))
    return found.select("rows_violating", F.filter("broken", lambda b: b["violating_rows"] > 0).alias("broken"))


def constraint_violations(batch: DataFrame, primary_key: list[str], not_null: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Rows of a batch the target would reject, one row per violated rule and column; see ``rule_violations``."""
    found = rule_violations(batch, WriteRules(tuple(primary_key), tuple(not_null)), existing)
    return found.select(F.explode("broken").alias("b")).select("b.*")
