"""Keyed reconciliation of an old table against its rebuilt view.

Both sides are tagged and unioned, then grouped once by identity: one shuffle, with partial
aggregation before it, so an identity that is hugely repeated on one side is combined map-side
instead of landing whole in one task. GROUP BY treats NULL keys as equal, so NULL identities on
both sides form one matching group. Counters, one-sided lists, inflation, the capped detail and
per-column counts all derive from the same per-identity frame.

Classes per identity: ``old_only`` (no view row), ``view_only`` (no old row), ``inflated`` (an old
row and two or more view rows), ``mismatched`` (one view row and some compared column differs,
NULL equal to NULL), else ``matched``. A Retired column whose view value is NULL is not compared.
When an identity has several old rows, the smallest old row (by compared columns) is compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cutover.functions.text import value_text

OLD_ONLY, VIEW_ONLY, INFLATED, MISMATCHED, MATCHED = "old_only", "view_only", "inflated", "mismatched", "matched"
DETAIL_CAP = 500
# Presence markers written in the detail for rows that cannot be compared cell by cell.
PRESENT = "<present>"
MISSING_OLD_ONLY = "<missing: old-only row>"
MISSING_VIEW_ONLY = "<missing: view-only row>"
INFLATION_OLD = "1 row"
INFLATION_VIEW_SUFFIX = " rows (row inflation, FR-014)"

#: Identities whose rows are fetched for an exact comparison after a screening; beyond this many, all rows are compared in one pass.
MOST_FETCHED = 2_000_000

COUNT_COLUMNS = ["rows_matched", "rows_old_only", "rows_view_only", "rows_with_column_mismatch", "rows_inflated"]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _presence(klass: Column) -> tuple[Column, Column]:
    """What stands for the old and the view value of an identity that is one-sided or inflated."""
    old = F.when(klass == OLD_ONLY, PRESENT).when(klass == VIEW_ONLY, MISSING_VIEW_ONLY).otherwise(INFLATION_OLD)
    inflated = F.concat(F.col("n_view").cast("string"), F.lit(INFLATION_VIEW_SUFFIX))
    return old, F.when(klass == OLD_ONLY, MISSING_OLD_ONLY).when(klass == VIEW_ONLY, PRESENT).otherwise(inflated)


@dataclass
class Reconciliation:
    """Per-identity frame ``(__id, n_old, n_view, old, view, diff, klass)`` and what derives from it."""

    frame: DataFrame
    identity: str
    compare: list[str]
    types: list[T.DataType]

    def counts(self) -> DataFrame:
        """One row of identity counts, the inflation flag and the has-discrepancies flag."""
        k = F.col("klass")
        agg = self.frame.agg(
            F.count_if(k == MATCHED).alias("rows_matched"),
            F.count_if(k == OLD_ONLY).alias("rows_old_only"),
            F.count_if(k == VIEW_ONLY).alias("rows_view_only"),
            F.count_if(k == MISMATCHED).alias("rows_with_column_mismatch"),
            F.count_if(k == INFLATED).alias("rows_inflated"),
        )
        return agg.select(
            *COUNT_COLUMNS,
            (F.col("rows_inflated") > 0).alias("row_inflation_flagged"),
            ((F.col("rows_old_only") + F.col("rows_view_only") + F.col("rows_with_column_mismatch")
              + F.col("rows_inflated")) > 0).alias("has_discrepancies"),
        )

    def one_sided(self) -> DataFrame:
        """Identities present on one side only, with ``side`` = old_only or view_only."""
        return self.frame.where(F.col("klass").isin(OLD_ONLY, VIEW_ONLY)).select(
            F.col("__id").alias(self.identity), F.col("klass").alias("side")
        )

    def inflation(self) -> DataFrame:
        """Identities the view repeats while the old table has them: old and view row counts."""
        return self.frame.where(F.col("klass") == INFLATED).select(
            F.col("__id").alias(self.identity), F.col("n_old").alias("old_rows"), F.col("n_view").alias("view_rows")
        )

    def differing_cells(self) -> DataFrame:
        """One row per differing cell of compared identities: id, ordinal, column, old and view values."""
        cells = F.array(*[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column_name"),
                value_text(F.col("old")[c], t).alias("old_value"),
                value_text(F.col("view")[c], t).alias("view_value"),
            )
            for i, (c, t) in enumerate(zip(self.compare, self.types, strict=True))
        ])
        return self.frame.where(F.col("klass") == MISMATCHED).select(
            "__id", F.explode(F.filter(cells, lambda x: F.array_contains(F.col("diff"), x["ordinal"]))).alias("cell")
        ).select("__id", "cell.*")

    def typed_cells(self, column: str) -> DataFrame:
        """Differing cells of one column with their typed old and view values."""
        i = self.compare.index(column)
        return self.frame.where((F.col("klass") == MISMATCHED) & F.array_contains("diff", F.lit(i))).select(
            F.col("__id").alias(self.identity),
            F.col("old")[column].alias("old_value"),
            F.col("view")[column].alias("view_value"),
        )

    def mismatch_by_column(self) -> DataFrame:
        """Mismatched identities per compared column (no cap); columns without a difference are absent."""
        names = F.array(*[F.lit(c) for c in self.compare])
        return (
            self.frame.where(F.col("klass") == MISMATCHED)
            .select(F.explode("diff").alias("ordinal"))
            .groupBy("ordinal")
            .agg(F.count(F.lit(1)).alias("mismatched_rows"))
            .select(F.element_at(names, F.col("ordinal") + 1).alias("column_name"), "mismatched_rows")
        )

    def json_lines(self) -> DataFrame:
        """Every discrepancy as one JSON object in a column ``line``, uncapped and in no order.

        The keys are always identity, column, old_value and view_value, null ones included. Values keep their types: integers are
        numbers, dates and texts are strings. One-sided and inflated identities have the markers of ``detail`` and no column.
        """
        def line(column: Column, old_value: Column, view_value: Column) -> Column:
            entry = F.struct(F.col("__id").alias("identity"), column.cast("string").alias("column"),
                             old_value.alias("old_value"), view_value.alias("view_value"))
            return F.to_json(entry, {"ignoreNullFields": "false"})

        cells = F.array(*[F.struct(F.lit(i).alias("ordinal"), line(F.lit(c), F.col("old")[c], F.col("view")[c]).alias("line"))
                          for i, c in enumerate(self.compare)])
        differing = F.transform(F.filter(cells, lambda x: F.array_contains(F.col("diff"), x["ordinal"])), lambda x: x["line"])
        k = F.col("klass")
        entries = F.when(k == MISMATCHED, differing).otherwise(F.array(line(F.lit(None), *_presence(k))))
        return self.frame.where(k != MATCHED).select(F.explode(entries).alias("line"))

    def detail(self, cap: int | None = DETAIL_CAP) -> DataFrame:
        """Discrepancy entries: the first ``cap`` in a fixed order, numbered from 1, or all of them, without number.

        Order: old-only identities, then view-only, then common ones (inflated and mismatched
        together); identities sorted by their text; a row's cells in compared-column order.
        Values are text: integers in decimal, dates yyyy-mm-dd, NULL stays NULL. The sort is a
        top-``cap`` per partition before one small merge.
        """
        k = F.col("klass")
        identity = F.col("__id").cast("string")

        def entry(section, ordinal, column, old_value, view_value) -> Column:
            return F.struct(
                F.lit(section).alias("section"), identity.alias("identity"), ordinal.cast("int").alias("ordinal"),
                column.cast("string").alias("column_name"), old_value.cast("string").alias("old_value"),
                view_value.cast("string").alias("view_value"),
            )

        presence = F.array(entry(
            F.when(k == OLD_ONLY, 0).when(k == VIEW_ONLY, 1).otherwise(2),
            F.lit(-1),
            F.lit(None),
            *_presence(k),
        ))
        cells = F.array(*[
            entry(F.lit(2), F.lit(i), F.lit(c), value_text(F.col("old")[c], t), value_text(F.col("view")[c], t))
            for i, (c, t) in enumerate(zip(self.compare, self.types, strict=True))
        ])
        differing = F.filter(cells, lambda x: F.array_contains(F.col("diff"), x["ordinal"]))
        # One branch over the per-identity frame: presence entries and differing cells together.
        entries = self.frame.where(k != MATCHED).select(
            F.explode(F.when(k == MISMATCHED, differing).otherwise(presence)).alias("e")
        ).select("e.*")
        order = [F.col("section"), F.col("identity").asc_nulls_first(), F.col("ordinal")]
        if cap is None:
            return entries.select("identity", "column_name", "old_value", "view_value")
        numbered = entries.orderBy(*order).limit(cap).withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return numbered.select("seq", "identity", "column_name", "old_value", "view_value")


def _side(df: DataFrame, identity: str, compare: list[str], is_old: bool, weight: str | None, casts: dict[str, T.DataType]) -> DataFrame:
    row = F.struct(*[(_q(c).cast(casts[c]) if c in casts else _q(c)).alias(c) for c in compare])
    return df.select(
        _q(identity).alias("__id"),
        F.lit(is_old).alias("__is_old"),
        (F.col(f"`{weight}`").cast("bigint") if weight else F.lit(1).cast("bigint")).alias("__n"),
        row.alias("__row"),
    )


def _groups(old_side: DataFrame, view_side: DataFrame) -> DataFrame:
    """Row counts and the smallest row of both sides for each identity: ``(__id, n_old, n_view, old, view)``."""
    is_old = F.col("__is_old")
    return old_side.unionByName(view_side).groupBy("__id").agg(
        F.sum(F.when(is_old, F.col("__n")).otherwise(0)).alias("n_old"),
        F.sum(F.when(~is_old, F.col("__n")).otherwise(0)).alias("n_view"),
        F.min(F.when(is_old, F.col("__row"))).alias("old"),
        F.min(F.when(~is_old, F.col("__row"))).alias("view"),
    )


def _joined_groups(old_side: DataFrame, view_side: DataFrame) -> DataFrame:
    """The rows of ``_groups`` for a view that is distributed by identity: only the old side is shuffled.

    A join doesn't match NULL with NULL, so rows without identity are grouped on their own.
    """
    known = F.col("__id").isNotNull()
    old, view = (side.where(known).groupBy("__id").agg(F.sum("__n").alias(f"n_{name}"), F.min("__row").alias(name))
                 for name, side in (("old", old_side), ("view", view_side)))
    counts = [F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_old", "n_view")]
    joined = old.join(view, "__id", "full").select("__id", *counts, "old", "view")
    return joined.unionByName(_groups(old_side.where(~known), view_side.where(~known)))


def reconcile(
    old: DataFrame,
    view: DataFrame,
    identity: str,
    compare: list[str] | None = None,
    *,
    retired: set[str] | frozenset[str] = frozenset(),
    view_identity: str | None = None,
    view_weight: str | None = None,
    view_by_identity: bool = False,
) -> Reconciliation:
    """Compare ``old`` and ``view`` keyed by ``identity``.

    ``compare`` defaults to every old column but the identity. Types are compared as typed
    values; where the two sides disagree on a column's type, both are compared as text.
    ``view_weight`` names a column saying how many view rows a row stands for, so a view whose
    repeats come from a join can be reconciled from a pre-aggregated side. ``view_by_identity`` says that
    the view joins its tables by the identity. Its rows then lie together already, so they are counted in
    place and joined with the old ones, instead of being shuffled again.
    """
    view_identity = view_identity or identity
    if compare is None:
        compare = [c for c in old.columns if c != identity]
    old_types = {f.name: f.dataType for f in old.schema.fields}
    view_types = {f.name: f.dataType for f in view.schema.fields}
    casts = {c: T.StringType() for c in compare if old_types[c] != view_types[c]}
    types = [casts.get(c, old_types[c]) for c in compare]

    old_side = _side(old, identity, compare, True, None, casts)
    view_side = _side(view.withColumnRenamed(view_identity, identity) if view_identity != identity else view,
                      identity, compare, False, view_weight, casts)
    grouped = _joined_groups(old_side, view_side) if view_by_identity else _groups(old_side, view_side)
    differs = []
    for i, c in enumerate(compare):
        o, v = F.col("old")[c], F.col("view")[c]
        bad = ~o.eqNullSafe(v)
        if c in retired:
            bad = bad & v.isNotNull()
        differs.append(F.when(bad, F.lit(i)))
    comparable = (F.col("n_old") > 0) & (F.col("n_view") == 1)
    diff = F.when(comparable, F.filter(F.array(*differs), lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<int>")
    )
    frame = grouped.select("__id", "n_old", "n_view", "old", "view", diff.alias("diff"))
    klass = (
        F.when(F.col("n_view") == 0, F.lit(OLD_ONLY))
        .when(F.col("n_old") == 0, F.lit(VIEW_ONLY))
        .when(F.col("n_view") >= 2, F.lit(INFLATED))
        .when(F.size("diff") > 0, F.lit(MISMATCHED))
        .otherwise(F.lit(MATCHED))
    )
    return Reconciliation(frame.withColumn("klass", klass), identity, compare, types)


def row_digest(columns: list[Column]) -> Column:
    """A 64-bit digest of typed values in which NULL differs from every value.

    ``xxhash64`` skips NULL inputs, so a NULL in one column and the same value shifted to a
    neighbouring one would collide; a NULL bitmask hashed alongside the values prevents that.
    """
    mask = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.xxhash64(*columns, mask)


def reconcile_digest(old: DataFrame, view: DataFrame, identity: str, compare: list[str] | None = None) -> DataFrame:
    """Identity counts comparing one digest per row instead of every cell.

    Each row shrinks to ``(identity, side, digest)`` before the shuffle, so the exchange carries
    two longs per row whatever the width. Equal rows always give equal digests; a differing row
    is missed only when its digests collide (about 2^-64 per row). One-sided and inflated
    counts are exact.
    """
    if compare is None:
        compare = [c for c in old.columns if c != identity]

    def side(df: DataFrame, is_old: bool) -> DataFrame:
        return df.select(
            _q(identity).alias("__id"),
            F.lit(is_old).alias("__is_old"),
            row_digest([_q(c) for c in compare]).alias("__digest"),
        )

    is_old = F.col("__is_old")
    grouped = side(old, True).unionByName(side(view, False)).groupBy("__id").agg(
        F.count_if(is_old).alias("n_old"),
        F.count_if(~is_old).alias("n_view"),
        F.min(F.when(is_old, F.col("__digest"))).alias("old_digest"),
        F.min(F.when(~is_old, F.col("__digest"))).alias("view_digest"),
    )
    klass = (
        F.when(F.col("n_view") == 0, F.lit(OLD_ONLY))
        .when(F.col("n_old") == 0, F.lit(VIEW_ONLY))
        .when(F.col("n_view") >= 2, F.lit(INFLATED))
        .when(F.col("old_digest") != F.col("view_digest"), F.lit(MISMATCHED))
        .otherwise(F.lit(MATCHED))
    )
    k = F.col("klass")
    return grouped.select(klass.alias("klass")).agg(
        F.count_if(k == MATCHED).alias("rows_matched"),
        F.count_if(k == OLD_ONLY).alias("rows_old_only"),
        F.count_if(k == VIEW_ONLY).alias("rows_view_only"),
        F.count_if(k == MISMATCHED).alias("rows_with_column_mismatch"),
        F.count_if(k == INFLATED).alias("rows_inflated"),
    )


def _wide_digest(columns: list[Column]) -> Column:
    """Two digests of a row: 128 bits, so that different rows don't meet in tables of any size."""
    return F.struct(row_digest(columns).alias("a"), row_digest([F.lit("second"), *columns]).alias("b"))


def screen(old: DataFrame, view: DataFrame, identity: str, compare: list[str], retired: set[str] | frozenset[str] = frozenset()) -> DataFrame:
    """Row counts of each identity and whether digests prove its rows equal: ``(__id, n_old, n_view, same)``.

    Rows shrink to an identity and a digest before the shuffle. ``same`` needs one row on each side; Retired columns are left out of the
    digest and must be NULL in the view. Both sides must have the same column types.
    """
    kept = [_q(c) for c in compare if c not in retired]
    filled = F.coalesce(*[_q(c).cast("string") for c in retired], F.lit(None)).isNotNull() if retired else F.lit(False)

    def side(df: DataFrame, is_old: bool) -> DataFrame:
        return df.select(_q(identity).alias("__id"), F.lit(is_old).alias("is_old"), _wide_digest(kept).alias("digest"),
                         F.lit(False).alias("filled") if is_old else filled.alias("filled"))

    is_old = F.col("is_old")
    columns = {"a": "digest.a", "b": "digest.b"}
    groups = side(old, True).unionByName(side(view, False)).groupBy("__id").agg(
        F.count_if(is_old).alias("n_old"), F.count_if(~is_old).alias("n_view"), F.count_if("filled").alias("filled"),
        *[f(c).alias(f"{f.__name__}_{name}") for name, c in columns.items() for f in (F.min, F.max)])
    equal = (F.col("min_a") == F.col("max_a")) & (F.col("min_b") == F.col("max_b"))
    single = (F.col("n_old") == 1) & (F.col("n_view") == 1) & (F.col("filled") == 0)
    return groups.select("__id", "n_old", "n_view", (single & equal).alias("same"))


def reconcile_screened(old: DataFrame, view: Callable[[DataFrame | None], DataFrame], identity: str, store: Callable[[DataFrame], DataFrame],
                       compare: list[str] | None = None, *, retired: set[str] | frozenset[str] = frozenset()) -> Reconciliation:
    """``reconcile`` in two passes, for wide tables that are mostly equal: whole rows are shuffled only where digests differ.

    ``view`` builds the view, given a small table of identities only for those. ``store`` writes the screened identities and reads
    them back, so that the first pass runs once. If more than ``MOST_FETCHED`` differ, or column types do, all rows are compared.
    The rows of matched identities are not kept; everything else equals the result of ``reconcile``.
    """
    compare = compare or [c for c in old.columns if c != identity]
    whole = view(None)
    if any(old.schema[c].dataType != whole.schema[c].dataType for c in compare):
        return reconcile(old, whole, identity, compare, retired=retired)
    groups = store(screen(old, whole, identity, compare, retired))
    differing = groups.where(~F.col("same")).select(F.col("__id").alias(identity))
    if differing.count() > MOST_FETCHED:
        return reconcile(old, whole, identity, compare, retired=retired)
    exact = reconcile(only(old, identity, differing), view(differing), identity, compare, retired=retired)
    kinds = exact.frame.schema
    same = groups.where("same").select("__id", "n_old", "n_view", *[F.lit(None).cast(kinds[c].dataType).alias(c) for c in ("old", "view")],
                                       F.array().cast("array<int>").alias("diff"), F.lit(MATCHED).alias("klass"))
    return replace(exact, frame=exact.frame.unionByName(same))


def only(table: DataFrame, identity: str, identities: DataFrame) -> DataFrame:
    """The rows of ``identities``, of which there are at most ``MOST_FETCHED``; NULL matches NULL."""
    wanted = F.broadcast(identities.select(F.col(identity).alias("__wanted")))
    return table.join(wanted, _q(identity).eqNullSafe(F.col("__wanted")), "left_semi")
