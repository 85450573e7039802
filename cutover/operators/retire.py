"""Retirement audit: record retired rows in an append-only audit table, each identity once.

A retirement considers the source rows whose status text is one of the retired codes. Each
considered row is classed, in this order of tests:

1. ``null_identity`` – the identity is NULL (nothing can be recorded for it);
2. ``duplicate``     – the identity's text is already a ``row_identity`` of the audit table, or
   an earlier row of the same identity in this run is written;
3. ``untranslatable`` – the reason is NULL, has no entry in the pinned version, or its value
   is NULL;
4. ``written``       – one audit row ``(row_identity, retirement_reason, retired_at, mapping_version)``.

Rows of one identity are taken in the given read order. The source is first grouped by identity, with
partial aggregation before the shuffle, and only the groups meet the audit table. So a hot identity is
never one task's work. A dry run has no writes, so it does not recognise repeats within the run (each
repeat counts as would-write); its would-write count can exceed what an execute writes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.text import text_in
from cutover.operators.copy import DriftError
from cutover.operators.enums import translate
from cutover.plans.specs import TranslationRef
from cutover.sources.workspace import read_batches, write_batch

AUDIT_SCHEMA = "row_identity string, retirement_reason string, retired_at timestamp_ntz, mapping_version string"
AUDIT_COLUMNS = ["row_identity", "retirement_reason", "retired_at", "mapping_version"]


@dataclass(frozen=True)
class RetirementSpec:
    """What to retire: identity, status column and retired codes, reason and its translation."""

    identity: str
    status: str
    retired_codes: tuple[str, ...]
    reason: str
    reason_translation: TranslationRef
    mapping_version: str | None
    order_by: tuple[str, ...] = field(default_factory=tuple)

    def source_columns(self) -> list[str]:
        return list(dict.fromkeys([self.identity, self.status, self.reason, *self.order_by]))


def missing_columns(source_columns: list[str], audit_columns: list[str], spec: RetirementSpec) -> list[tuple[str, str]]:
    """Columns a retirement needs that the live source or audit table lacks, as ``(side, column)``; names compare exactly."""
    needed = {"source": (spec.source_columns(), source_columns), "target": (AUDIT_COLUMNS, audit_columns)}
    return [(side, name) for side, (names, live) in needed.items() for name in names if name not in live]


def _considered(source: DataFrame, spec: RetirementSpec, entries: DataFrame) -> DataFrame:
    status_type = source.schema[spec.status].dataType
    rows = source.select(*[F.col(f"`{c}`") for c in spec.source_columns()]).where(
        text_in(F.col(f"`{spec.status}`"), status_type, list(spec.retired_codes))
    )
    order = [F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate((*spec.order_by, spec.identity, spec.reason))]
    rows = rows.select(
        F.col(f"`{spec.identity}`").cast("string").alias("__id"),
        F.col(f"`{spec.reason}`").alias("__reason_code"),
        F.struct(*order).alias("__ord"),
    )
    return translate(rows, F.col("__reason_code"), entries, "__reason")


def _by_identity(rows: DataFrame, audit_identities: DataFrame) -> DataFrame:
    """Per identity: its rows, those with a reason, the first of these in read order, and whether it is audited."""
    has_reason = F.col("__reason").isNotNull()
    grouped = rows.groupBy("__id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("__reason").alias("n_reason"),
        F.min(F.when(has_reason, F.struct(F.col("__ord").alias("ord"), F.col("__reason").alias("reason")))).alias("first"),
    )
    known = audit_identities.select(F.col("row_identity").alias("__audit_id")).distinct()
    joined = grouped.join(known, F.col("__id") == F.col("__audit_id"), "left")
    return joined.select("__id", "n", "n_reason", "first", F.col("__audit_id").isNotNull().alias("audited"))


@dataclass(frozen=True)
class RetirementPlan:
    """The considered rows of one retirement, their identities, and what derives from them."""

    rows: DataFrame  # __id, __reason_code, __ord, __reason
    identities: DataFrame  # __id, n, n_reason, first, audited
    spec: RetirementSpec

    def _new(self) -> DataFrame:
        return self.identities.where(F.col("__id").isNotNull() & ~F.col("audited") & F.col("first").isNotNull())

    def audit_rows(self, retired_at) -> DataFrame:
        """The audit rows an execute appends: one per written identity."""
        return self._new().select(
            F.col("__id").alias("row_identity"),
            F.col("first.reason").alias("retirement_reason"),
            F.lit(retired_at).cast("timestamp_ntz").alias("retired_at"),
            F.lit(self.spec.mapping_version).cast("string").alias("mapping_version"),
        )

    def counts(self) -> DataFrame:
        """One row: considered, written, duplicates, untranslatable, null_identity (execute rule).

        A row without a reason is untranslatable when it comes before its identity's first row with one, and a
        duplicate after it. Only such rows are read a second time. They are counted right after they meet
        their identity, so adaptive execution may split a hot one.
        """
        null_id, fresh = F.col("__id").isNull(), ~F.col("audited")
        of_identities = self.identities.select(
            F.col("n").alias("considered"),
            (~null_id & fresh & F.col("first").isNotNull()).cast("bigint").alias("written"),
            F.when(~null_id & fresh & F.col("first").isNull(), F.col("n")).otherwise(0).alias("untranslatable"),
            F.when(null_id, F.col("n")).otherwise(0).alias("null_identity"),
        )
        mixed = self._new().where(F.col("n_reason") < F.col("n")).select("__id", F.col("first.ord").alias("__first"))
        early = self.rows.where(F.col("__reason").isNull()).join(mixed, "__id").where(F.col("__ord") < F.col("__first"))
        zero = F.lit(0).cast("bigint")
        of_early = early.select(zero.alias("considered"), zero.alias("written"),
                                F.lit(1).cast("bigint").alias("untranslatable"), zero.alias("null_identity"))
        names = ["considered", "written", "untranslatable", "null_identity"]
        sums = of_identities.unionByName(of_early).agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in names])
        duplicates = F.col("considered") - F.col("written") - F.col("untranslatable") - F.col("null_identity")
        return sums.select("considered", "written", duplicates.alias("duplicates"), "untranslatable", "null_identity")

    def dry_run_counts(self) -> DataFrame:
        """One row: considered, would_write, duplicates, untranslatable, without in-run repeats."""
        known, fresh = F.col("__id").isNotNull(), ~F.col("audited")

        def total(condition, value):
            return F.coalesce(F.sum(F.when(condition, value)), F.lit(0).cast("bigint"))

        return self.identities.agg(
            total(F.lit(True), F.col("n")).alias("considered"),
            total(known & fresh, F.col("n_reason")).alias("would_write"),
            total(known & ~fresh, F.col("n")).alias("duplicates"),
            total(known & fresh, F.col("n") - F.col("n_reason")).alias("untranslatable"),
        )


def plan_retirement(source: DataFrame, spec: RetirementSpec, audit_identities: DataFrame, entries: DataFrame) -> RetirementPlan:
    """Class every considered row of ``source`` against the audit identities and the reason entries."""
    rows = _considered(source, spec, entries)
    return RetirementPlan(rows, _by_identity(rows, audit_identities), spec)


@dataclass(frozen=True)
class AuditLog:
    """The append-only audit table: rows inherited from earlier tools plus this library's batches.

    ``seed`` holds audit rows written before (read-only, never changed); new rows go to
    ``table_dir`` one batch per run. The duplicate test reads both.
    """

    seed: DataFrame | None
    table_dir: str

    def appended(self, spark, exclude_batch: str | None = None) -> DataFrame:
        df = read_batches(spark, self.table_dir, AUDIT_SCHEMA + ", batch string", keep_batch=True)
        if exclude_batch is not None:
            df = df.where(F.col("batch") != F.lit(exclude_batch))
        return df.select(*AUDIT_COLUMNS)

    def identities(self, spark, exclude_batch: str | None = None) -> DataFrame:
        mine = self.appended(spark, exclude_batch).select("row_identity")
        if self.seed is None:
            return mine
        return self.seed.select(F.col("row_identity").cast("string").alias("row_identity")).unionByName(mine)

    def columns(self) -> list[str]:
        """Columns of the live audit table; one that does not exist yet is created with all of them."""
        return AUDIT_COLUMNS if self.seed is None else self.seed.columns


@dataclass(frozen=True)
class RetirementRun:
    considered: int
    written: int
    duplicates: int
    untranslatable: int
    null_identity: int


def execute_retirement(spark, source: DataFrame, spec: RetirementSpec, entries: DataFrame, audit: AuditLog,
                       retired_at, batch_id: str) -> RetirementRun:
    """Append this run's audit rows as one batch and return the run's counts.

    Refuses before any row is read when the live source or audit table lacks a needed column. The identities
    are stored once, beside the audit table; counts and audit rows both come from there. The duplicate
    test ignores the run's own batch, so repeating a batch id after a failure recomputes the same rows and
    replaces the batch instead of appending twice.
    """
    if missing := missing_columns(source.columns, audit.columns(), spec):
        raise DriftError("retirement", missing)
    plan = plan_retirement(source, spec, audit.identities(spark, exclude_batch=batch_id), entries)
    stored = write_batch(plan.identities, f"{audit.table_dir}_identities", batch_id)
    plan = replace(plan, identities=spark.read.schema(plan.identities.schema).parquet(stored))
    counts = plan.counts().first()
    write_batch(plan.audit_rows(retired_at), audit.table_dir, batch_id)
    return RetirementRun(counts["considered"], counts["written"], counts["duplicates"],
                         counts["untranslatable"], counts["null_identity"])
