"""One commit for all that a copy writes: target rows, set-aside rows and the run record.

A run stores its rows in a folder of its own, which no reader looks at yet. The run record, written last, names that folder
and says which earlier ones it replaces. Readers follow the finished records. So a run that stops anywhere, or is refused,
leaves the target, the set-aside rows and the records as they were. Runs of one job follow each other; if two overlap, readers
still see the rows of whole runs only.

A catch-up stores only the rows that it adds, changes or removes. Readers take the newest version of such a row. The next full
copy replaces all of them, so that reading stays cheap.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from cutover.operators import runs
from cutover.operators.copy import CopyPlan, WriteRuleError, WriteRules, rule_violations
from cutover.sources.workspace import Workspace, discard, finished_batches

#: Which rows of earlier runs a run replaces: all of the job's, those set aside, or none.
EVERYTHING, SET_ASIDE, NOTHING = "everything", "set_aside", "nothing"
#: Or those with the same key, and all set aside; the name of the key column follows.
SAME_KEY = "same_key:"
#: What a catch-up does to a row of the target.
ADDED, CHANGED, REMOVED = "added", "changed", "removed"
CHANGE = "row_change"
#: Rows in the sample of a run record.
SAMPLE_ROWS = 5


@dataclass(frozen=True)
class Live:
    """Folders of the runs that make up a job's target and its set-aside rows now, and the number of the last commit."""

    target: list[str]
    set_aside: list[str]
    number: int
    run_ids: frozenset[str]
    #: Folders of catch-ups in the target, with the key column of each.
    catch_ups: dict[str, str] = field(default_factory=dict)


def live_runs(spark: SparkSession, ws: Workspace, job: str) -> Live:
    """Follow the finished run records of a job."""
    if not finished_batches(spark, ws.records(runs.RUNS)):
        return Live([], [], 0, frozenset())
    records = runs.read_records(spark, ws, runs.RUNS).where((F.col("definition") == job) & F.col("folder").isNotNull())
    target, set_aside, number, run_ids, catch_ups = [], [], 0, set(), {}
    for record in sorted(records.select("commit_number", "run_id", "folder", "replaces").collect()):
        target = [] if record.replaces == EVERYTHING else target
        set_aside = set_aside if record.replaces == NOTHING else []
        target, set_aside = [*target, record.folder], [*set_aside, record.folder]
        number, run_ids = record.commit_number, run_ids | {record.run_id}
        if record.replaces.startswith(SAME_KEY):
            catch_ups[record.folder] = record.replaces.removeprefix(SAME_KEY)
    return Live(target, set_aside, number, frozenset(run_ids), {f: key for f, key in catch_ups.items() if f in target})


def _read(spark: SparkSession, ws: Workspace, job: str, folders: list[str], schema: StructType) -> DataFrame:
    parts = [StructField("run", StringType()), StructField("set_aside", BooleanType())]
    whole = StructType([f for f in schema.fields if f.name != "set_aside"] + parts)
    if not folders:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).option("basePath", ws.copies(job)).parquet(*[ws.path(f) for f in folders])


def target_rows(spark: SparkSession, ws: Workspace, job: str, schema: StructType | str, live: Live | None = None) -> DataFrame:
    """The rows of a job's target, with the columns of ``schema``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    live = live or live_runs(spark, ws, job)
    columns = [F.col(f"`{n}`") for n in schema.names]
    if not any(folder in live.catch_ups for folder in live.target):
        return _read(spark, ws, job, live.target, schema).where(~F.col("set_aside")).select(*columns)
    return _newest(spark, ws, job, schema, live).select(*columns)


def _newest(spark: SparkSession, ws: Workspace, job: str, schema: StructType, live: Live) -> DataFrame:
    """The target's rows without those that a later catch-up has changed or removed.

    Only the keys that catch-ups touched are joined, each with the last run that touched it.
    """
    stored = StructType([*schema.fields, StructField(CHANGE, StringType())])
    place = F.array_position(F.array(*[F.lit(folder.rpartition("run=")[2]) for folder in live.target]), F.col("run"))
    catch_ups = [folder for folder in live.target if folder in live.catch_ups]
    key = F.col(f"`{live.catch_ups[catch_ups[-1]]}`")
    touched = _read(spark, ws, job, catch_ups, stored).where(F.col(CHANGE).isNotNull())
    last = touched.groupBy(key.alias("__touched")).agg(F.max(place).alias("__last"))
    rows = _read(spark, ws, job, live.target, stored).where(~F.col("set_aside")).withColumn("__place", place)
    rows = rows.join(last, key == F.col("__touched"), "left").where(F.col("__last").isNull() | (F.col("__place") >= F.col("__last")))
    return rows.where(~F.col(CHANGE).eqNullSafe(REMOVED))


def set_aside_rows(spark: SparkSession, ws: Workspace, job: str, plan: CopyPlan, live: Live | None = None) -> DataFrame:
    """The rows that a job has set aside: the linked source columns of ``plan`` and ``untranslatable_columns``."""
    live = live or live_runs(spark, ws, job)
    stored = _read(spark, ws, job, live.set_aside, plan.stored().schema).where("set_aside")
    return stored.select("set_aside_row.*")


def target_columns(spark: SparkSession, ws: Workspace, job: str, live: Live | None = None) -> list[str] | None:
    """Columns of a job's live target; None when no run has written it yet."""
    folders = (live or live_runs(spark, ws, job)).target
    if not folders:
        return None
    stored = spark.read.option("basePath", ws.copies(job)).parquet(ws.path(folders[-1])).columns
    return [name for name in stored if name not in ("run", "set_aside", "set_aside_row", CHANGE)]


def stage_copy(plan: CopyPlan, ws: Workspace, job: str, run_id: str) -> tuple[str, int, int]:
    """Store the rows of a run where no reader sees them; return the folder, the rows read and those set aside.

    Rows are translated and written in one pass, which also counts them. A folder that a stopped run of the same id left
    is replaced.
    """
    return stage_rows(plan.stored(), ws, job, run_id)


def stage_rows(stored: DataFrame, ws: Workspace, job: str, run_id: str) -> tuple[str, int, int]:
    """The same for rows that are in the layout of ``CopyPlan.stored`` already."""
    folder, counts = f"copies/{job}/run={run_id}", Observation("copy")
    rows = stored.observe(counts, F.count(F.lit(1)).alias("read"), F.count_if("set_aside").alias("flagged"))
    rows.write.mode("overwrite").partitionBy("set_aside").parquet(ws.path(folder))
    return folder, counts.get["read"], counts.get["flagged"]


def execute_copy(spark: SparkSession, ws: Workspace, job: str, plan: CopyPlan, run_id: str, started, *, mode: str = "execute",
                 replaces: str = EVERYTHING, rules: WriteRules | None = None, sample: bool = True, live: Live | None = None) -> dict:
    """Stage the rows of a copy, check them against the target's rules, and publish them with the run record.

    Rows that break a rule make the whole run fail: its record has no rows written, and ``WriteRuleError`` names
    the rules. A run id that is committed already is not run again. Returns the record.
    """
    live = live or live_runs(spark, ws, job)
    if run_id in live.run_ids:
        return runs.read_records(spark, ws, runs.RUNS).where(F.col("run_id") == run_id).first().asDict()
    folder, read, flagged = stage_copy(plan, ws, job, run_id)
    record = {"rows_read": read, "rows_flagged": flagged, "sample": plan.sample(SAMPLE_ROWS) if sample else None}
    if rules:
        schema = plan.written().schema
        staged = target_rows(spark, ws, job, schema, Live([folder], [], 0, frozenset()))
        existing = None if replaces == EVERYTHING or not live.target else target_rows(spark, ws, job, schema, live)
        found = rule_violations(staged, rules, existing).first()
        record["rows_violating"] = found.rows_violating
        if found.rows_violating:
            discard(spark, ws.path(folder))
            failed = runs.run_record(run_id, job, mode, started, outcome="failed", rows_written=0, error_code="write_constraint_violation", **record)
            runs.append_records(spark, ws, runs.RUNS, run_id, [failed])
            raise WriteRuleError(job, found.rows_violating, [tuple(b) for b in found.broken])
    done = runs.run_record(run_id, job, mode, started, outcome="partially_completed" if flagged else "completed", rows_written=read - flagged,
                           commit_number=live.number + 1, folder=folder, replaces=replaces, **record)
    runs.append_records(spark, ws, runs.RUNS, run_id, [done])
    return done


def execute_catch_up(spark: SparkSession, ws: Workspace, job: str, plan: CopyPlan, key: str, run_id: str, started) -> DataFrame:
    """Make a job's target equal to what ``plan`` would write, storing only the rows that differ, in one commit.

    Returns a row for each one touched: ``change`` (added, changed or removed) and the target's columns with their new values, for
    a removed row the old ones. NULL equals NULL. The set-aside rows of ``plan`` replace the earlier ones. ``key`` must be filled and
    unique on both sides: otherwise ``WriteRuleError`` is raised and nothing changes. Target and source meet in one
    shuffle by key.
    """
    live, schema = live_runs(spark, ws, job), plan.written().schema
    stored = plan.stored().schema
    row = F.struct(*[F.col(f"`{n}`") for n in schema.names])
    nothing = {name: F.lit(None).cast(kind) for name, kind in (("before", schema), ("after", schema), ("aside", stored["set_aside_row"].dataType))}

    def side(frame: DataFrame, is_new: bool, **values) -> DataFrame:
        return frame.select(F.col(f"`{key}`").alias("key"), F.lit(is_new).alias("is_new"),
                            *[values.get(name, empty).alias(name) for name, empty in nothing.items()])

    both = side(target_rows(spark, ws, job, schema, live), False, before=row).union(
        side(plan.frame, True, after=F.when(~plan.flagged(), row), aside=F.when(plan.flagged(), plan.aside_row())))
    rows = both.groupBy("key").agg(F.min("before").alias("before"), F.min("after").alias("after"), F.min("aside").alias("aside"),
                                   F.count_if("is_new").alias("new_rows"), F.count_if(~F.col("is_new")).alias("old_rows"))
    before, after, aside = F.col("before"), F.col("after"), F.col("aside")
    bad_key = F.col("key").isNull() | (F.col("new_rows") > 1) | (F.col("old_rows") > 1)
    change = (F.when(bad_key, "bad_key").when(before.isNull() & after.isNotNull(), ADDED)
              .when(before.isNotNull() & after.isNull(), REMOVED).when(~before.eqNullSafe(after), CHANGED))

    def entry(values, set_aside_row, kind):
        return F.struct(values.alias("row"), set_aside_row.alias("set_aside_row"), kind.alias(CHANGE))

    entries = F.array_compact(F.array(
        F.when(change.isNotNull(), entry(F.coalesce(after, before), nothing["aside"], change)),
        F.when(aside.isNotNull(), entry(nothing["after"], aside, F.lit(None).cast("string"))),
    ))
    touched = rows.select(F.explode(entries).alias("e")).select("e.row.*", "e.set_aside_row", f"e.{CHANGE}",
                                                                F.col("e.set_aside_row").isNotNull().alias("set_aside"))
    folder, _, flagged = stage_rows(touched, ws, job, run_id)
    staged = _read(spark, ws, job, [folder], StructType([*schema.fields, StructField(CHANGE, StringType())])).where(~F.col("set_aside"))
    changes = {r[CHANGE]: r["count"] for r in staged.groupBy(CHANGE).count().collect()}
    if "bad_key" in changes:
        discard(spark, ws.path(folder))
        raise WriteRuleError(job, changes["bad_key"], [("duplicate_key", key, changes["bad_key"])])
    runs.append_records(spark, ws, runs.RUNS, run_id, [runs.run_record(
        run_id, job, "catch_up", started, outcome="partially_completed" if flagged else "completed",
        rows_written=changes.get(ADDED, 0) + changes.get(CHANGED, 0), rows_flagged=flagged, commit_number=live.number + 1,
        folder=folder, replaces=SAME_KEY + key, changes={kind: changes.get(kind, 0) for kind in (ADDED, CHANGED, REMOVED)},
    )])
    return staged.select(F.col(CHANGE).alias("change"), *[F.col(f"`{n}`") for n in schema.names])
