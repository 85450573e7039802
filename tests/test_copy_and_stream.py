"""Mapped copy rules on small made-up rows, and the copy stream across restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cutover.operators import enums
from cutover.operators.copy import DriftError, constraint_violations, plan_copy
from cutover.plans.specs import ColumnLink, TranslationRef
from cutover.sources.workspace import Workspace
from cutover.streaming.copy_stream import copied_rows, start_copy_stream, stream_counts

# Translation entries made up for the test: a padded code and an entry without value.
ENTRIES = [(1, "s", 1, "1", "Active"), (2, "s", 1, "2", "Suspended"), (3, "s", 1, " 3", "Padded"),
           (4, "s", 1, "4", None)]
REF = TranslationRef("s", 1)


def _entries(spark):
    df = spark.createDataFrame(ENTRIES, "entry_id bigint, translation_table string, version int, code string, "
                                        "translated_value string")
    return enums.load_translation(df, REF)


def test_translate_quarantine_and_counts(spark):
    source = spark.createDataFrame([(1, 1), (2, 2), (3, 9), (4, 3), (5, None), (6, 4)], "account_id int, status_code int")
    links = [ColumnLink("account_id", "id"), ColumnLink("status_code", "status", REF)]
    plan = plan_copy(source, links, {REF: _entries(spark)})
    assert sorted(tuple(r) for r in plan.written().collect()) == [(1, "Active"), (2, "Suspended")]
    aside = sorted(r["account_id"] for r in plan.set_aside().collect())
    assert aside == [3, 4, 5, 6]
    c = plan.counters().first()
    assert (c["rows_read"], c["rows_written"], c["rows_flagged"], c["outcome"]) == (6, 2, 4, "partially_completed")


def test_missing_source_column_refused_unless_dry_run(spark):
    source = spark.createDataFrame([(1,)], "account_id int")
    links = [ColumnLink("account_id", "id"), ColumnLink("tier", "tier")]
    with pytest.raises(DriftError):
        plan_copy(source, links, {})
    assert plan_copy(source, links, {}, absent_as_null=True).written().first()["tier"] is None


def test_invalid_version_is_refused(spark):
    df = spark.createDataFrame([(1, "s", 1, "1", "A"), (2, "s", 1, "1", "B")],
                               "entry_id bigint, translation_table string, version int, code string, translated_value string")
    with pytest.raises(enums.TranslationError):
        enums.load_translation(df, REF)
    with pytest.raises(enums.TranslationError):
        enums.load_translation(df, TranslationRef("s", 7))
    lenient = enums.load_translation(df, REF, strict=False).collect()
    assert [tuple(r) for r in lenient] == [("1", "B")]


def test_constraint_violations(spark):
    batch = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "id int, status string")
    got = sorted(tuple(r) for r in constraint_violations(batch, ["id"], ["status"]).collect())
    assert got == [("duplicate_key", "id", 2), ("not_null", "id", 1), ("not_null", "status", 1)]


def test_stream_restart_writes_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="cutover-stream-test-")
    arrivals = f"{root}/arrivals"
    rows = [(i, i % 4 + 1 if i % 5 else None) for i in range(40)]
    schema = "transaction_id bigint, transaction_type_enum_id int"
    for part in range(2):
        chunk = [r for r in rows if r[0] % 3 == part]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{arrivals}/part{part}")
    ws = Workspace(f"{root}/ws")
    links = [ColumnLink("transaction_id", "id"), ColumnLink("transaction_type_enum_id", "transaction_type", REF)]
    translations = {REF: _entries(spark)}
    from pyspark.sql.types import StructType
    struct = StructType.fromDDL(schema)
    start_copy_stream(spark, f"{arrivals}/*", struct, "t", links, translations, ws, max_files_per_trigger=1).awaitTermination()
    spark.createDataFrame([r for r in rows if r[0] % 3 == 2], schema).coalesce(1).write.parquet(f"{arrivals}/part2")
    start_copy_stream(spark, f"{arrivals}/*", struct, "t", links, translations, ws, max_files_per_trigger=1).awaitTermination()
    start_copy_stream(spark, f"{arrivals}/*", struct, "t", links, translations, ws).awaitTermination()
    got = sorted(tuple(r) for r in copied_rows(spark, ws, "t", "id bigint, transaction_type string").collect())
    batch = plan_copy(spark.createDataFrame(rows, schema), links, translations).written()
    assert got == sorted(tuple(r) for r in batch.collect())
    totals = stream_counts(spark, ws, "t").first()
    assert totals["rows_read"] == 40 and totals["rows_written"] + totals["rows_flagged"] == 40
    assert copied_rows(spark, ws, "t", "id bigint, transaction_type string").where(F.col("id").isNull()).count() == 0
