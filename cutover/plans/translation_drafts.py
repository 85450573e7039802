"""New versions of the bank's translation tables, drafted from the codes that the data hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import enums
from cutover.sources.tables import read_table
from cutover.sources.workspace import Workspace, new_run_id, read_batches, write_batch

#: Translation table, the legacy enum's domain, and the coded column that both describe.
CODED_COLUMNS = (
    ("customer_status", "CustomerStatus", "bank_customer", "status_enum_id"),
    ("account_status", "AccountStatus", "bank_account", "status_enum_id"),
    ("account_type", "AccountType", "bank_account", "account_type_enum_id"),
    ("closure_reason", "ClosureReason", "bank_account", "closure_reason_enum_id"),
    ("transaction_type", "TransactionType", "bank_transaction", "transaction_type_enum_id"),
)
DRAFTS, UNKNOWN_CODES = "translation_drafts", "unknown_codes"
DRAFT_SCHEMA = "translation_table string, version int, code string, translated_value string, origin string"
UNKNOWN_SCHEMA = "translation_table string, code string, rows bigint"


def all_entries(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """The given translation entries and those of the versions drafted in this workspace."""
    columns = ["translation_table", "version", "code", "translated_value"]
    given = read_table(spark, base_dir, "code_translation").select("entry_id", *columns)
    drafted = read_batches(spark, ws.table(DRAFTS), DRAFT_SCHEMA)
    return given.unionByName(drafted.select(F.lit(None).cast("bigint").alias("entry_id"), *columns))


def draft_versions(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """Draft and store the next version of each table that lacks codes; return the entries of this run's versions.

    Earlier versions never change. Codes that no enum entry labels are stored with their rows, for people to decide.
    Another run over the same data adds nothing.
    """
    run_id = new_run_id("translation_drafts")
    used = reduce(DataFrame.unionByName, [
        enums.coded_values(read_table(spark, base_dir, source).select(F.col(column).alias("code")), table, domain)
        for table, domain, source, column in CODED_COLUMNS
    ])
    # The codes are counted once, for both results.
    write_batch(used, ws.table("used_codes"), run_id)
    used = spark.read.schema(used.schema).parquet(f"{ws.table('used_codes')}/batch={run_id}")
    versions, unknown = enums.next_versions(all_entries(spark, base_dir, ws), used, read_table(spark, base_dir, "enum_code"))
    write_batch(unknown.coalesce(1), ws.table(UNKNOWN_CODES), run_id)
    return spark.read.schema(DRAFT_SCHEMA).parquet(write_batch(versions.coalesce(1), ws.table(DRAFTS), run_id))


def translation_next_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft the next translation versions in a fresh workspace."""
    return draft_versions(spark, base_dir, Workspace.isolated(spark, "translation_drafts"))
