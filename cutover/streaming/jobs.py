"""Entry points of the streaming jobs over the legacy extracts, ``(spark, base_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import enums
from cutover.plans import bank
from cutover.sources.tables import declared_schema, read_table, table_path
from cutover.sources.workspace import Workspace
from cutover.streaming.copy_stream import copied_rows, start_copy_stream
from cutover.streaming.retire_stream import batch_counts, start_retirement_stream


def _arrivals(base_dir: str, name: str) -> str:
    # A one-character class turns the extract's path into a pattern, so the file source watches
    # the folder for it (a plain file path is refused) whether the extract is a file or a folder.
    path = table_path(base_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def transaction_copy_stream(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Copy transactions as a stream, stopping and restarting once; return the written rows."""
    ws = ws or Workspace.isolated(spark, "transaction_copy_stream")
    job = bank.TRANSACTION_COPY
    code_translation = read_table(spark, base_dir, "code_translation")
    translations = {ref: enums.load_translation(code_translation, ref) for ref in job.translation_refs()}
    for _ in range(2):
        query = start_copy_stream(spark, _arrivals(base_dir, "bank_transaction"), declared_schema("bank_transaction"),
                                  job.name, list(job.links), translations, ws)
        query.awaitTermination()
    written_schema = "id bigint, account_id bigint, transaction_type string, amount_cents bigint, " \
                     "transaction_date date, posted_at timestamp_ntz"
    return copied_rows(spark, ws, job.name, written_schema)


def retirement_stream_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts that each micro-batch of the retirement stream records, summed over all of them."""
    ws = Workspace.isolated(spark, "retirement_stream")
    retirement_stream(spark, base_dir, ws)
    return batch_counts(spark, ws, "account_retirement")


def retirement_stream(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Retire closed accounts as a stream, stopping and restarting once; return the appended audit rows."""
    ws = ws or Workspace.isolated(spark, "retirement_stream")
    spec = bank.ACCOUNT_RETIREMENT
    entries = enums.load_translation(read_table(spark, base_dir, "code_translation"), spec.reason_translation)
    audit = bank.audit_log(spark, base_dir, ws)
    for _ in range(2):
        query = start_retirement_stream(spark, _arrivals(base_dir, "bank_account"), declared_schema("bank_account"),
                                        "account_retirement", spec, entries, audit, ws)
        query.awaitTermination()
    return audit.appended(spark)
