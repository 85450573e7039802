"""Copies that run again, and odd XML documents."""
from cutover.plans import bank
from cutover.sources.workspace import Workspace, finished_batches, path_exists, read_batches


def test_second_copy_into_a_workspace_writes_each_row_once(spark, sf001):
    ws = Workspace.isolated(spark, "rerun")
    first = bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY).count()
    assert bank.run_copy(spark, sf001, ws, bank.ACCOUNT_COPY).count() == first > 0


def test_unfinished_batch_is_not_read(spark):
    ws = Workspace.isolated(spark, "unfinished")
    # A batch as a stopped job leaves it: files without the mark of a finished write.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(ws.table("t") + "/batch=a")
    assert path_exists(spark, ws.table("t")) and finished_batches(spark, ws.table("t")) == []
    spark.range(2).write.parquet(ws.table("t") + "/batch=b")
    assert read_batches(spark, ws.table("t"), "id bigint").count() == 2


def test_each_customer_is_copied_or_set_aside(spark, sf001):
    written = bank.customer_copy_execute(spark, sf001).select("id")
    aside = bank.customer_quarantine_rows(spark, sf001)
    assert aside.columns == ["customer_id", "status_code", "untranslatable_columns"] and not aside.isEmpty()
    both = written.union(aside.select("customer_id"))
    customers = spark.read.parquet(f"{sf001}/bank_customer.parquet").select("customer_id")
    assert both.exceptAll(customers).isEmpty() and customers.exceptAll(both).isEmpty()
