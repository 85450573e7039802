"""One migration wave end to end: checks, copies, retirement, view deploy, reconciliation.

Steps run in order, each only when the one before completed (fully or partially). So transactions never
reach a target that refused their accounts. The first step that fails is reported as ``failed``, those after it as
``skipped``; none of them writes anything. The wave returns one row per step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import enums, recon
from cutover.operators.copy import WriteRuleError, missing_columns
from cutover.plans import bank, loans
from cutover.plans.extracts import load_extracts
from cutover.sources.tables import read_table
from cutover.sources.workspace import Workspace

WAVE_SCHEMA = "step int, name string, outcome string, rows_read bigint, rows_written bigint, detail string"


@dataclass(frozen=True)
class Step:
    name: str
    run: Callable[[], tuple[str, int | None, int | None, str]]


def migration_wave(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Run the bank and loan jobs of one wave in a fresh workspace; one row per step."""
    ws = ws or Workspace.isolated(spark, "migration_wave")

    def extracts():
        loaded = load_extracts(spark, base_dir, ws).collect()
        bad = [r["table_name"] for r in loaded if not r["shape_ok"]]
        total = sum(r["rows"] for r in loaded)
        return ("failed" if bad else "completed", total, None, ",".join(bad))

    def translations():
        code_translation = read_table(spark, base_dir, "code_translation")
        dangling = enums.dangling_references(bank.translation_references(spark), code_translation).collect()
        used = bank.translation_references(spark).select("translation_table", "version").distinct()
        entries = code_translation.join(F.broadcast(used), ["translation_table", "version"], "left_semi")
        problems = enums.entry_problems(entries).where(F.col("problem") != "missing_value").collect()
        issues = [f"{r['job']}:{r['translation_table']}:{r['version']}" for r in dangling]
        issues += [f"{r['translation_table']}:{r['version']}:{r['problem']}" for r in problems]
        return ("failed" if issues else "completed", None, None, ",".join(issues))

    def drift():
        missing = []
        for job in (bank.CUSTOMER_COPY, bank.ACCOUNT_COPY, bank.TRANSACTION_COPY):
            source = bank.SOURCES[job.name](spark, base_dir)
            missing += [f"{job.name}:{side}:{c}" for side, c in
                        missing_columns(list(job.links), source.columns, bank.target_columns(spark, ws, job))]
        return ("failed" if missing else "completed", None, None, ",".join(missing))

    def copy(job: bank.CopyJob):
        def run():
            try:
                bank.run_copy(spark, base_dir, ws, job, enforce=True)
            except WriteRuleError as refused:
                return ("failed", None, 0, ",".join(f"{rule}:{column}:{rows}" for rule, column, rows in refused.broken))
            last = bank.runs.read_records(spark, ws, bank.runs.RUNS).where(
                F.col("definition") == job.name).orderBy(F.col("started_at").desc()).first()
            return (last["outcome"], last["rows_read"], last["rows_written"], f"flagged={last['rows_flagged']}")
        return run

    def retire():
        done = bank.run_retirement(spark, base_dir, ws, "account_retirement")
        detail = f"duplicates={done['duplicates']},untranslatable={done['untranslatable']}"
        return ("completed", done["considered"], done["retirement_records_written"], detail)

    def deploy():
        loans.deploy(spark, base_dir, ws)
        return ("completed", None, None, loans.VIEW_NAME)

    def reconcile():
        row = loans.reconcile_deployed(spark, base_dir, ws).first()
        detail = ",".join(f"{c}={row[c]}" for c in recon.COUNT_COLUMNS)
        return ("completed", None, None, detail)

    steps = [
        Step("load_extracts", extracts),
        Step("check_translations", translations),
        Step("check_drift", drift),
        Step("customer_copy", copy(bank.CUSTOMER_COPY)),
        Step("account_copy", copy(bank.ACCOUNT_COPY)),
        Step("transaction_copy", copy(bank.TRANSACTION_COPY)),
        Step("account_retirement", retire),
        Step("loan_view_deploy", deploy),
        Step("loan_reconcile", reconcile),
    ]
    rows, stopped = [], False
    for number, step in enumerate(steps, start=1):
        if stopped:
            result = ("skipped", None, None, "an earlier step did not complete")
        else:
            try:
                result = step.run()
            except Exception as error:
                result = ("failed", None, None, f"{type(error).__name__}: {error}")
            stopped = result[0] == "failed"
        rows.append((number, step.name, *result))
    return spark.createDataFrame(rows, WAVE_SCHEMA)
