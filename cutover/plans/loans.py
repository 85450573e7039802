"""The loan migration: the old wide ``legacy_loan_application`` rebuilt over the new loan tables.

The new core stores an application in ``loan_application`` with its applicant in
``loan_applicant`` and zero or more collateral rows in ``loan_collateral``; status is a short code
translated by ``loan_status`` version 1. The compatibility view rebuilds the old table's 19
columns, in order and with the old types, so reports written against the old table keep working;
the reconciliation then proves, identity by identity, that the view returns what the old table
holds. Each entry point takes ``(spark, base_dir)``, ``base_dir`` holding one Parquet file per table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cutover.operators import compat, recon, runs, shape, suggest, xmlfield
from cutover.operators.enums import load_translation, translate
from cutover.plans import bank
from cutover.plans.specs import RETIRED, ColumnLink, ColumnMapping, JoinEdge, TranslationRef, ViewDefinition
from cutover.sources.tables import read_table, table_path
from cutover.sources.workspace import Workspace, finished_batches, new_run_id, utc_now, write_batch

LOAN_STATUS = TranslationRef("loan_status", 1)
LOAN_STATUS_V2 = TranslationRef("loan_status", 2)
LEGACY_TABLE = "legacy_loan_application"
VIEW_NAME = "loan_application_compat"
IDENTITY = "application_id"
NEW_TABLES = ("loan_application", "loan_applicant", "loan_collateral")

LOAN_EDGES = (
    JoinEdge("loan_application", "application_id", "loan_applicant", "application_id", "inner"),
    JoinEdge("loan_application", "application_id", "loan_collateral", "application_id", "left"),
)


def _m(legacy: str, table: str, column: str, translation: TranslationRef | None = None) -> ColumnMapping:
    return ColumnMapping(legacy, table, column, translation=translation)


# Where each old column comes from in the new tables, in the old table's column order.
LOAN_MAPPINGS = (
    _m("application_id", "loan_application", "application_id"),
    _m("applicant_first_name", "loan_applicant", "first_name"),
    _m("applicant_last_name", "loan_applicant", "last_name"),
    _m("applicant_ssn_last4", "loan_applicant", "ssn_last4"),
    _m("applicant_email", "loan_applicant", "email"),
    _m("applicant_phone", "loan_applicant", "phone"),
    _m("loan_amount_cents", "loan_application", "loan_amount_cents"),
    _m("loan_purpose", "loan_application", "loan_purpose"),
    _m("interest_rate_bps", "loan_application", "interest_rate_bps"),
    _m("term_months", "loan_application", "term_months"),
    _m("collateral_description", "loan_collateral", "description"),
    _m("collateral_value_cents", "loan_collateral", "value_cents"),
    _m("collateral_type", "loan_collateral", "collateral_type"),
    _m("underwriter_name", "loan_application", "underwriter_name"),
    _m("underwriting_decision", "loan_application", "decision"),
    _m("underwriting_score", "loan_application", "score"),
    _m("document_ref_number", "loan_application", "document_ref_number"),
    _m("application_date", "loan_application", "application_date"),
    _m("status", "loan_application", "status_code", LOAN_STATUS),
)
RETIRED_IN_V2 = ("collateral_description", "collateral_value_cents", "collateral_type", "underwriting_score")

# Where the old system's XML documents keep legacy values; no cast type means NVARCHAR(4000).
XML_FIELDS = (
    xmlfield.XmlField("collateral_value_cents", "/Application/CollateralValue", "BIGINT"),
    xmlfield.XmlField("underwriting_score", "/Application/UnderwritingScore", "INT"),
    xmlfield.XmlField("loan_purpose", "/Application/Purpose"),
)


def loan_definition(spark: SparkSession, base_dir: str, *, retired: tuple[str, ...] = ()) -> ViewDefinition:
    """The loan view definition over the captured shape of the old table."""
    legacy_shape = shape.capture(read_table(spark, base_dir, LEGACY_TABLE))
    mappings = tuple(replace(m, status=RETIRED) if m.legacy_column in retired else m for m in LOAN_MAPPINGS)
    return ViewDefinition(VIEW_NAME, LEGACY_TABLE, legacy_shape, mappings, LOAN_EDGES)


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in NEW_TABLES}


def build_loan_view(spark: SparkSession, base_dir: str, *, retired: tuple[str, ...] = ()) -> DataFrame:
    """The loan compatibility view as a lazy DataFrame."""
    return view_rows(spark, base_dir, loan_definition(spark, base_dir, retired=retired))


def view_rows(spark: SparkSession, base_dir: str, definition: ViewDefinition, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    refs = {m.translation for m in definition.mappings if m.live and m.translation}
    entries = read_table(spark, base_dir, "code_translation")
    return compat.build_view(tables or _tables(spark, base_dir), definition, {ref: load_translation(entries, ref) for ref in refs})


def _was_deployed(spark: SparkSession, ws: Workspace, version: int) -> bool:
    done = (F.col("definition") == VIEW_NAME) & (F.col("version") == version) & (F.col("mode") == "deploy") & (F.col("outcome") == "completed")
    return not runs.read_records(spark, ws, runs.DEPLOYMENTS).where(done).isEmpty()


def _create(spark: SparkSession, base_dir: str, definition: ViewDefinition, version: int) -> str:
    relations = {t: f"parquet.`{table_path(base_dir, t)}`" for t in (*NEW_TABLES, "code_translation")}
    return compat.create_view(spark, definition, version, compat.view_sql(definition, relations, relations["code_translation"]))


def open_deployed(spark: SparkSession, base_dir: str, ws: Workspace, version: int) -> tuple[ViewDefinition, DataFrame]:
    """A deployed version of the loan view, from its saved definition.

    Any later application that reaches the workspace gets the same view, also where the catalog has forgotten it. A version without a
    completed deploy is refused.
    """
    definition = runs.saved_view(spark, ws, VIEW_NAME, version)
    if definition is None or not _was_deployed(spark, ws, version):
        raise PermissionError(f"loan view version {version} has no completed deployment")
    return definition, spark.table(_create(spark, base_dir, definition, version))


def _diff_to_live(spark: SparkSession, ws: Workspace, definition: ViewDefinition) -> dict[str, str]:
    """Columns added to, removed from and reordered against the version deployed last; empty for a first deploy."""
    if not finished_batches(spark, ws.records(runs.DEPLOYMENTS)):
        return {}
    deployed = runs.latest_deployments(runs.read_records(spark, ws, runs.DEPLOYMENTS))
    last = deployed.where(F.col("definition") == definition.name).first()
    if last is None:
        return {}
    before = runs.saved_view(spark, ws, definition.name, last["version"])
    pair = [(1, [c.name for c in before.shape], [c.name for c in definition.shape])]
    row = shape.column_diff(spark.createDataFrame(pair, "pair_id int, previous array<string>, new array<string>")).first()
    return {f"columns_{change}": row[change] for change in ("added", "removed", "reordered")}


def deploy(spark: SparkSession, base_dir: str, ws: Workspace, *, version: int = 1, retired: tuple[str, ...] = (),
           definition: ViewDefinition | None = None) -> DataFrame:
    """Validate, create, verify and save a version of the loan view; append a deployment record.

    The mapping must cover every legacy column; the translation version must exist; the view's
    name differs from the legacy table; its columns must equal the legacy shape in order and type.
    The record carries the column diff against the last deployed version.
    """
    started, run_id = utc_now(), new_run_id("loan_view_deploy")
    definition = definition or loan_definition(spark, base_dir, retired=retired)
    compat.validate_mappings(definition)
    entries = read_table(spark, base_dir, "code_translation")
    for ref in {m.translation for m in definition.mappings if m.live and m.translation}:
        load_translation(entries, ref)
    diff = _diff_to_live(spark, ws, definition)
    runs.save_view(spark, ws, definition, version)
    name = _create(spark, base_dir, definition, version)
    view = spark.table(name)
    bad = [r[0] for r in compat.column_comparison(view, definition) if not r[5]]
    if bad:
        raise compat.ViewDefinitionError(f"the view's columns differ from the legacy shape at {bad}")
    runs.append_records(spark, ws, runs.DEPLOYMENTS, run_id, [{
        "run_id": run_id, "definition": definition.name, "version": version, "mode": "deploy",
        "outcome": "completed", "started_at": started, "view_name": name, **diff,
    }])
    return view


def loan_view_deploy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy the loan compatibility view in a fresh workspace and return its rows."""
    return deploy(spark, base_dir, Workspace.isolated(spark, "loan_view_deploy"))


def preview(spark: SparkSession, base_dir: str, ws: Workspace, definition: ViewDefinition, version: int) -> DataFrame:
    """First five rows of a version by application_id, then collateral value (NULL first).

    Deploys nothing; appends a deployment record with mode ``preview``. The sort and limit run as
    a top-5 per partition, so the preview never sorts the whole view.
    """
    view, run_id = view_rows(spark, base_dir, definition), new_run_id("loan_view_preview")
    runs.append_records(spark, ws, runs.DEPLOYMENTS, run_id, [{
        "run_id": run_id, "definition": definition.name, "version": version, "mode": "preview",
        "outcome": "completed", "started_at": utc_now(), "view_name": None,
    }])
    return view.orderBy(F.col("application_id"), F.col("collateral_value_cents").asc_nulls_first()).limit(5)


def loan_view_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview the loan view in a fresh workspace."""
    rows = preview(spark, base_dir, Workspace.isolated(spark, "loan_view_preview"), loan_definition(spark, base_dir), 1)
    return rows.select("application_id", "applicant_last_name", "collateral_value_cents", "status")


def view_retired_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan view with collateral and score Retired: typed NULLs; the collateral table is not joined."""
    view = build_loan_view(spark, base_dir, retired=RETIRED_IN_V2)
    return view.select("application_id", "collateral_value_cents", "underwriting_score", "status")


def view_verify_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position-by-position check of the loan view's columns against the captured legacy shape."""
    definition = loan_definition(spark, base_dir)
    return compat.verify_columns(spark, build_loan_view(spark, base_dir), definition)


def loan_reconciliation(spark: SparkSession, base_dir: str, *, retired: tuple[str, ...] = (),
                        compare: list[str] | None = None, view: DataFrame | None = None,
                        view_by_identity: bool = False) -> recon.Reconciliation:
    """The per-identity comparison of the old table with the loan view (built unless given); see ``recon.reconcile``."""
    old = read_table(spark, base_dir, LEGACY_TABLE)
    if view is None:
        view = build_loan_view(spark, base_dir, retired=retired)
    return recon.reconcile(old, view, IDENTITY, compare, retired=set(retired), view_by_identity=view_by_identity)


def reconcile_deployed(spark: SparkSession, base_dir: str, ws: Workspace, *, version: int = 1,
                       opened: tuple[ViewDefinition, DataFrame] | None = None) -> DataFrame:
    """Reconcile the old table against a deployed loan view version and record the run.

    The version is compared by its own saved definition and Retired columns. Refuses when it has no completed
    deploy in the workspace, or when the identity is not a legacy column. ``opened`` is the version as the caller has
    just deployed it. Identities that do not match are
    written once, and all discrepancies are exported as JSON lines from there. Returns the recorded counts.
    """
    definition, view = opened or open_deployed(spark, base_dir, ws, version)
    if IDENTITY not in {c.name for c in definition.shape}:
        raise ValueError(f"identity {IDENTITY!r} is not a legacy column")

    result = loan_reconciliation(spark, base_dir, view=view, retired=tuple(definition.retired_columns))
    run_id, _ = record_comparison(spark, ws, result, version)
    return _recorded_counts(spark, ws, run_id)


def _recorded_counts(spark: SparkSession, ws: Workspace, run_id: str) -> DataFrame:
    recorded = runs.read_records(spark, ws, runs.RECONCILIATIONS).where(F.col("run_id") == run_id)
    return recorded.select(*recon.COUNT_COLUMNS, "row_inflation_flagged", "has_discrepancies")


def record_comparison(spark: SparkSession, ws: Workspace, result: recon.Reconciliation, version: int) -> tuple[str, recon.Reconciliation]:
    """Run a comparison, store what differs, export it and append the run record.

    The counters are taken in the write of the identities that do not match, whose tasks count once even when they run again.
    Returns the run's id and the comparison as stored, without matched identities.
    """
    started, run_id = utc_now(), new_run_id("loan_reconcile")
    observation, k = Observation("recon_counts"), F.col("klass")
    classes = [recon.MATCHED, recon.OLD_ONLY, recon.VIEW_ONLY, recon.MISMATCHED, recon.INFLATED]
    tallies = [F.count_if(k == klass).alias(name) for klass, name in zip(classes, recon.COUNT_COLUMNS, strict=True)]
    detail_dir = ws.path("reconciliation_detail", run_id)
    result.frame.observe(observation, *tallies).where(k != recon.MATCHED).write.parquet(f"{detail_dir}/identities")
    counts = observation.get
    differing = replace(result, frame=spark.read.schema(result.frame.schema).parquet(f"{detail_dir}/identities"))
    differing.json_lines().write.text(f"{detail_dir}/json")
    runs.append_records(spark, ws, runs.RECONCILIATIONS, run_id, [{
        "run_id": run_id, "definition": VIEW_NAME, "version": version, "identity_column": IDENTITY,
        "started_at": started, "outcome": "completed", **counts,
        "row_inflation_flagged": counts["rows_inflated"] > 0,
        "has_discrepancies": any(counts[c] > 0 for c in recon.COUNT_COLUMNS[1:]),
        "detail_path": detail_dir,
    }])
    return run_id, differing


def view_version_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy the loan view with and without its Retired columns, then compare each version with the old table.

    Version 3 is only previewed, so it isn't compared and has no counts.
    """
    ws = Workspace.isolated(spark, "view_version_reconcile")
    deploy(spark, base_dir, ws, version=1)
    deploy(spark, base_dir, ws, version=2, retired=RETIRED_IN_V2)
    definition = loan_definition(spark, base_dir)
    runs.save_view(spark, ws, definition, 3)
    preview(spark, base_dir, ws, definition, 3).collect()
    rows = []
    for version in (1, 2, 3):
        retired = len(runs.saved_view(spark, ws, VIEW_NAME, version).retired_columns)
        done = _was_deployed(spark, ws, version)
        counts = reconcile_deployed(spark, base_dir, ws, version=version).first() if done else {}
        values = [counts[c] if done else None for c in recon.COUNT_COLUMNS]
        rows.append((version, retired, "completed" if done else "not_deployed", *values))
    counters = ", ".join(f"{c} bigint" for c in recon.COUNT_COLUMNS)
    return spark.createDataFrame(rows, f"version int, retired_columns int, outcome string, {counters}")


def reconciliation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy and reconcile two versions of the loan view, then list both comparisons from their records, oldest first."""
    ws = Workspace.isolated(spark, "reconciliation_history")
    for version in (1, 2):
        deploy(spark, base_dir, ws, version=version)
        reconcile_deployed(spark, base_dir, ws, version=version)
    return runs.reconciliation_history(runs.read_records(spark, ws, runs.RECONCILIATIONS), VIEW_NAME)


def loan_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deploy the loan view, reconcile the old table against it, return the identity counts."""
    ws, definition = Workspace.isolated(spark, "loan_reconcile"), loan_definition(spark, base_dir)
    view = deploy(spark, base_dir, ws, definition=definition)
    return reconcile_deployed(spark, base_dir, ws, opened=(definition, view))


def loan_reconcile_screened(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts of ``loan_reconcile`` in two passes: digests of all rows, then whole rows only where digests differ."""
    ws, definition = Workspace.isolated(spark, "loan_reconcile_screened"), loan_definition(spark, base_dir)

    def view(ids: DataFrame | None) -> DataFrame:
        # All joins of the view are by application, so each table can be narrowed before it is joined.
        tables = _tables(spark, base_dir)
        return view_rows(spark, base_dir, definition, tables if ids is None else {n: recon.only(t, IDENTITY, ids) for n, t in tables.items()})

    def store(groups: DataFrame) -> DataFrame:
        return spark.read.schema(groups.schema).parquet(write_batch(groups, ws.table("screened"), new_run_id("screen")))

    result = recon.reconcile_screened(read_table(spark, base_dir, LEGACY_TABLE), view, IDENTITY, store)
    run_id, _ = record_comparison(spark, ws, result, 1)
    return _recorded_counts(spark, ws, run_id)


def recon_one_sided(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application ids present on only one side of the loan reconciliation."""
    return loan_reconciliation(spark, base_dir).one_sided()


def recon_detail_capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 500 discrepancy entries of the loan reconciliation."""
    return loan_reconciliation(spark, base_dir).detail(recon.DETAIL_CAP)


def recon_mismatch_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mismatched identities per compared column over the whole loan reconciliation."""
    return loan_reconciliation(spark, base_dir).mismatch_by_column()


def recon_retired_exemption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the reconciliation against the view whose collateral and score are Retired."""
    return loan_reconciliation(spark, base_dir, retired=RETIRED_IN_V2).counts().select(*recon.COUNT_COLUMNS)


def recon_column_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan reconciliation comparing only loan_purpose and applicant_email."""
    result = loan_reconciliation(spark, base_dir, compare=["loan_purpose", "applicant_email"])
    return result.counts().select(*recon.COUNT_COLUMNS)


def recon_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application ids the loan view repeats while the old table has them."""
    return loan_reconciliation(spark, base_dir).inflation()


def recon_hash_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan reconciliation comparing one 64-bit digest per row instead of every cell."""
    old = read_table(spark, base_dir, LEGACY_TABLE)
    view = build_loan_view(spark, base_dir)
    return recon.reconcile_digest(old, view, IDENTITY)


def _legacy_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LEGACY_TABLE).select(IDENTITY).distinct()


def _lookup(spark: SparkSession, base_dir: str, requests: DataFrame, legacy_column: str) -> DataFrame:
    field = xmlfield.find_field(list(XML_FIELDS), legacy_column)
    documents = read_table(spark, base_dir, "application_xml")
    return xmlfield.lookup(requests, documents, field, IDENTITY)


def xml_collateral_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral value of every legacy application looked up in the XML documents."""
    found = _lookup(spark, base_dir, _legacy_requests(spark, base_dir), "collateral_value_cents")
    return found.select(IDENTITY, F.lit("collateral_value_cents").alias("legacy_column"), "outcome",
                        F.col("value").cast("string").alias("value"))


def xml_score_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Underwriting score of every new-core application looked up in the XML documents."""
    requests = read_table(spark, base_dir, "loan_application").select(IDENTITY)
    return _lookup(spark, base_dir, requests, "underwriting_score").select(IDENTITY, "outcome", "value")


def xml_purpose_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan purpose text of every legacy application, read with the default NVARCHAR(4000)."""
    found = _lookup(spark, base_dir, _legacy_requests(spark, base_dir), "loan_purpose")
    return found.select(IDENTITY, "outcome", "value")


def xml_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of the collateral value lookup over all legacy applications."""
    found = _lookup(spark, base_dir, _legacy_requests(spark, base_dir), "collateral_value_cents")
    return xmlfield.outcome_counts(found)


def xml_malformed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """XML documents that are not well-formed, with their length in characters."""
    return xmlfield.malformed_documents(read_table(spark, base_dir, "application_xml"), IDENTITY)


def recon_xml_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mismatched collateral value cell of the loan reconciliation, looked up in the XML."""
    cells = loan_reconciliation(spark, base_dir).typed_cells("collateral_value_cents")
    found = _lookup(spark, base_dir, cells, "collateral_value_cents")
    return found.select(IDENTITY, "old_value", "view_value", "outcome", F.col("value").alias("xml_value"))


def recon_xml_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every mismatched cell that the XML documents cover: which side the old document agrees with."""
    cells = loan_reconciliation(spark, base_dir).differing_cells().withColumnRenamed("__id", IDENTITY).drop("ordinal")
    cells = cells.where(F.col("column_name").isin([field.legacy_column for field in XML_FIELDS]))
    found = xmlfield.lookup_cells(cells, read_table(spark, base_dir, "application_xml"), list(XML_FIELDS), IDENTITY)
    value = F.col("value")
    supports = (F.when(value.isNull(), "undecided").when(value.eqNullSafe(F.col("old_value")), "old")
                .when(value.eqNullSafe(F.col("view_value")), "view").otherwise("neither"))
    return found.select(IDENTITY, "column_name", "old_value", "view_value", "outcome", value.alias("xml_value"), supports.alias("supports"))


def recon_detail_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile the deployed loan view and read back the JSON files that hold all its discrepancies."""
    ws = Workspace.isolated(spark, "loan_reconcile")
    deploy(spark, base_dir, ws)
    reconcile_deployed(spark, base_dir, ws)
    folder = runs.read_records(spark, ws, runs.RECONCILIATIONS).first()["detail_path"]
    entries = spark.read.schema("identity bigint, `column` string, old_value string, view_value string").json(f"{folder}/json")
    return entries.withColumnRenamed("column", "column_name")


def loan_report_on_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """A report written for the old loan table, run on it and on the deployed view, side by side."""
    deploy(spark, base_dir, Workspace.isolated(spark, "loan_view_deploy"))
    report = "SELECT status, loan_purpose, count(*) AS {side}_rows, sum(loan_amount_cents) AS {side}_amount_cents FROM {table} GROUP BY status, loan_purpose"
    old = spark.sql(report.format(side="old", table=f"parquet.`{table_path(base_dir, LEGACY_TABLE)}`"))
    # Read by name only, as any other session of the catalog does.
    view = spark.sql(report.format(side="view", table=f"{VIEW_NAME}_v1")).withColumnsRenamed({"status": "s", "loan_purpose": "p"})
    both = old.join(view, F.col("status").eqNullSafe(F.col("s")) & F.col("loan_purpose").eqNullSafe(F.col("p")), "full")
    is_old = F.col("old_rows").isNotNull()
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("old_rows", "view_rows", "old_amount_cents", "view_amount_cents")]
    rows = both.select(F.when(is_old, F.col("status")).otherwise(F.col("s")).alias("status"),
                       F.when(is_old, F.col("loan_purpose")).otherwise(F.col("p")).alias("loan_purpose"), *figures)
    agrees = (F.col("old_rows") == F.col("view_rows")) & (F.col("old_amount_cents") == F.col("view_amount_cents"))
    return rows.withColumn("agrees", agrees)


#: New tables that the old wide loan table is split into, with the columns each takes beside the application id.
LOAN_PARTS = {
    "loan_core": ("loan_amount_cents", "loan_purpose", "interest_rate_bps", "term_months", "application_date", "status"),
    "loan_applicant_part": ("applicant_first_name", "applicant_last_name", "applicant_ssn_last4", "applicant_email", "applicant_phone"),
    "loan_collateral_part": ("collateral_description", "collateral_value_cents", "collateral_type"),
    "loan_underwriting": ("underwriter_name", "underwriting_decision", "underwriting_score"),
    "loan_document": ("document_ref_number",),
}


def loan_split_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the old loan table into five new ones, rebuild it from them and reconcile; return the rebuilt rows.

    Each copy scans only the columns that it takes, so together they read the old table about once. The new tables are as long as
    the old one, however small their files are, so they are sorted and merged, never broadcast.
    """
    ws, old = Workspace.isolated(spark, "loan_split"), read_table(spark, base_dir, LEGACY_TABLE)
    parts, mappings = {}, {IDENTITY: ColumnMapping(IDENTITY, "loan_core", IDENTITY)}
    for name, columns in LOAN_PARTS.items():
        links = tuple(ColumnLink(c, c) for c in (IDENTITY, *columns))
        copied = bank.run_copy(spark, base_dir, ws, bank.CopyJob(name, links, (IDENTITY, *columns), (IDENTITY,)), source=old)
        parts[name] = copied.hint("merge")
        mappings |= {c: ColumnMapping(c, name, c) for c in columns}
    edges = tuple(JoinEdge("loan_core", IDENTITY, name, IDENTITY) for name in LOAN_PARTS if name != "loan_core")
    definition = ViewDefinition("loan_split", LEGACY_TABLE, shape.capture(old), tuple(mappings.values()), edges)
    rebuilt = compat.build_view(parts, definition)
    bank.record_reconciliation(spark, ws, "loan_split", recon.reconcile(old, rebuilt, IDENTITY))
    return rebuilt


def mapping_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each column of the old loan table, the new column that holds the same values; status codes count as translated (v2)."""
    entries = load_translation(read_table(spark, base_dir, "code_translation"), LOAN_STATUS_V2, strict=False)
    tables = _tables(spark, base_dir)
    applications = translate(tables["loan_application"], F.col("status_code"), entries, "__status")
    tables["loan_application"] = applications.withColumn("status_code", F.col("__status")).drop("__status")
    tables["loan_collateral"] = tables["loan_collateral"].drop("collateral_id")
    return suggest.matching_columns(read_table(spark, base_dir, LEGACY_TABLE), tables, IDENTITY)


def legacy_shape_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture the old loan table's shape and store it as a named snapshot; return the shape."""
    ws = Workspace.isolated(spark, "legacy_shape_capture")
    captured = shape.shape_frame(spark, shape.capture(read_table(spark, base_dir, LEGACY_TABLE)))
    snapshot = captured.select(
        F.lit(LEGACY_TABLE).alias("snapshot"), F.lit(utc_now()).cast("timestamp_ntz").alias("captured_at"), "*"
    )
    runs.append_frame(snapshot, ws, runs.SHAPES, new_run_id("shape"))
    return runs.read_records(spark, ws, runs.SHAPES).select("ordinal", "column_name", "column_type", "nullable")


def _single(name: str, shape_cols, mappings, edges=()) -> ViewDefinition:
    return ViewDefinition(name, f"legacy_{name}", tuple(shape_cols), tuple(mappings), tuple(edges))


def view_left_reversed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A LEFT edge drawn from loan_collateral to the root still keeps every application."""
    from cutover.plans.specs import LegacyColumn

    definition = _single(
        "application_collateral",
        [LegacyColumn("application_id", "BIGINT"), LegacyColumn("loan_amount_cents", "BIGINT"),
         LegacyColumn("collateral_type", "NVARCHAR(MAX)")],
        [_m("application_id", "loan_application", "application_id"),
         _m("loan_amount_cents", "loan_application", "loan_amount_cents"),
         _m("collateral_type", "loan_collateral", "collateral_type")],
        [JoinEdge("loan_collateral", "application_id", "loan_application", "application_id", "left")],
    )
    return compat.build_view(_tables(spark, base_dir), definition)


def view_enum_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan status translated inside a view: unknown or differently cased codes give NULL, rows stay."""
    from cutover.plans.specs import LegacyColumn

    definition = _single(
        "application_status",
        [LegacyColumn("application_id", "BIGINT"), LegacyColumn("status_code", "NVARCHAR(MAX)"),
         LegacyColumn("status", "NVARCHAR(MAX)")],
        [_m("application_id", "loan_application", "application_id"),
         _m("status_code", "loan_application", "status_code"),
         _m("status", "loan_application", "status_code", LOAN_STATUS)],
    )
    translations = {LOAN_STATUS: load_translation(read_table(spark, base_dir, "code_translation"), LOAN_STATUS)}
    return compat.build_view(_tables(spark, base_dir), definition, translations)


def view_raw_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """View columns given as Spark SQL expressions over the joined tables, a bare NULL included."""
    from cutover.plans.specs import LegacyColumn

    definition = _single(
        "applicant_summary",
        [LegacyColumn("application_id", "BIGINT"), LegacyColumn("applicant_full_name", "NVARCHAR(MAX)"),
         LegacyColumn("amount_per_month", "BIGINT"), LegacyColumn("legacy_fax", "NVARCHAR(MAX)")],
        [_m("application_id", "loan_application", "application_id"),
         ColumnMapping("applicant_full_name", None, "concat(loan_applicant.first_name, ' ', loan_applicant.last_name)"),
         ColumnMapping("amount_per_month", None, "loan_application.loan_amount_cents div loan_application.term_months"),
         ColumnMapping("legacy_fax", None, "NULL")],
        [LOAN_EDGES[0]],
    )
    return compat.build_view(_tables(spark, base_dir), definition)


def view_cast_truncate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan columns cast to sized legacy types: NVARCHAR(8) keeps the first 8 characters."""
    from cutover.plans.specs import LegacyColumn

    definition = _single(
        "application_short",
        [LegacyColumn("application_id", "BIGINT"), LegacyColumn("loan_purpose", "NVARCHAR(8)"),
         LegacyColumn("document_ref_number", "NVARCHAR(8)"), LegacyColumn("interest_rate_bps", "SMALLINT")],
        [_m("application_id", "loan_application", "application_id"),
         _m("loan_purpose", "loan_application", "loan_purpose"),
         _m("document_ref_number", "loan_application", "document_ref_number"),
         _m("interest_rate_bps", "loan_application", "interest_rate_bps")],
    )
    return compat.build_view(_tables(spark, base_dir), definition)
