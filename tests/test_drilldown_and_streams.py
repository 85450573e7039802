"""The XML drill-down against brute force, and the retirement stream against the batch retirement."""

import xml.etree.ElementTree as ET

from compare import duck
from cutover.plans import bank, loans, reference_sql
from cutover.streaming import jobs as streams


def test_drilldown_matches_brute_force(spark, sf001):
    cells_sql = reference_sql._classes(reference_sql.LOAN_VIEW_ROWS, reference_sql.LOAN_COMPARED) + """
    SELECT o.application_id, o.collateral_value_cents, v.collateral_value_cents
    FROM cls JOIN legacy_loan_application o ON o.application_id = cls.application_id
    JOIN v0 v ON v.application_id = cls.application_id
    WHERE cls.klass = 'mismatched' AND o.collateral_value_cents IS DISTINCT FROM v.collateral_value_cents
    """
    _, cells = duck(sf001, cells_sql)
    docs = {r["application_id"]: r["xml_payload"] for r in spark.read.parquet(f"{sf001}/application_xml.parquet").collect()}
    expected = {}
    for app, old, new in cells:
        if app not in docs:
            expected[app] = (old, new, "document_not_found", None)
            continue
        payload = docs[app]
        try:
            root = None if payload is None else ET.fromstring(payload)
        except ET.ParseError:
            expected[app] = (old, new, "document_malformed", None)
            continue
        node = None if root is None or root.tag != "Application" else root.find("CollateralValue")
        if node is None:
            expected[app] = (old, new, "field_missing", None)
        else:
            text = "".join(node.itertext()).strip()
            expected[app] = (old, new, "found", int(text) if text.lstrip("-").isdigit() else None)
    got = {r[0]: tuple(r[1:]) for r in loans.recon_xml_drilldown(spark, sf001).collect()}
    assert got == expected


def test_retirement_stream_equals_batch_retirement(spark, sf001):
    streamed = {(r["row_identity"], r["retirement_reason"]) for r in streams.retirement_stream(spark, sf001).collect()}
    batch = {(r["row_identity"], r["retirement_reason"]) for r in bank.account_retirement_execute(spark, sf001).collect()}
    assert streamed == batch and len(streamed) > 0
