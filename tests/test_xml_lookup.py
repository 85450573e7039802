"""XML lookups against a brute-force reading of each document with Python's own parser."""

import xml.etree.ElementTree as ET

import pytest
from cutover.plans import loans


def _expected(payload, steps, kind):
    if payload is None:
        return "field_missing", None
    try:
        root = ET.fromstring(payload)
    except ET.ParseError:
        return "document_malformed", None
    if root.tag != steps[0]:
        return "field_missing", None
    node = root.find(steps[1])
    if node is None:
        return "field_missing", None
    text = "".join(node.itertext())
    if kind == "text":
        return "found", text[:4000]
    try:
        return "found", int(text.strip())
    except ValueError:
        return "found", None


def _brute(spark, base, requests, steps, kind):
    docs = {r["application_id"]: r["xml_payload"] for r in
            spark.read.parquet(f"{base}/application_xml.parquet").collect()}
    out = {}
    for app in requests:
        if app not in docs:
            out[app] = ("document_not_found", None)
        else:
            out[app] = _expected(docs[app], steps, kind)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collateral_lookup_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    ids = {r[0] for r in spark.read.parquet(f"{base}/legacy_loan_application.parquet").select("application_id").collect()}
    expected = _brute(spark, base, ids, ["Application", "CollateralValue"], "int")
    got = {r["application_id"]: (r["outcome"], None if r["value"] is None else int(r["value"]))
           for r in loans.xml_collateral_lookup(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_score_and_purpose_lookups_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    app_ids = {r[0] for r in spark.read.parquet(f"{base}/loan_application.parquet").select("application_id").collect()}
    expected = _brute(spark, base, app_ids, ["Application", "UnderwritingScore"], "int")
    got = {r["application_id"]: (r["outcome"], r["value"]) for r in loans.xml_score_lookup(spark, base).collect()}
    assert got == expected
    legacy_ids = {r[0] for r in spark.read.parquet(f"{base}/legacy_loan_application.parquet").select("application_id").collect()}
    expected = _brute(spark, base, legacy_ids, ["Application", "Purpose"], "text")
    got = {r["application_id"]: (r["outcome"], r["value"]) for r in loans.xml_purpose_lookup(spark, base).collect()}
    assert got == expected


def test_outcome_counts_sum_to_requests(spark, sf001):
    counts = loans.xml_outcome_counts(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/legacy_loan_application.parquet").select("application_id").distinct().count()
    assert sum(r["requests"] for r in counts) == n
    assert all(r["empty_values"] == 0 for r in counts if r["outcome"] != "found")


def test_payloads_are_not_shuffled(spark, sf001):
    plan = loans.xml_collateral_lookup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    above_parser, parser, _ = plan.partition("ArrowEvalPython")
    assert parser and "Join" in above_parser and "xml_payload" not in above_parser


def test_document_agrees_with_one_side_of_each_mismatch(spark, sf001):
    cells = loans.recon_xml_verdict(spark, sf001).collect()
    counts = {r["column_name"]: r["mismatched_rows"] for r in loans.recon_mismatch_by_column(spark, sf001).collect()}
    fields = [f.legacy_column for f in loans.XML_FIELDS]
    assert len(cells) == sum(counts.get(f, 0) for f in fields) > 0
    for c in cells:
        sides = {"old": c["old_value"], "view": c["view_value"]}
        agreeing = [side for side, value in sides.items() if value == c["xml_value"]]
        assert c["supports"] == ("undecided" if c["xml_value"] is None else (agreeing or ["neither"])[0])
