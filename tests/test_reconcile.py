"""Reconciliation: the small cases, the capped detail against a brute-force listing, plan shape."""

import pytest

from cutover.operators import recon
from cutover.plans import loans


def _counts(spark, old_rows, view_rows, retired=frozenset(), schema="application_id bigint, status string, amount bigint"):
    old = spark.createDataFrame(old_rows, schema)
    view = spark.createDataFrame(view_rows, schema)
    return recon.reconcile(old, view, "application_id", retired=set(retired)).counts().first().asDict()


def test_small_cases(spark):
    c = _counts(spark, [(1, "A", 10), (2, "B", 20)], [(1, "A", 10), (2, "B", 20)])
    assert (c["rows_matched"], c["has_discrepancies"]) == (2, False)
    c = _counts(spark, [(1, "A", 10), (2, "B", 20)], [(1, "A", 10), (3, "C", 30)])
    assert (c["rows_matched"], c["rows_old_only"], c["rows_view_only"]) == (1, 1, 1)
    c = _counts(spark, [(1, "A", 10)], [(1, "X", 99)])
    assert c["rows_with_column_mismatch"] == 1 and c["rows_matched"] == 0
    c = _counts(spark, [(1, "A", 10), (2, "B", 20)], [(1, "A", 10), (1, "A", 10), (2, "B", 20)])
    assert (c["rows_inflated"], c["rows_matched"], c["row_inflation_flagged"]) == (1, 1, True)
    c = _counts(spark, [(1, "A", 10)], [(1, None, 10)], retired={"status"})
    assert c["rows_matched"] == 1
    c = _counts(spark, [(1, "A", 10)], [(1, "Z", 10)], retired={"status"})
    assert c["rows_with_column_mismatch"] == 1
    c = _counts(spark, [(None, "A", 10), (1, None, None)], [(None, "A", 10), (1, None, None)])
    assert c["rows_matched"] == 2


def test_detail_matches_brute_force_listing(spark, sf001):
    result = loans.loan_reconciliation(spark, sf001)
    frame = result.frame.collect()
    entries = []
    for r in frame:
        ident = None if r["__id"] is None else str(r["__id"])
        if r["klass"] == "old_only":
            entries.append((0, ident, -1, None, "<present>", "<missing: old-only row>"))
        elif r["klass"] == "view_only":
            entries.append((1, ident, -1, None, "<missing: view-only row>", "<present>"))
        elif r["klass"] == "inflated":
            entries.append((2, ident, -1, None, "1 row", f"{r['n_view']} rows (row inflation, FR-014)"))
        elif r["klass"] == "mismatched":
            for i, c in enumerate(result.compare):
                o, v = r["old"][c], r["view"][c]
                if o != v:
                    text = lambda x: None if x is None else (x.isoformat() if hasattr(x, "isoformat") else str(x))
                    entries.append((2, ident, i, c, text(o), text(v)))
    entries.sort(key=lambda e: (e[0], e[1] is not None, e[1] or "", e[2]))
    expected = [(n + 1, e[1], e[3], e[4], e[5]) for n, e in enumerate(entries[:500])]
    got = [tuple(r) for r in result.detail(500).orderBy("seq").collect()]
    assert got == expected
    by_column = {r["column_name"]: r["mismatched_rows"] for r in result.mismatch_by_column().collect()}
    assert sum(by_column.values()) >= result.counts().first()["rows_with_column_mismatch"]


def test_one_shuffle_and_no_python_in_reconcile(spark, sf001):
    old = spark.read.parquet(f"{sf001}/legacy_loan_application.parquet")
    plan = recon.reconcile(old, old, "application_id").counts()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_view_joined_by_identity_is_not_shuffled_again(spark):
    old = spark.sql("SELECT * FROM VALUES (1, 'a', 1), (1, 'b', 2), (2, 'a', 1), (3, 'a', null), (4, 'a', 1), (null, 'z', 1), (null, 'y', 1) t(id, name, size)")
    names = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, 'a'), (2, 'a'), (3, 'a'), (5, 'e'), (null, 'y') t(id, name)")
    sizes = spark.sql("SELECT * FROM VALUES (1, 1), (3, 3), (5, 5) t(id, size)")
    view = names.join(sizes.hint("merge"), "id", "left")
    plain, joined = (recon.reconcile(old, view, "id", view_by_identity=known).frame for known in (False, True))
    # Two shuffles are those of the view's own join; the third is that of the old rows.
    plan = joined.where("__id > 0")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
    assert joined.schema.simpleString() == plain.schema.simpleString()
    assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
    assert {r["klass"] for r in joined.collect()} == {recon.MATCHED, recon.OLD_ONLY, recon.VIEW_ONLY, recon.INFLATED, recon.MISMATCHED}


def test_digest_never_turns_equal_rows_into_mismatches(spark, sf001):
    old = spark.read.parquet(f"{sf001}/legacy_loan_application.parquet")
    row = recon.reconcile_digest(old, old, "application_id").first()
    assert row["rows_with_column_mismatch"] == 0 and row["rows_matched"] == old.count()
    pairs = spark.createDataFrame([(1, None, "x"), (2, "x", None)], "id int, a string, b string")
    swapped = spark.createDataFrame([(1, "x", None), (2, None, "x")], "id int, a string, b string")
    assert recon.reconcile_digest(pairs, swapped, "id").first()["rows_with_column_mismatch"] == 2


@pytest.mark.parametrize("retired", [set(), {"b"}])
def test_screened_comparison_equals_the_whole_one(spark, monkeypatch, retired):
    schema = "id int, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, "x", None), (3, "y", 3), (4, "z", 4), (None, "n", 5), (6, "r", 6), (6, "r", 6), (8, "q", 8)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, None, None), (3, "y", 3), (3, "y", 3), (5, "v", 5), (None, "n", 5), (6, "r", 6), (8, "q", None)], schema)
    whole = recon.reconcile(old, new, "id", retired=retired)

    def screened():
        return recon.reconcile_screened(old, lambda ids: new if ids is None else recon.only(new, "id", ids), "id", lambda df: df, retired=retired)

    def entries(result):
        return result.counts().collect(), sorted(map(str, result.detail().collect()))

    assert entries(screened()) == entries(whole)
    monkeypatch.setattr(recon, "MOST_FETCHED", 0)
    assert entries(screened()) == entries(whole)
