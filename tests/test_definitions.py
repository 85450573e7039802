"""Checks over definitions and shapes: type text, column diff, join order, reachability, coverage."""

import pytest

from cutover.functions.types import engine_type
from cutover.operators import shape
from cutover.plans.joins import JoinGraphError, join_tree
from cutover.plans.specs import JoinEdge


def test_type_text(spark):
    texts = ["INT", "TINYINT", "NVARCHAR(100)", "NCHAR(2)", "NVARCHAR(MAX)", "XML", "DATETIME2", "DATETIMEOFFSET",
             "DECIMAL(19,4)", "MONEY", "FLOAT", "REAL", "BIT", "nvarchar(50) COLLATE Latin1_General_CI_AS"]
    want = [("int", None), ("smallint", None), ("string", 100), ("string", 2), ("string", None), ("string", None),
            ("timestamp_ntz", None), ("timestamp", None), ("decimal(19,4)", None), ("decimal(19,4)", None),
            ("double", None), ("float", None), ("boolean", None), ("string", 50)]
    assert [(engine_type(t).spark_type, engine_type(t).max_length) for t in texts] == want
    df = shape.type_mapping(spark.createDataFrame([(t,) for t in texts], "sql_type string"))
    assert [(r["spark_type"], r["max_length"]) for r in df.collect()] == want
    with pytest.raises(ValueError):
        engine_type("GEOGRAPHY")


def test_column_diff(spark):
    pairs = spark.createDataFrame([
        (1, ["a", "b", "c"], ["a", "b", "c"]), (2, ["a", "b", "c"], ["a", "b", "c", "d"]),
        (3, ["a", "b", "c"], ["a", "c"]), (4, ["a", "b", "c"], ["c", "a", "b"]), (5, ["a", "b", "c"], ["b", "x", "a"]),
    ], "pair_id int, previous array<string>, new array<string>")
    got = {r["pair_id"]: (r["added"], r["removed"], r["reordered"]) for r in shape.column_diff(pairs).collect()}
    assert got == {1: ("", "", ""), 2: ("d", "", ""), 3: ("", "b", ""), 4: ("", "", "c,a,b"), 5: ("x", "c", "b,a")}


def test_join_order_drops_edges_to_joined_tables():
    edges = [
        JoinEdge("branch", "branch_id", "bank_customer", "branch_id", "inner", "e1"),
        JoinEdge("bank_transaction", "account_id", "bank_account", "account_id", "inner", "e2"),
        JoinEdge("bank_account", "customer_id", "bank_customer", "customer_id", "left", "e3"),
        JoinEdge("bank_account", "account_id", "bank_transaction", "account_id", "inner", "e4"),
    ]
    tree = join_tree("bank_transaction", {"bank_transaction", "bank_account", "bank_customer", "branch"}, edges)
    assert [(link.table, link.edge.name) for link in tree.links] == [
        ("bank_account", "e2"), ("bank_customer", "e3"), ("branch", "e1")]
    assert [e.name for e in tree.spare] == ["e4"]
    with pytest.raises(JoinGraphError):
        join_tree("a", {"a", "b"}, [])


def test_inner_join_below_an_optional_table_filters_the_root(spark):
    edges = [JoinEdge("a", "x", "b", "x", "left"), JoinEdge("b", "y", "c", "y", "inner")]
    tables = {
        "a": spark.createDataFrame([(1,), (2,), (3,)], "x int"),
        "b": spark.createDataFrame([(1, 10), (2, 20)], "x int, y int"),
        "c": spark.createDataFrame([(10,)], "y int"),
    }
    rows = join_tree("a", {"a", "b", "c"}, edges).rows(tables)
    assert [tuple(r) for r in rows.select("a.x", "c.y").collect()] == [(1, 10)]


def test_large_root_is_shuffled_once(spark):
    edges = [JoinEdge("a", "x", "b", "x"), JoinEdge("b", "y", "c", "y"), JoinEdge("c", "z", "d", "z")]
    tables = {
        "a": spark.range(50).selectExpr("id x"), "b": spark.range(9).selectExpr("id x", "id y"),
        "c": spark.range(9).selectExpr("id y", "id z"), "d": spark.range(9).selectExpr("id z"),
    }
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = join_tree("a", set(tables), edges)
        assert [link.above for link in tree.links] == ["a", "b", "c"]
        plan = tree.rows(tables)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    joins = [line for line in plan.splitlines() if "Join" in line]
    # The outermost join is the root's only one: its left side has no join.
    assert len(joins) == 3 and all(line.index("Join") > joins[0].index("Join") for line in joins[1:])


def test_orphan_tables(spark):
    tables = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "w"), (2, "x"), (2, "y"), (2, "z"), (3, "q")],
                                   "definition_id int, table_name string")
    edges = spark.createDataFrame([(1, "a", "b"), (1, "b", "c"), (2, "y", "z"), (2, "w", "x")],
                                  "definition_id int, left_table string, right_table string")
    got = sorted(tuple(r) for r in shape.orphan_tables(tables, edges).collect())
    assert got == [(2, "y"), (2, "z")]


def test_mapping_issues(spark):
    legacy = spark.createDataFrame([(1, "a", "int", True), (2, "b", "int", True), (3, "c", "int", True)],
                                   shape.SHAPE_COLUMNS)
    mapping = spark.createDataFrame([("a", "Mapped", "x"), ("c", "Deprecated", "y"), ("d", "Mapped", "z"),
                                     ("b", "Transient", None)], "legacy_column string, column_status string, source string")
    got = sorted(tuple(r) for r in shape.mapping_issues(legacy, mapping).collect())
    assert got == [("invalid_status", "c"), ("missing_source", "b"), ("unknown_column", "d")]
