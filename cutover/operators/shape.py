"""Schema checks: capture a legacy shape, detect drift, map type text, validate mappings, diff columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.types import _DECIMAL_TYPES, _PLAIN_TYPES, _TEXT_TYPES
from cutover.plans.specs import COLUMN_STATUSES, RETIRED, LegacyColumn

SHAPE_COLUMNS = "ordinal int, column_name string, column_type string, nullable boolean"


def capture(df: DataFrame) -> tuple[LegacyColumn, ...]:
    """The relation's declared columns in order: name, simple type name, nullability.

    A single-precision number is a ``real``: as legacy type text, ``float`` means a double.
    """
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return tuple(LegacyColumn(f.name, "real" if t == "float" else t, f.nullable) for f, t in zip(df.schema.fields, types, strict=True))


def shape_frame(spark: SparkSession, shape: tuple[LegacyColumn, ...]) -> DataFrame:
    """A shape as rows ``(ordinal, column_name, column_type, nullable)``, ordinal from 1."""
    rows = [(i + 1, c.name, c.sql_type, c.nullable) for i, c in enumerate(shape)]
    return spark.createDataFrame(rows, SHAPE_COLUMNS)


def drift(snapshot: DataFrame, live: DataFrame) -> DataFrame:
    """Columns added (live only), removed (snapshot only) or retyped since the snapshot.

    Full outer join of the two shapes on the exact name; order and nullability are not drift.
    """
    s = snapshot.select(F.col("column_name").alias("__s_name"), F.col("column_type").alias("old_type"))
    l_ = live.select(F.col("column_name").alias("__l_name"), F.col("column_type").alias("new_type"))
    j = s.join(l_, F.col("__s_name") == F.col("__l_name"), "full_outer")
    change = (
        F.when(F.col("__s_name").isNull(), F.lit("added"))
        .when(F.col("__l_name").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return j.select(
        change.alias("change"),
        F.coalesce(F.col("__l_name"), F.col("__s_name")).alias("column_name"),
        "old_type",
        "new_type",
    ).where(F.col("change").isNotNull())


def engine_type_columns(sql_type: Column) -> tuple[Column, Column]:
    """Spark type and sized-text length of legacy type text, as column expressions.

    The same rule as ``cutover.functions.types.engine_type``, applied to a column of type texts:
    case-insensitive, a COLLATE clause ignored, ``(MAX)`` unbounded.
    """
    base = F.upper(F.trim(F.regexp_replace(sql_type, r"(?i)\s+COLLATE\s+.*$", "")))
    name = F.regexp_extract(base, r"^(\w+)", 1)
    args = F.regexp_replace(F.regexp_extract(base, r"\(([^)]*)\)", 1), " ", "")
    plain = F.create_map(*[x for k, v in _PLAIN_TYPES.items() for x in (F.lit(k), F.lit(v))])
    is_text = name.isin(*sorted(_TEXT_TYPES))
    spark_type = (
        F.when(is_text, F.lit("string"))
        .when(name.isin(*sorted(_DECIMAL_TYPES)),
              F.concat(F.lit("decimal("), F.when(args == "", F.lit("18,0")).otherwise(args), F.lit(")")))
        .otherwise(F.element_at(plain, name))
    )
    max_length = (
        F.when(is_text & args.rlike(r"^[0-9]+$"), args.cast("int"))
        .when(name.isin("CHAR", "NCHAR") & (args == ""), F.lit(1))
    )
    return spark_type, max_length


def type_mapping(types: DataFrame) -> DataFrame:
    """``(sql_type)`` rows with the Spark type and the length a sized text type keeps."""
    spark_type, max_length = engine_type_columns(F.col("sql_type"))
    return types.select("sql_type", spark_type.alias("spark_type"), max_length.alias("max_length"))


def mapping_issues(shape: DataFrame, mapping: DataFrame) -> DataFrame:
    """Issues of a column mapping against a legacy shape, one row each.

    ``shape`` has ``column_name``; ``mapping`` has ``legacy_column``, ``column_status`` and
    ``source``. Issues: ``unmapped`` (shape column without entry), ``unknown_column`` (entry not
    in the shape), ``invalid_status``, ``missing_source`` (non-Retired entry without a source).
    """
    names = shape.select(F.col("column_name").alias("__name")).distinct()
    entries = mapping.select("legacy_column", "column_status", "source")
    unmapped = names.join(entries, F.col("__name") == F.col("legacy_column"), "left_anti").select(
        F.lit("unmapped").alias("issue"), F.col("__name").alias("column_name")
    )
    unknown = entries.join(names, F.col("__name") == F.col("legacy_column"), "left_anti").select(
        F.lit("unknown_column").alias("issue"), F.col("legacy_column").alias("column_name")
    )
    invalid = entries.where(~F.coalesce(F.col("column_status"), F.lit("Mapped")).isin(*COLUMN_STATUSES)).select(
        F.lit("invalid_status").alias("issue"), F.col("legacy_column").alias("column_name")
    )
    no_source = entries.where(
        (F.coalesce(F.col("column_status"), F.lit("Mapped")) != RETIRED)
        & (F.col("source").isNull() | (F.trim(F.col("source")) == ""))
    ).select(F.lit("missing_source").alias("issue"), F.col("legacy_column").alias("column_name"))
    return unmapped.unionByName(unknown).unionByName(invalid).unionByName(no_source)


def column_diff(pairs: DataFrame) -> DataFrame:
    """For ``(pair_id, previous, new)`` name lists: added, removed and reordered names.

    added: new names absent before, in new order; removed: previous names absent now, in
    previous order; reordered: the common names in new order when their relative order changed,
    else empty. Lists are comma-joined; names compare exactly.
    """
    prev, new = F.col("previous"), F.col("new")
    common_new = F.filter(new, lambda x: F.array_contains(prev, x))
    common_prev = F.filter(prev, lambda x: F.array_contains(new, x))
    return pairs.select(
        "pair_id",
        F.array_join(F.filter(new, lambda x: ~F.array_contains(prev, x)), ",").alias("added"),
        F.array_join(F.filter(prev, lambda x: ~F.array_contains(new, x)), ",").alias("removed"),
        F.when(common_new != common_prev, F.array_join(common_new, ",")).otherwise(F.lit("")).alias("reordered"),
    )


def orphan_tables(tables: DataFrame, edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Tables outside the largest connected group of each definition's join graph.

    ``tables``: ``(definition_id, table_name)``; ``edges``: ``(definition_id, left_table,
    right_table)``, undirected. Each table starts labelled with its own name and repeatedly takes
    the smallest label among itself and its neighbours, so every group ends labelled with its
    alphabetically first table; that label also breaks ties between equally large groups. The
    loop runs until no label changes (at most the longest path length), checkpointing the
    labels every few rounds to keep the plan short.
    """
    t = tables.select("definition_id", "table_name").distinct()
    e = edges.select("definition_id", F.col("left_table").alias("a"), F.col("right_table").alias("b"))
    both = e.unionByName(e.select("definition_id", F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.join(t.select("definition_id", F.col("table_name").alias("a")), ["definition_id", "a"], "left_semi")
    both = both.join(t.select("definition_id", F.col("table_name").alias("b")), ["definition_id", "b"], "left_semi")
    labels = t.select("definition_id", "table_name", F.col("table_name").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        neighbour = both.join(
            labels.select("definition_id", F.col("table_name").alias("b"), F.col("label").alias("nl")),
            ["definition_id", "b"],
        ).groupBy("definition_id", F.col("a").alias("table_name")).agg(F.min("nl").alias("nl"))
        updated = labels.join(neighbour, ["definition_id", "table_name"], "left").select(
            "definition_id", "table_name",
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("nl"), F.col("label")) < F.col("label")).alias("moved"),
        )
        if rounds % checkpoint_every == 0:
            updated = updated.checkpoint()
        if updated.where("moved").isEmpty():
            labels = updated.drop("moved")
            break
        labels = updated.drop("moved")
    sizes = labels.groupBy("definition_id", "label").agg(F.count(F.lit(1)).alias("n"))
    # Largest group wins; between equal sizes, the alphabetically first label.
    best =sizes.groupBy("definition_id").agg(F.max("n").alias("n")).join(sizes, ["definition_id", "n"]).groupBy(
        "definition_id").agg(F.min("label").alias("winner"))
    return labels.join(best, "definition_id").where(F.col("label") != F.col("winner")).select(
        "definition_id", "table_name"
    )
