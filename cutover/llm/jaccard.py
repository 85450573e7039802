"""Near duplicates by a Jaccard join of word shingles, with a token-group matrix.

Copies of a shingle set are one *class*, and all later steps see each class once. A class is known by a sketch, its
lowest shingle hashes; short texts are in it whole. Similar classes form groups, and a token-group matrix says which
groups hold a token. A class meets the groups of its rare tokens, and opens one only if the union of its members'
tokens can hold enough of the class's own. Whether two classes link is always decided on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm.common import documents, forget_shared, in_slices, stored
from cutover.llm.components import connected_components

#: Words in a shingle, and the similarity in percent from which two sets link.
SHINGLE_WORDS, LEAST_PERCENT = 5, 80
#: Hashes in a sketch.
SKETCH = 128
#: Classes in a group of the matrix, and classes that a task compares with one group, about.
GROUP_CLASSES, GROUP_QUERIES = 64, 2000
#: Rows up to which the keys of texts to be read again are broadcast; beyond, texts are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Texts whose whole sets a task holds at once while it makes sketches.
ROWS = 500


def shingle_hashes(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    Words are parted by ASCII white space and compared without the case of A-Z. A text of fewer words than a
    shingle has is one shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, "u8")
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    width = min(len(words), SHINGLE_WORDS)
    mixed = np.full(len(words) - width + 1, width, "u8")
    for place in range(width):
        mixed = (mixed ^ values[place : place + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sets(rows: DataFrame, whole: bool) -> DataFrame:
    """The class, size and hashes of each row's shingle set; rows have ``id``, ``text_hash`` and ``text``."""
    id_type = rows.schema["id"].dataType.simpleString()

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_shared()
        for batch in in_slices(batches, ROWS):
            sets = [shingle_hashes(text) for text in batch.column(2).cast(pa.binary()).to_pylist()]
            classes = [xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63) if len(found) else None for found in sets]
            kept = [(found if whole else found[:SKETCH]).view("i8") for found in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(classes, pa.int64()),
                    pa.array([len(found) for found in sets], pa.int64()), pa.array(kept, pa.list_(pa.int64())),
                ],
                ["id", "text_hash", "class", "n", "hashes"],
            )

    return rows.mapInArrow(shingle, f"id {id_type}, text_hash bigint, class bigint, n bigint, hashes array<bigint>")


def _text_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _least_common(n: Column) -> Column:
    """Tokens of the sketch of a set of ``n`` that any partner's sketch shares.

    Where all partners' sketches are whole too, four fifths are common; where only the set's own is, three quarters.
    A longer set's sketch is a sample of the union. Its common part lies 8.5 standard deviations below the expected
    one, or lower, with a chance below 1e-12.
    """
    part = LEAST_PERCENT / 100
    deviation = F.sqrt(SKETCH * part * (1 - part) * (1 - SKETCH * part / n))
    return (
        F.when(n <= SKETCH * part, F.ceil(n * part))
        .when(n <= SKETCH, F.ceil(n * (2 - 1 / part)))
        .otherwise(F.floor(SKETCH * part - 8.5 * deviation))
        .cast("int")
    )


def shared_tokens(sets: DataFrame) -> DataFrame:
    """Classes that may have a partner: ``class``, ``n``, their shared ``tokens`` and the ``rare`` ones among them.

    A partner shares at least ``_least_common`` tokens with a class, so one of those is left when that many less one,
    the most frequent, are put aside. Tokens of a single class come first in that order and find nobody.
    """
    tokens = sets.select("class", F.explode("hashes").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("uses"))
    held = sets.select("class", "n", F.explode("hashes").alias("token")).join(shared.where("low < high").select("token", "uses"), "token")
    by_class = held.groupBy("class", "n").agg(F.sort_array(F.collect_set(F.struct("uses", "token"))).alias("found"))
    spare = F.size("found") - _least_common(F.col("n")) + 1
    return by_class.where(spare > 0).select(
        "class", "n", F.col("found.token").alias("tokens"), F.slice("found.token", F.lit(1), spare).alias("rare")
    )


def group_classes(classes: DataFrame) -> DataFrame:
    """Put similar classes in one ``group`` of about ``GROUP_CLASSES``: those whose rare tokens lead to the same class."""
    postings = classes.select(F.explode("rare").alias("token"), "class")
    order = F.struct(F.xxhash64("class").alias("order"), F.col("class").alias("leader"))
    leaders = postings.groupBy("token").agg(F.min(order).alias("by"))
    led = stored(postings.join(leaders, "token").groupBy("class").agg(F.min("by").alias("by")).select("class", "by.leader"), "leaders")
    parts = led.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_CLASSES).alias("parts"))
    group = F.xxhash64("leader", F.pmod(F.xxhash64("class", F.lit(1)), F.col("parts")))
    return stored(led.join(parts, "leader").select("class", group.alias("group")).join(classes, "class"), "grouped_classes")


def groups_to_open(grouped: DataFrame) -> DataFrame:
    """The token-group matrix at work: each ``class`` with every ``group`` that may hold a partner.

    A column of the matrix names the groups that hold a token. A class meets the groups of its rare tokens; of two
    classes only one meets the other's group. Groups whose sets are all too small or too large are left out.
    """
    tokens = grouped.select("class", "n", F.col("group").alias("own"), F.explode("rare").alias("token"))
    columns = tokens.groupBy("token").agg(F.collect_set("own").alias("groups"))
    met = tokens.join(columns, "token").groupBy("class", "n", "own").agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
    met = met.select("class", "n", F.explode(F.filter("groups", lambda group: group >= F.col("own"))).alias("group"))
    sizes = grouped.groupBy("group").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    fits = (100 * F.col("high") >= LEAST_PERCENT * F.col("n")) & (100 * F.col("n") >= LEAST_PERCENT * F.col("low"))
    return met.join(sizes, "group").where(fits).select("class", "group")


def _links_in_group(queries: list[tuple[int, np.ndarray]], members: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links between queries and members of one group, without those that others already imply."""
    owner = np.repeat(np.arange(len(members)), [len(tokens) for _, tokens in members])
    tokens = np.concatenate([tokens for _, tokens in members])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union = np.unique(tokens)
    sizes = np.array([len(tokens) for _, tokens in members])
    root = {name: name for name, _ in (*queries, *members)}

    def find(name: int) -> int:
        while root[name] != name:
            root[name] = name = root[root[name]]
        return name

    links = []
    for name, own in queries:
        place = np.minimum(np.searchsorted(union, own), len(union) - 1)
        held = own[union[place] == own]
        if 100 * len(held) < LEAST_PERCENT * len(own):
            continue  # the group's token union can't hold a partner
        first, last = np.searchsorted(tokens, held), np.searchsorted(tokens, held, side="right")
        spans = last - first
        at = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(members))
        for member in np.flatnonzero(100 * common >= LEAST_PERCENT * (len(own) + sizes - common)):
            a, b = find(name), find(members[member][0])
            if a != b:
                root[a] = b
                links.append((name, members[member][0]))
    return links


def open_groups(opened: DataFrame, grouped: DataFrame, whole: DataFrame) -> DataFrame:
    """Compare each class with the members of the groups it opens, on whole sets; returns links ``a``-``b``.

    The classes that open one group are dealt in parts, so that a task holds ``GROUP_QUERIES`` of them.
    """
    opened = stored(opened, "groups_to_open")
    parts = opened.groupBy("group").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("parts"))
    queries = opened.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("class", F.lit(2)), F.col("parts"))).drop("parts")
    members = grouped.select("group", "class").join(parts, "group").select(
        "group", "class", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    )

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        sides = [
            [(name, np.array(tokens, "i8")) for name, tokens in zip(t["class"].to_pylist(), (x.values.to_numpy() for x in t["hashes"]))]
            for t in (queries, members)
        ]
        links = _links_in_group(*sides) if all(sides) else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    columns = ("group", "part", "class", "hashes")
    sides = [side.join(whole, "class").select(*columns).toDF(*columns).groupBy("group", "part") for side in (queries, members)]
    return sides[0].cogroup(sides[1]).applyInArrow(compare, "a bigint, b bigint")


def linked_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text_hash`` and shingles ``n`` of each row, and the ``first`` row that links lead to, as id and text hash.

    The first row has the smallest id, null last, and then the smallest hash. It is null where a text has no words.
    """
    rows = _text_rows(docs, id_column, text_column)
    sets = stored(_sets(rows, whole=False), "shingle_sketches")
    classes = stored(shared_tokens(sets.where("n > 0")), "shared_tokens")
    # One row of each class that may have a partner is read again for its whole set. Copies are grouped before the join.
    keys = sets.where("n > 0").groupBy("class").agg(F.min(F.struct("id", "text_hash")).alias("key"))
    keys = stored(keys.join(classes.select("class"), "class", "left_semi").select(F.col("key.id").alias("of_id"), F.col("key.text_hash").alias("of_hash")), "texts_to_read")
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    again = rows.join(keys, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), "left_semi")
    whole = stored(_sets(again, whole=True).dropDuplicates(["class"]).select("class", "hashes"), "shingle_sets")

    grouped = group_classes(classes)
    components = connected_components(open_groups(groups_to_open(grouped), grouped, whole))

    placed = sets.select("id", "text_hash", "n", "class").join(components, F.col("class") == F.col("node"), "left").select(
        "id", "text_hash", "n", F.coalesce("component", "class").alias("component")
    )
    placed = stored(placed, "placed_rows")
    order = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_hash"))
    first = stored(placed.where("component is not null").groupBy(F.col("component").alias("of")).agg(order.alias("first")), "first_rows")
    return placed.join(first, F.col("component") == F.col("of"), "left").select("id", "text_hash", "n", "first")


def similar_groups(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` of each row.

    ``component_id`` is the smallest id that links lead to, the row's own included. Two rows link when their shingle
    sets have a similarity of ``LEAST_PERCENT`` or more. Null and texts without words have no shingles and link with
    nothing. Rows that share an id are compared one by one; a null id counts as the largest. Other columns are
    ignored. An empty table gives no rows.
    """
    return linked_rows(docs, id_column, text_column).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first.id", "id").alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row of each group of similar texts, with all its columns: the one with the smallest id, null last.

    Rows whose text links with nothing stay, also where another row has their id. Rows that repeat both id and text stay or
    go together. An empty table gives no rows.
    """
    rows = linked_rows(docs, id_column, text_column)
    is_first = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    dropped = rows.where("first is not null").where(~is_first).select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_hash"))
    dropped = stored(dropped.distinct(), "dropped_rows")
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    of_row = F.col(f"row.{id_column}").eqNullSafe(F.col("of_id")) & (F.xxhash64(F.coalesce(f"row.{text_column}", F.lit(""))) == F.col("of_hash"))
    return docs.select(F.struct("*").alias("row")).join(dropped, of_row, "left_anti").select("row.*")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near duplicates over all of ``documents``."""
    return similar_groups(documents(spark, base_dir), "doc_id", "text")
