"""Approximate nearest neighbours by cross-polytope hashing, with exact distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cutover.llm.common import in_slices, stored

#: Hash tables, and the buckets of each in which a query looks.
TABLES, PROBES = 8, 24
#: Rows of a bucket that one task compares; larger buckets are parted.
BLOCK_ROWS = 4096
#: Vectors that are hashed at once.
HASHED_ROWS = 1000
#: Queries that are compared with a block at once.
QUERIES_AT_ONCE = 16


def pseudo_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Turn vectors at random: three times, flip signs and apply a fast Hadamard transform.

    Vectors are filled up with zeros to a power of two. Returns a column for each, so that each step adds long rows.
    """
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((size, len(vectors)))
    turned[: vectors.shape[1]] = vectors.T
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size, 1))
    for flips in signs:
        turned *= flips
        step = 1
        while step < size:
            pairs = turned.reshape(-1, 2, step, len(vectors))
            turned = np.stack([pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1).reshape(size, -1)
            step *= 2
    return turned


def nearest_axes(vectors: np.ndarray, seed: int, count: int) -> np.ndarray:
    """The ``count`` signed axes next to each rotated vector, nearest first: n for +n, size + n for -n."""
    turned = pseudo_rotation(vectors, seed)
    both = np.concatenate([turned, -turned])
    return both.argmax(axis=0)[:, None] if count == 1 else np.argsort(-both, axis=0, kind="stable")[:count].T


def _hashed(rows: DataFrame, probes: int) -> DataFrame:
    """Each row with its ``buckets``: the probed ones of the first table, then of the next."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, HASHED_ROWS):
            vectors = _matrix(batch["vector"])
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            buckets = np.concatenate([nearest_axes(vectors, table, probes) for table in range(TABLES)], axis=1).astype("i4")
            ends = np.arange(len(buckets) + 1, dtype="i4") * buckets.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, buckets.ravel())], [*batch.schema.names, "buckets"])

    return rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("buckets", T.ArrayType(T.IntegerType()))]))


def _by_bucket(hashed: DataFrame, probes: int) -> DataFrame:
    """Each row of ``_hashed`` once for each table and probed bucket."""
    rows = hashed.select("*", F.posexplode("buckets").alias("at", "bucket"))
    return rows.withColumn("table", F.floor(F.col("at") / probes).cast("int")).drop("buckets", "at")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    return np.array(pc.list_flatten(vectors), "f8").reshape(len(vectors), -1)


def possible_nearest(queries: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row, by number: the ``count`` nearest rows of each query, all their ties and few others.

    A matrix product gives all distances at once, but rounds otherwise than their definition. Pairs within the largest possible
    difference stay in. Where squares would leave the range of doubles, all pairs do.
    """
    largest = max(np.abs(vectors).max(), np.abs(queries).max())
    if not 1e-140 < largest < 1e140:
        return np.nonzero(np.ones((len(queries), len(vectors))))
    rounding = 16 * np.finfo(float).eps * (vectors.shape[1] * largest) ** 2
    distance = np.square(vectors).sum(axis=1) - 2 * (queries @ vectors.T)  # squared, less the query's own square, which ranks nothing
    last = min(count, len(vectors)) - 1
    return np.nonzero(distance <= np.partition(distance, last, axis=1)[:, [last]] + rounding)


def _nearest_in_blocks(index: DataFrame, probes: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows that each query finds in each block it probes."""
    schema = pa.schema({"query": pa.int64(), "query_id": pa.int64(), "place": pa.int64(), "id": pa.int64(), "score": pa.float64()})

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [schema.empty_table()]
        if rows.num_rows and queries.num_rows:
            vectors, ids, places = _matrix(rows["vector"]), rows["id"].to_numpy(), rows["place"].to_numpy()
            for start in range(0, queries.num_rows, QUERIES_AT_ONCE):
                some = queries.slice(start, QUERIES_AT_ONCE)
                asked, query_ids, own = _matrix(some["vector"]), some["id"].to_numpy(), some["place"].to_numpy()
                query, row = possible_nearest(asked, vectors, count + 1)  # one more, as a query may find itself
                query, row = query[others := own[query] != places[row]], row[others]
                parts = [slice(n, n + BLOCK_ROWS) for n in range(0, max(1, len(row)), BLOCK_ROWS)]
                distance = np.concatenate([np.sqrt(np.square(vectors[row[p]] - asked[query[p]]).sum(axis=1)) for p in parts])
                order = np.lexsort((places[row], ids[row], distance, query))
                order = order[np.arange(len(order)) - np.searchsorted(query, query) < count]
                query, row = query[order], row[order]
                found.append(pa.table([own[query], query_ids[query], places[row], ids[row], distance[order]], schema=schema))
        return pa.concat_tables(found)

    keys = ["table", "bucket", "block"]
    return index.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInArrow(
        compare, "query bigint, query_id bigint, place bigint, id bigint, score double"
    )


def nearest_neighbours(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows by Euclidean distance to each row that ``is_query`` picks.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, the distance in double precision. Ties go to
    the smaller id. A row never finds itself, but other rows with its id or vector. Every row is in each table,
    in the bucket of the signed axis next to it; a query looks in the buckets of several axes. One that finds too few
    rows is compared with all.

    Ids are integers. Null ids, vectors of another length than most, and vectors that are null, zero or hold a null or a value that is not
    finite take no part. Other columns are ignored. An empty table gives no rows.
    """
    vector = F.col(vector_column)
    limit = F.lit(float("inf"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)) & F.exists(vector, lambda x: x != 0)
    rows = stored(
        vectors.where(usable & F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("is_query"), F.monotonically_increasing_id().alias("place")
        ), "vectors",
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id_column), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == common["size"])
    queries = rows.where("is_query").select("id", "vector", "place")

    index = _by_bucket(stored(_hashed(rows.select("id", "vector", "place"), 1), "hash_tables"), 1)
    blocks = F.broadcast(index.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    index = index.join(blocks, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("place"), F.col("blocks"))).drop("blocks")

    def search(probes: DataFrame, tables: DataFrame) -> DataFrame:
        probes = probes.join(blocks, ["table", "bucket"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        found = _nearest_in_blocks(tables, probes.drop("blocks"), count).distinct()
        order = Window.partitionBy("query").orderBy("score", "id", "place")
        return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "neighbours")

    found = search(_by_bucket(_hashed(queries, PROBES), PROBES), index)
    full = found.where(F.col("rank") == count).select("query")
    short = queries.join(full, F.col("place") == F.col("query"), "left_anti")
    if not short.isEmpty():
        every_bucket = short.withColumn("table", F.lit(0)).withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(4 * common["size"]))))
        found = found.join(full, "query", "left_semi").unionByName(search(every_bucket, index.where("table = 0")))
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` to each row whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return nearest_neighbours(embeddings, "vec_id", "embedding", F.col("vec_id") % 100 == 0)
