"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of the links ``a``-``b``.

    In each round a node moves to the smallest node next to it, and then to where that one moves. Links between nodes that have met are
    done; the others lead on from the new places. So each round has far fewer links than the one before. The moves are
    put together at the end.

    The links are stored first, as each must be there both ways round. If ``links`` were computed once for each way, it could
    give other links the second time, where these depend on the order in which rows arrive.
    """
    moves = []
    links = stored(links.select("a", "b"), "found_links")
    left = stored(links.union(links.select("b", "a")).where("a != b").distinct(), "links")
    while not moves or not left.isEmpty():
        near = stored(left.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("place")), "near_nodes")
        onward = near.select(F.col("node").alias("at"), F.col("place").alias("onward"))
        moved = stored(near.join(onward, F.col("place") == F.col("at")).select("node", F.col("onward").alias("place")), "moves")
        moves.append(moved)
        ends = [moved.select(F.col("node").alias(f"from_{end}"), F.col("place").alias(f"new_{end}")) for end in "ab"]
        led = left.join(ends[0], F.col("a") == F.col("from_a")).join(ends[1], F.col("b") == F.col("from_b"))
        left = stored(led.where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    found = moves.pop().withColumnRenamed("place", "component")
    for earlier in reversed(moves):
        later = found.select(F.col("node").alias("at"), "component")
        found = stored(earlier.join(later, F.col("place") == F.col("at"), "left").select("node", F.coalesce("component", "place").alias("component")), "components")
    return found
