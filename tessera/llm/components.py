"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _halve(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: neighbours of each node move to its least neighbour.

    ``links`` has columns a > b.  The large-star step moves neighbours greater
    than the node, the small-star step the others; both keep connectivity.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node, component`` for every linked node; the component is its least node.

    ``links`` has two integer columns ``a`` and ``b``.  Alternating star steps
    need about log2 of the longest path rounds.  Every round is checkpointed to
    the session's shared folder, and no step gathers a component in one task.
    Nodes without a link to another node are not returned.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = links.distinct().checkpoint()
    state = None
    for _ in range(rounds):
        links = _halve(_halve(links, True), False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
