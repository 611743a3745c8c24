"""Connected components of a link table, as repeated joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sources.lake import materialize


def connected_components(links: DataFrame, root: str | None = None) -> DataFrame:
    """node, component (its smallest member) for every node of `links` (a, b: bigint).

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest neighbour ("large star, small star"). The links become stars around
    the smallest members within a number of rounds that grows with the logarithm
    of the longest path. A popular node costs one partial minimum per task.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a != b").distinct(), root,
    )
    state = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a != b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.union(lowest.select("a", F.col("m").alias("b"))).filter("a != b").distinct(), root)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
