"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablier.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node, component``.

    ``links`` has integer columns ``a`` and ``b``. In turn, every node points
    its larger neighbours, then its smaller ones, to its smallest neighbour,
    until nothing changes; the number of turns grows with the logarithm of
    the longest chain. Only the smallest neighbour is gathered per node, so
    hubs don't load one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    last = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        moved = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == last:
            break
        last = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
