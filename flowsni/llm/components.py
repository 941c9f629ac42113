"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsni.llm.texts import saved


def components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (two columns of ids), ``node`` and ``root``, the smallest id it is linked
    to by any path.

    Each round hangs the neighbours of a node on the smallest of them, first the larger ones, then the smaller
    ones, which ends in one star per component after a number of rounds that grows with the logarithm of the
    longest path. Rounds are cut by tables in the shared folder, so a lost executor costs one round at most.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root").distinct()
    edges, before = saved(edges, "components"), None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("other"), "least", "node")
        edges = smaller.select(F.col("other").alias("node"), F.col("least").alias("root")).where("node != root")
        edges = saved(edges.union(smaller.select("node", "least")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
