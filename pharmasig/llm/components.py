"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharmasig.llm.tables import discard, settled, stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node (its larger or its smaller ones) at its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    if larger:
        out = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = both.filter("b < a").join(least, "a")
        out = down.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return out.filter("a <> b").distinct()


@settled
def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component`` (its smallest node).

    ``links`` has two columns of node numbers. Links of a node to itself and
    null ends don't count. Each round shortens the paths to the smallest node,
    so the rounds grow with the logarithm of the longest path; every round is
    stored and reads only the links left by the one before.
    """
    a, b = links.columns[:2]
    now = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b").distinct())
    total = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = None
    while True:
        state = now.agg(total).first()[0]
        if state == before or not state[0]:
            break
        before, last = state, now
        now = stored(_star(_star(last, larger=True), larger=False))
        discard(last)
    nodes = now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    tops = nodes.select(F.col("component").alias("node"), "component").distinct()
    return nodes.union(tops)
