"""Connected components of a link table by alternating star contraction.

Links are kept as a table throughout. Each round hangs every node's larger neighbours on
its smallest neighbour, then does the same among the smaller ones, until each component is
a star around its smallest node. The rounds needed grow with the logarithm of the longest
chain, and the loop ends only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.materialize import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node that ``links`` (a, b) ties to another.

    Links of a node to itself or to null are ignored; repeated links do no harm. Nodes
    without a link have no row.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).distinct(),
        "links",
    )
    before = _summary(stars)
    while True:
        stars = stored(_hang_smaller(_hang_larger(stars)), "links")
        after = _summary(stars)
        if after == before:
            return stars.select("node", F.col("hub").alias("component"))
        before = after


def _hang_larger(stars: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest of the node and its neighbours."""
    both = stars.select("node", F.col("hub").alias("other")).unionByName(
        stars.select(F.col("hub").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    moved = both.where("other > node").join(lowest, "node")
    return moved.select(F.col("other").alias("node"), F.col("low").alias("hub")).distinct()


def _hang_smaller(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of these."""
    lowest = stars.groupBy("node").agg(F.min("hub").alias("low"))
    moved = stars.join(lowest, "node").where("hub <> low").select(F.col("hub").alias("node"), F.col("low").alias("hub"))
    return moved.unionByName(lowest.select("node", F.col("low").alias("hub"))).distinct()


def _summary(stars: DataFrame) -> tuple:
    hashes = F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))
    return tuple(stars.agg(F.count("*"), hashes).first())
