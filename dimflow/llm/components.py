"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import checkpoint_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step towards stars: point a node's larger (or smaller) neighbours at its smallest one.

    The minimum is reduced before the shuffle, and the join has one small row a
    node on one side, so that a node with very many links can be split.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = both.join(lowest, "u")
    if large:
        pointed = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        pointed = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(lowest.select("u", F.col("low").alias("v")))
    return pointed.where("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest member (``component``) for every node of the links ``u``, ``v``.

    Each round is checkpointed, so that a lost executor repeats one round only.
    The number of rounds grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("u", "v").where("u != v").distinct().checkpoint()
    state = None
    while True:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
