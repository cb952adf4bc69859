"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``), where ``root`` is the smallest node reachable.

    Nodes may have any type that Spark can order.  Each pass points a node's
    larger neighbours, then its smaller ones, at the smallest node next to it,
    until every component is a star.  Minima are combined before the shuffle,
    so a node with very many links costs no more than others.  Links from a
    node to itself and repeated links change nothing; an empty table gives an
    empty result.
    """
    downward = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(links.select(downward.alias("l")).select("l.*").where("a != b").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        before = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = stored(smaller.union(lowest).distinct(), "links")
