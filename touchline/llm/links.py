"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node of the links; a component is named after its smallest node.

    Each round hangs every node's larger neighbours on the smallest node around it, then does
    the same with its smaller ones. Paths shrink by half or so a round, and the table never
    holds more links than before; it ends when only stars are left. Every round's links are
    checkpointed, so a lost executor costs one round at most.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        state = now
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = (
            small.select("high", F.col("least").alias("low"))
            .union(small.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct()
            .checkpoint()
        )
