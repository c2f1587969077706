"""Ranking without a global sort.

``rank = 1 + number of rows with a larger value`` only depends on how many
rows hold each value. The value histogram is aggregated first (partial
aggregation, skew-safe), ranked with a window over the histogram, which is
as small as the number of distinct values, and joined back. No step puts
all rows in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, value: str, out: str = "rank", by: list[str] | None = None,
                     max_rank: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + rows (within ``by``) with a strictly larger ``value``; ties share a rank.

    With ``max_rank``, keep only rows whose rank is at most that (all ties kept).
    """
    by = list(by or [])
    hist = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*by).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(*by, value, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    if max_rank is not None:
        ranks = ranks.where(F.col(out) <= max_rank)
    how = "inner" if max_rank is not None else "left"
    return df.join(ranks, [*by, value], how)


def rank_by_measure(df: DataFrame, value: str, out: str = "rank", slices: int = 64) -> DataFrame:
    """The same rank for a measure that hardly ever repeats, so that its histogram is as long as the table.

    Approximate quantiles cut the values into slices. A value's rank is the number of
    rows in higher slices plus its rank within its own, so no task sorts them all. The
    slices need not be of equal size for the ranks to be right. ``df`` is read twice.
    """
    cuts = df.approxQuantile(value, [i / slices for i in range(1, slices)], 0.002) or [0.0]
    above = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda cut: cut > F.col(value)))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n")).withColumn("__slice", above)
    higher = counts.groupBy("__slice").agg(F.sum("__n").alias("__size")).select(
        "__slice", F.coalesce(F.sum("__size").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__higher"))
    within = Window.partitionBy("__slice").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("__before", F.coalesce(F.sum("__n").over(within), F.lit(0))).join(higher, "__slice")
    return df.join(ranks.select(value, (F.col("__higher") + F.col("__before") + 1).cast("int").alias(out)), value)
