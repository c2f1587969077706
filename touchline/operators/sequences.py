"""Per-team sequences: runs, streaks and rolling windows without a per-team sort.

A team's side rows are ordered by (date, match_id, side). Identical repeated
rows are interchangeable. The rows are shuffled once, by team and year, and
everything is computed in two levels:

* inside one (team, year): windows over that year's rows only;
* across years: a window over one row per year, however large the data.

A row's position is the sum of its position in the year and the rows of
earlier years. Runs come from the classic "position minus count of matching
rows before" island key, aggregated with ordinary group-bys; a rolling window
that reaches beyond the year takes the rest from the last results of earlier
years. No step sorts a whole team in one task, so a team holding a large share
of all rows does not create a straggler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import DRAW, WIN

ORDER = ["match_id", "side_order"]


def by_year(sides: DataFrame) -> DataFrame:
    """Side rows with a team and a date, dealt out by team and ``__year``."""
    dated = sides.select("team", F.year("date").alias("__year"), "date", *ORDER, "result")
    return dated.where(F.col("team").isNotNull() & F.col("__year").isNotNull()).repartition("team", "__year")


def blocks(sides: DataFrame) -> DataFrame:
    """Distinct (team, date, match_id, side_order) with multiplicity ``m`` and the result."""
    return by_year(sides).groupBy("team", "__year", "date", *ORDER).agg(
        F.count(F.lit(1)).alias("m"), F.first("result").alias("result")
    )


def prefix_before(b: DataFrame, weights: dict[str, Column]) -> DataFrame:
    """For each block, ``{name}_before`` = sum of the weight over the team's earlier blocks.

    The year's windows give the prefix within the year; the per-team window
    runs over one row per year, and joins back on (team, year). Both branches
    read the same shuffled rows.
    """
    w_in = Window.partitionBy("team", "__year").orderBy("date", *ORDER).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(e).over(w_in), F.lit(0)).alias(f"__in_{n}") for n, e in weights.items()])
    years = b.groupBy("team", "__year").agg(*[F.sum(e).alias(f"__year_{n}") for n, e in weights.items()])
    w_year = Window.partitionBy("team").orderBy("__year").rowsBetween(Window.unboundedPreceding, -1)
    years = years.select(
        "team", "__year",
        *[F.coalesce(F.sum(f"__year_{n}").over(w_year), F.lit(0)).alias(f"__earlier_{n}") for n in weights],
    )
    out = inner.join(years, ["team", "__year"])
    return out.select(
        *b.columns, *[(F.col(f"__in_{n}") + F.col(f"__earlier_{n}")).cast("long").alias(f"{n}_before") for n in weights]
    )


def _weights(results: dict[str, Column]) -> dict[str, Column]:
    w = {"rows": F.col("m")}
    for name, cond in results.items():
        w[name] = F.when(cond, F.col("m")).otherwise(F.lit(0))
    return w


def longest_runs(sides: DataFrame) -> DataFrame:
    """Longest unbeaten run (W or D) with its dates (earliest on ties), and longest winning run.

    One pass over the blocks: each block emits its island key for every run
    kind it belongs to (plus one marker row so teams without runs still
    appear), and a single group-by measures all islands.
    """
    # Only the order of match keys counts here. They are digests in hex, which sort alike as bytes, half as long.
    key = F.col("match_id").cast("string")
    sides = sides.withColumn("match_id", F.when(key.rlike("^[0-9a-f]{64}\\z"), F.unhex(key)).otherwise(F.encode(key, "utf-8")))
    unbeaten = F.col("result").isin(WIN, DRAW)
    win = F.col("result") == WIN
    b = prefix_before(blocks(sides), _weights({"unbeaten": unbeaten, "win": win}))
    kinds = F.filter(F.array(
        F.when(unbeaten, F.struct(F.lit("u").alias("kind"), (F.col("rows_before") - F.col("unbeaten_before")).alias("key"))),
        F.when(win, F.struct(F.lit("w").alias("kind"), (F.col("rows_before") - F.col("win_before")).alias("key"))),
        F.struct(F.lit("team").alias("kind"), F.lit(0).cast("long").alias("key")),
    ), lambda x: x.isNotNull())
    islands = b.select("team", "m", "rows_before", "date", F.inline(kinds)).groupBy("team", "kind", "key").agg(
        F.sum("m").alias("length"),
        F.min(F.struct("rows_before", "date")).alias("first"),
        F.max(F.struct("rows_before", "date")).alias("last"),
    )
    u = F.col("kind") == "u"
    best = F.min(F.when(u, F.struct((-F.col("length")).alias("neg"), F.col("first.rows_before").alias("pos"),
                                    F.col("first.date").alias("start"), F.col("last.date").alias("end"))))
    per_team = islands.groupBy("team").agg(
        best.alias("best"), F.max(F.when(F.col("kind") == "w", F.col("length"))).alias("longest_winning")
    )
    return per_team.select(
        "team",
        F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("longest_unbeaten"),
        F.col("best.start").alias("unbeaten_start"),
        F.col("best.end").alias("unbeaten_end"),
        F.coalesce("longest_winning", F.lit(0)).cast("bigint").alias("longest_winning"),
    )


def since_last_change(sides: DataFrame) -> DataFrame:
    """Each team's rows from the last day on which it had another result than its latest one.

    That is the second latest of the last days of each result. It is one small row a team, sent to every
    task, so that earlier rows are never shuffled.
    """
    last = sides.groupBy("team", "result").agg(F.max("date").alias("__last"))
    days = last.groupBy("team").agg(F.get(F.sort_array(F.collect_list("__last"), asc=False), F.lit(1)).alias("__since"))
    return sides.join(F.broadcast(days), "team").where("__since IS NULL OR date >= __since").drop("__since")


def current_streak(sides: DataFrame) -> DataFrame:
    """The run each team is on: last result and how many consecutive latest rows share it."""
    sides = since_last_change(sides)
    per_result = {r: F.col("result") == r for r in ("W", "D", "L")}
    b = prefix_before(blocks(sides), _weights(per_result))
    same_before = F.when(F.col("result") == "W", F.col("W_before")).when(
        F.col("result") == "D", F.col("D_before")).otherwise(F.col("L_before"))
    islands = b.withColumn("__key", F.col("rows_before") - same_before).groupBy("team", "result", "__key").agg(
        F.sum("m").alias("length"), F.min("date").alias("since"), F.max(F.struct("rows_before", "date")).alias("last")
    )
    best = islands.groupBy("team").agg(
        F.max(F.struct(F.col("last.rows_before").alias("pos"), F.col("result"), F.col("length"), F.col("since"),
                       F.col("last.date").alias("last_date"))).alias("s")
    )
    return best.select(
        "team", F.col("s.result").alias("streak_result"), F.col("s.length").cast("bigint").alias("streak_length"),
        F.col("s.since").alias("since_date"), F.col("s.last_date").alias("last_date"),
    )


def rolling_rate(sides: DataFrame, window: int = 10) -> DataFrame:
    """Per side row (repeats included): wins among it and up to ``window - 1`` rows before, over rows taken."""
    rows, own = by_year(sides), Window.partitionBy("team", "__year")
    won = (F.col("result") == WIN).cast("int")
    # Each year's last results, latest first; those of the last years before hold the team's latest.
    backwards = own.orderBy(*[F.col(c).desc() for c in ("date", *ORDER)])
    last = rows.select("team", "__year", "date", *ORDER, "result", F.row_number().over(backwards).alias("__n")).where(F.col("__n") < window)
    ends = last.groupBy("team", "__year").agg(F.sort_array(F.collect_list(F.struct("__n", won.alias("won")))).alias("ends"))
    earlier = Window.partitionBy("team").orderBy("__year").rowsBetween(1 - window, -1)
    carried = ends.select("team", "__year", F.slice(F.flatten(F.reverse(F.collect_list("ends.won").over(earlier))), 1, window - 1).alias("carried"))
    forwards = own.orderBy("date", *ORDER)
    placed = rows.select(
        "team", "__year", "match_id", "date", "side_order", "result",
        F.row_number().over(forwards).alias("__place"), F.sum(won).over(forwards.rowsBetween(1 - window, 0)).alias("__won"))
    j = placed.join(carried, ["team", "__year"])
    before = F.slice("carried", 1, F.greatest(F.lit(window) - F.col("__place"), F.lit(0)))
    wins = F.col("__won") + F.aggregate(before, F.lit(0), lambda a, x: a + x)
    taken = F.least(F.col("__place"), F.lit(window)) + F.size(before)
    side = F.when(F.col("side_order") == 0, "home").otherwise("away").alias("side")
    return j.select("team", "match_id", "date", side, "result", (wins.cast("double") / taken).alias(f"form{window}"))
