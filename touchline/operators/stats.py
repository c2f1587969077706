"""Per-team statistics operators.

Matches are turned into side rows (one per team per match) in a single scan,
then aggregated with one ``agg`` call so Spark can combine partially on the
map side: a dominant team costs one partial row per task, not a hot shuffle
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import (
    DRAW,
    LOSS,
    WIN,
    count_where,
    ratio,
    round_half_up,
    sum_where,
)

SIDE_COLUMNS = ["team", "opponent", "side", "side_order", "goals_for", "goals_against", "result"]


def side_rows(matches: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Each match as a home row and an away row, goals for and against swapped.

    ``carry`` lists match columns copied onto both rows. One scan, no union:
    the two sides are emitted from an inline array of structs.
    """
    home = F.struct(
        F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), F.lit("home").alias("side"),
        F.lit(0).alias("side_order"), F.col("home_score").alias("goals_for"),
        F.col("away_score").alias("goals_against"), F.col("result_home").alias("result"),
    )
    away = F.struct(
        F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), F.lit("away").alias("side"),
        F.lit(1).alias("side_order"), F.col("away_score").alias("goals_for"),
        F.col("home_score").alias("goals_against"), F.col("result_away").alias("result"),
    )
    return matches.select(*carry, F.inline(F.array(home, away)))


def played(matches: DataFrame) -> DataFrame:
    """Matches with both scores known (the result is NULL otherwise)."""
    return matches.where(F.col("result_home").isNotNull())


def played_side_rows(matches: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    return side_rows(played(matches), carry)


def outcome_counts() -> list[Column]:
    """matches_played, wins, draws, losses."""
    return [
        F.count(F.lit(1)).alias("matches_played"),
        count_where(F.col("result") == WIN).alias("wins"),
        count_where(F.col("result") == DRAW).alias("draws"),
        count_where(F.col("result") == LOSS).alias("losses"),
    ]


def score_totals() -> list[Column]:
    """goals_for, goals_against, goal_difference as BIGINT."""
    gf = F.sum("goals_for").cast("bigint")
    ga = F.sum("goals_against").cast("bigint")
    return [gf.alias("goals_for"), ga.alias("goals_against"), (gf - ga).alias("goal_difference")]


def rounded_rate(num: Column, den: Column, places: int = 4) -> Column:
    return round_half_up(ratio(num, den), places)


def recent_form(sides: DataFrame, n: int = 20, out: str = "recent_win_pct_last20") -> DataFrame:
    """Win rate over each team's ``n`` latest side rows (fewer if it has fewer).

    Latest means date descending, then match_id ascending, then home before
    away. Filtering on the row number lets Spark insert a group limit before
    the shuffle, so each task sends at most ``n`` rows per team.
    """
    w = Window.partitionBy("team").orderBy(F.col("date").desc(), F.col("match_id").asc(), F.col("side_order").asc())
    recent = sides.select("team", "result", F.row_number().over(w).alias("__rn")).where(F.col("__rn") <= n)
    return recent.groupBy("team").agg(
        rounded_rate(count_where(F.col("result") == WIN), F.count(F.lit(1))).alias(out)
    )


def team_stats(matches: DataFrame, recent_n: int = 20) -> DataFrame:
    """dim_team_stats: 22 measures per team over played matches."""
    sides = played_side_rows(matches, ["match_id", "date", "year", "is_world_cup"])
    wc = F.coalesce(F.col("is_world_cup"), F.lit(False))
    n = F.count(F.lit(1))
    wins = count_where(F.col("result") == WIN)
    clean = count_where(F.col("goals_against") == 0)
    wc_n = count_where(wc)
    wc_w = count_where(wc & (F.col("result") == WIN))
    wc_gf = sum_where(wc, F.col("goals_for")).cast("bigint")
    wc_ga = sum_where(wc, F.col("goals_against")).cast("bigint")
    base = sides.groupBy("team").agg(
        *outcome_counts(),
        rounded_rate(wins, n).alias("win_pct"),
        *score_totals(),
        rounded_rate(F.sum("goals_for"), n).alias("avg_goals_for"),
        rounded_rate(F.sum("goals_against"), n).alias("avg_goals_against"),
        clean.alias("clean_sheets"),
        rounded_rate(clean, n).alias("clean_sheet_pct"),
        F.min("date").alias("first_match"),
        F.max("date").alias("last_match"),
        F.count_distinct(F.when(wc, F.col("year"))).alias("wc_appearances"),
        wc_n.alias("wc_matches_played"),
        wc_w.alias("wc_wins"),
        rounded_rate(wc_w, wc_n).alias("wc_win_pct"),
        wc_gf.alias("wc_goals_for"),
        wc_ga.alias("wc_goals_against"),
        (wc_gf - wc_ga).alias("wc_goal_difference"),
    )
    form = recent_form(sides, recent_n)
    return base.join(form, "team", "left").select(
        "team", "matches_played", "wins", "draws", "losses", "win_pct", "goals_for", "goals_against",
        "goal_difference", "avg_goals_for", "avg_goals_against", "clean_sheets", "clean_sheet_pct",
        "recent_win_pct_last20", "first_match", "last_match", "wc_appearances", "wc_matches_played", "wc_wins",
        "wc_win_pct", "wc_goals_for", "wc_goals_against", "wc_goal_difference",
    )


def period_summary(sides: DataFrame, entity: str, period: Column, period_name: str) -> DataFrame:
    """Outcomes and goals per entity and period."""
    return sides.groupBy(F.col(entity), period.alias(period_name)).agg(*outcome_counts(), *score_totals())
