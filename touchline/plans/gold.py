"""Gold builds: analytical tables derived from the Silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.stats import period_summary, played_side_rows, team_stats
from touchline.schemas import PARTICIPANT_COLUMNS

PARTICIPANT_MEASURES = [n for n, _, _ in PARTICIPANT_COLUMNS[6:]]


def build_match_fact(silver_matches: DataFrame) -> DataFrame:
    """fct_match_results: the clean match table unchanged."""
    return silver_matches


def build_world_cup_fact(silver_matches: DataFrame) -> DataFrame:
    """fct_wc_only: World Cup final-tournament rows (flag true; false and NULL left out)."""
    return silver_matches.where(F.col("is_world_cup"))


def build_team_stats(silver_matches: DataFrame, recent_n: int = 20) -> DataFrame:
    """dim_team_stats: career record per team over played matches."""
    return team_stats(silver_matches, recent_n)


def build_participants(roster: DataFrame, stats: DataFrame) -> DataFrame:
    """fct_wc2026_participants: every roster row, has_history, and the history measures.

    A left join on the exact team name; a presence marker (not a NULL test on
    a measure) decides has_history.
    """
    s = stats.select(F.col("team").alias("__team"), F.lit(True).alias("__hit"), *PARTICIPANT_MEASURES)
    joined = roster.join(s, roster["team"] == s["__team"], "left")
    return joined.select(
        "team", "group_name", "confederation", "fifa_ranking", "is_host",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("has_history"),
        *PARTICIPANT_MEASURES,
    )


def build_team_editions(world_cup_fact: DataFrame) -> DataFrame:
    """dim_wc_team_edition: outcomes and goals per team and World Cup year."""
    sides = played_side_rows(world_cup_fact, ["year"])
    return period_summary(sides, "team", F.col("year"), "wc_year")
