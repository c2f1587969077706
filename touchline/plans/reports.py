"""Reports over the clean layers.

Each report is a function of DataFrames (the Silver and Gold frames) to a
DataFrame. They are aggregations with partial (map-side) combination, joins
against small aggregated sides, and rankings computed from value histograms,
so none of them funnels rows through a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import (
    DRAW,
    LOSS,
    WIN,
    count_where,
    decade_of,
    on_or_after,
    ratio,
    round_half_up,
    sum_where,
)
from touchline.operators.names import apply_name_map
from touchline.operators.quality import packed_digest, unpacked_digest
from touchline.operators.ranking import competition_rank
from touchline.functions.text import fold_name
from touchline.operators.sequences import current_streak, longest_runs, rolling_rate
from touchline.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from touchline.operators.stats import outcome_counts, played, played_side_rows, score_totals, side_rows


def _scored(goals: DataFrame) -> DataFrame:
    """Goal rows credited to a scorer: own goals and unnamed scorers left out."""
    return goals.where(~F.coalesce(F.col("own_goal"), F.lit(False)) & F.col("scorer").isNotNull())


# --- team records -----------------------------------------------------------

def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met in a played match."""
    m = played(matches)
    home_first = F.col("home_team") < F.col("away_team")
    first = F.least("home_team", "away_team")
    second = F.greatest("home_team", "away_team")
    first_result = F.when(home_first, F.col("result_home")).otherwise(F.col("result_away"))
    first_goals = F.when(home_first, F.col("home_score")).otherwise(F.col("away_score"))
    second_goals = F.when(home_first, F.col("away_score")).otherwise(F.col("home_score"))
    return (
        m.select(first.alias("first_team"), second.alias("second_team"), first_result.alias("r"),
                 first_goals.alias("fg"), second_goals.alias("sg"), "date")
        .groupBy("first_team", "second_team")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            count_where(F.col("r") == WIN).alias("first_wins"),
            count_where(F.col("r") == DRAW).alias("draws"),
            count_where(F.col("r") == LOSS).alias("second_wins"),
            F.sum("fg").cast("bigint").alias("first_goals"),
            F.sum("sg").cast("bigint").alias("second_goals"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def most_frequent_pairings(h2h: DataFrame, top: int = 50) -> DataFrame:
    ranked = competition_rank(h2h.select("first_team", "second_team", "matches"), "matches", max_rank=top)
    return ranked.select("first_team", "second_team", "matches", "rank")


def team_decade_summary(matches: DataFrame) -> DataFrame:
    sides = played_side_rows(matches, ["decade"])
    return sides.groupBy("team", "decade").agg(
        *outcome_counts(), *score_totals(),
        round_half_up(ratio(count_where(F.col("result") == WIN), F.count(F.lit(1)))).alias("win_pct"),
    )


def home_advantage_by_decade(matches: DataFrame) -> DataFrame:
    return played(matches).groupBy("decade", "neutral").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("result_home") == WIN).alias("home_wins"),
        count_where(F.col("result_home") == DRAW).alias("draws"),
        count_where(F.col("result_home") == LOSS).alias("away_wins"),
        ratio(count_where(F.col("result_home") == WIN), F.count(F.lit(1))).alias("home_win_rate"),
        F.avg((F.col("home_score") - F.col("away_score")).cast("double")).alias("mean_margin"),
    )


def cumulative_goals_by_year(matches: DataFrame) -> DataFrame:
    """Per team and year, with running totals over the team's years (a per-team
    window over at most one row per calendar year)."""
    per_year = played_side_rows(matches, ["year"]).groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals_for").cast("bigint").alias("goals_for")
    )
    w = Window.partitionBy("team").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select(
        "team", "year", "matches", "goals_for",
        F.sum("matches").over(w).cast("bigint").alias("cum_matches"),
        F.sum("goals_for").over(w).cast("bigint").alias("cum_goals_for"),
    )


def host_country_performance(matches: DataFrame) -> DataFrame:
    sides = played_side_rows(matches, ["country"])
    home = F.coalesce(F.col("country") == F.col("team"), F.lit(False))
    win = F.col("result") == WIN
    at_home, at_home_w = count_where(home), count_where(home & win)
    away, away_w = count_where(~home), count_where(~home & win)
    return sides.groupBy("team").agg(
        at_home.alias("at_home"), at_home_w.alias("at_home_wins"), away.alias("elsewhere"),
        away_w.alias("elsewhere_wins"), ratio(at_home_w, at_home).alias("at_home_win_rate"),
        ratio(away_w, away).alias("elsewhere_win_rate"),
    )


def team_year_rank(matches: DataFrame, min_matches: int = 5) -> DataFrame:
    """Rank within each year by win rate, ties sharing a rank.

    Ranking on wins / matches as a DOUBLE compares the fractions exactly for
    counts below 2**26: division is correctly rounded, so equal fractions
    give equal doubles, and distinct ones differ by at least 1/(m1*m2), far
    above the rounding error.
    """
    per = played_side_rows(matches, ["year"]).groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("matches"), count_where(F.col("result") == WIN).alias("wins")
    ).where(F.col("matches") >= min_matches)
    per = per.withColumn("win_pct", F.col("wins").cast("double") / F.col("matches"))
    return competition_rank(per, "win_pct", by=["year"]).select(
        "team", "year", "matches", "wins", "win_pct", "rank"
    )


def new_teams_by_decade(stats: DataFrame) -> DataFrame:
    per = stats.groupBy(decade_of(F.year("first_match")).alias("decade")).agg(
        F.count(F.lit(1)).alias("new_teams")
    )
    w = Window.orderBy("decade").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("decade", "new_teams", F.sum("new_teams").over(w).cast("bigint").alias("cum_teams"))


def world_cup_appearance_ranking(stats: DataFrame) -> DataFrame:
    s = stats.where(F.col("wc_appearances") > 0).select("team", "wc_appearances", "wc_matches_played", "wc_wins")
    return competition_rank(s, "wc_appearances").select(*s.columns, "rank")


def rest_days_summary(matches: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct match days of each team.

    Rows collapse to (team, date) first, so the per-team window runs over at
    most one row per calendar day whatever the data volume.
    """
    days = (
        side_rows(matches, ["date"]).where(F.col("team").isNotNull() & F.col("date").isNotNull())
        .groupBy("team", "date").agg(F.count(F.lit(1)).alias("__rows"))
    )
    w = Window.partitionBy("team").orderBy("date")
    gaps = days.withColumn("__gap", F.datediff("date", F.lag("date").over(w)))
    return gaps.groupBy("team").agg(
        F.count(F.lit(1)).alias("match_days"),
        F.avg("__gap").alias("mean_gap"),
        F.min("__gap").cast("int").alias("min_gap"),
        F.max("__gap").cast("int").alias("max_gap"),
        count_where(F.col("__rows") >= 2).alias("same_day"),
    )


# --- competitions and venues ------------------------------------------------

def tournament_summary(matches: DataFrame) -> DataFrame:
    """One pass: each match contributes its two team names; measures count the home row only."""
    sides = side_rows(matches, ["tournament_clean", "year", "home_score", "away_score", "result_home"])
    first = F.col("side_order") == 0
    is_played = first & F.col("result_home").isNotNull()
    played_n = count_where(is_played)
    total = sum_where(is_played, F.col("home_score") + F.col("away_score")).cast("bigint")
    return sides.groupBy("tournament_clean").agg(
        count_where(first).alias("matches"),
        played_n.alias("played"),
        total.alias("total_goals"),
        ratio(total, played_n).alias("avg_goals"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("team").alias("teams"),
    )


def world_cup_edition_summary(world_cup_fact: DataFrame) -> DataFrame:
    sides = side_rows(world_cup_fact, ["year", "home_score", "away_score", "result_home", "had_shootout"])
    first = F.col("side_order") == 0
    is_played = first & F.col("result_home").isNotNull()
    played_n = count_where(is_played)
    goals = sum_where(is_played, F.col("home_score") + F.col("away_score")).cast("bigint")
    return sides.groupBy("year").agg(
        count_where(first).alias("matches"),
        played_n.alias("played"),
        F.count_distinct("team").alias("teams"),
        goals.alias("goals"),
        count_where(first & (F.col("result_home") == DRAW)).alias("draws"),
        count_where(first & F.col("had_shootout")).alias("shootouts"),
        ratio(goals, played_n).alias("goals_per_match"),
    )


def venue_country_summary(matches: DataFrame) -> DataFrame:
    return matches.groupBy("country").agg(
        F.count(F.lit(1)).alias("matches"),
        count_where(F.col("neutral")).alias("neutral_matches"),
        F.count_distinct("city").alias("cities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def highest_scoring_matches(matches: DataFrame, top: int = 20) -> DataFrame:
    m = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score",
        (F.col("home_score") + F.col("away_score")).alias("total_goals"),
    )
    return competition_rank(m, "total_goals", max_rank=top).select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score", "total_goals", "rank"
    )


def biggest_wins_per_decade(matches: DataFrame, top: int = 5) -> DataFrame:
    h, a = F.col("home_score"), F.col("away_score")
    m = matches.where(h.isNotNull() & a.isNotNull() & (h != a)).select(
        "decade", "match_id", "date",
        F.when(h > a, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
        F.when(h > a, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.greatest(h, a).alias("winner_goals"),
        F.least(h, a).alias("loser_goals"),
        F.abs(h - a).alias("margin"),
    )
    return competition_rank(m, "margin", by=["decade"], max_rank=top).select(
        "decade", "match_id", "date", "winner", "loser", "winner_goals", "loser_goals", "margin", "rank"
    )


def unplayed_fixtures(matches: DataFrame) -> DataFrame:
    keys = ["date", "home_team", "away_team"]
    scored = (
        matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
        .select(*keys).distinct().withColumn("played_later", F.lit(True))
    )
    return (
        matches.where(F.col("result_home").isNull())
        .join(scored, keys, "left")
        .select("match_id", *keys, "tournament_clean", "is_world_cup",
                F.coalesce("played_later", F.lit(False)).alias("played_later"))
    )


def duplicate_match_keys(matches: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in matches.columns])
    return (
        matches.groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("distinct_rows"))
        .where(F.col("copies") >= 2)
    )


# --- shootouts ----------------------------------------------------------------

def shootout_records(matches: DataFrame) -> DataFrame:
    sides = side_rows(matches.where(F.col("had_shootout")), ["shootout_winner"])
    won = F.coalesce(F.col("shootout_winner") == F.col("team"), F.lit(False))
    lost = F.coalesce(F.col("shootout_winner") == F.col("opponent"), F.lit(False)) & ~won
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("shootouts"), count_where(won).alias("won"), count_where(lost).alias("lost"),
        count_where(~won & ~lost).alias("undecided"),
    )


def first_shooter_advantage(shootouts: DataFrame, name_map: DataFrame) -> DataFrame:
    s = apply_name_map(shootouts, name_map, ["home_team", "away_team", "winner", "first_shooter"])
    fs = F.col("first_shooter")
    s = s.where((fs == F.col("home_team")) | (fs == F.col("away_team")))
    n = F.count(F.lit(1))
    won = count_where(F.col("winner") == fs)
    return s.groupBy(decade_of(F.year("date")).alias("decade")).agg(
        n.alias("shootouts"), won.alias("first_won"), ratio(won, n).alias("first_win_rate")
    )


def orphan_shootouts(shootouts: DataFrame, name_map: DataFrame, parsed: DataFrame,
                     first_year: int = 1930) -> DataFrame:
    """Canonical shootout records from ``first_year`` with no parsed match on (date, home, away)."""
    keys = ["date", "home_team", "away_team"]
    s = apply_name_map(shootouts.where(on_or_after("date", first_year)), name_map,
                       ["home_team", "away_team", "winner"])
    grouped = s.groupBy(*keys, "winner").agg(F.count(F.lit(1)).alias("raw_rows"))
    return grouped.join(parsed.select(*keys).distinct(), keys, "left_anti")


# --- goals ------------------------------------------------------------------

def scorer_totals(goals: DataFrame) -> DataFrame:
    per = _scored(goals).groupBy("scorer", "team").agg(
        F.count(F.lit(1)).alias("goals"),
        count_where(F.col("penalty")).alias("penalties"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return competition_rank(per, "goals").select(
        "scorer", "team", "goals", "penalties", "first_year", "last_year", "rank"
    )


def top_scorers_per_team(totals: DataFrame, top: int = 3) -> DataFrame:
    ranked = competition_rank(totals.select("team", "scorer", "goals"), "goals", out="team_rank", by=["team"],
                              max_rank=top)
    return ranked.select("team", "scorer", "goals", "team_rank")


def hat_tricks(goals: DataFrame, at_least: int = 3) -> DataFrame:
    return (
        _scored(goals).groupBy("date", "home_team", "away_team", "team", "scorer")
        .agg(F.count(F.lit(1)).alias("goals"), count_where(F.col("penalty")).alias("penalties"))
        .where(F.col("goals") >= at_least)
    )


MINUTE_BUCKETS = [(1, 15, "01-15"), (16, 30, "16-30"), (31, 45, "31-45"), (46, 60, "46-60"),
                  (61, 75, "61-75"), (76, 90, "76-90")]


def minute_bucket(minute: Column) -> Column:
    expr = F.when(minute.isNull(), "unknown").when(minute <= 0, "other").when(minute >= 91, "extra")
    for lo, hi, label in MINUTE_BUCKETS:
        expr = expr.when(minute.between(lo, hi), label)
    return expr


def goal_minute_histogram(goals: DataFrame) -> DataFrame:
    per = goals.groupBy(minute_bucket(F.col("minute")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("goals"),
        count_where(F.col("penalty")).alias("penalties"),
        count_where(F.col("own_goal")).alias("own_goals"),
    )
    total = F.sum("goals").over(Window.partitionBy())
    return per.withColumn("share", F.col("goals") / total)


def goal_type_rates_by_decade(goals: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return goals.groupBy(decade_of(F.col("year")).alias("decade")).agg(
        n.alias("goals"),
        ratio(count_where(F.col("penalty")), n).alias("penalty_rate"),
        ratio(count_where(F.col("own_goal")), n).alias("own_goal_rate"),
    )


def goals_vs_score_check(matches: DataFrame, goals: DataFrame, carry: tuple[str, ...] = (), measures: tuple[Column, ...] = ()) -> DataFrame:
    """Goal rows of each match next to its score.

    ``carry`` lists match columns to keep as well, ``measures`` further aggregates of the match's
    goals. Agreement is a sum of differences and no equality of columns, by which the planner would
    join, and shuffle all goals once more. Match keys are shuffled as bytes, half as long as their text.
    """
    keys = ["date", "home_team", "away_team"]
    m = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        packed_digest(F.col("match_id")).alias("match_id"), *keys, "home_score", "away_score", *[c for c in carry if c not in keys]
    ).repartition(*keys).distinct()
    t = F.col("team")
    per = goals.groupBy(*keys).agg(
        count_where(t == F.col("home_team")).alias("goal_rows_home"),
        count_where(t == F.col("away_team")).alias("goal_rows_away"),
        count_where(~F.coalesce((t == F.col("home_team")) | (t == F.col("away_team")), F.lit(False)))
        .alias("other_rows"),
        *measures,
    )
    j = m.join(per, keys, "inner")
    amiss = (
        F.abs(F.col("goal_rows_home") - F.col("home_score")) + F.abs(F.col("goal_rows_away") - F.col("away_score"))
        + F.col("other_rows")
    )
    more = [c for c in per.columns if c not in (*keys, "goal_rows_home", "goal_rows_away", "other_rows")]
    return j.select(unpacked_digest(F.col("match_id")).alias("match_id"), "home_score", "away_score", "goal_rows_home", "goal_rows_away", "other_rows",
                    (amiss == 0).alias("agrees"), *carry, *more)


def orphan_goals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    keys = ["date", "home_team", "away_team"]
    return goals.join(matches.select(*keys).distinct(), keys, "left_anti").select(
        "goal_id", *keys, "team", "scorer"
    )


def goal_team_mismatch(goals: DataFrame) -> DataFrame:
    t = F.col("team")
    bad = t.isNull() | (~t.eqNullSafe(F.col("home_team")) & ~t.eqNullSafe(F.col("away_team")))
    return goals.where(bad).select("goal_id", "date", "home_team", "away_team", "team")


# --- names ------------------------------------------------------------------

def name_casing_variants(name_map: DataFrame) -> DataFrame:
    """Canonical names reached from two or more spellings (a group holds only casing
    variants of one name, so collecting it is bounded)."""
    return (
        name_map.groupBy("canonical_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("raw_name")).alias("variants"))
        .where(F.col("spellings") >= 2)
    )


def former_name_leftovers(matches: DataFrame, former_names: DataFrame) -> DataFrame:
    currents = former_names.groupBy(F.col("former").alias("name")).agg(
        F.sort_array(F.collect_set("current")).alias("current_names")
    )
    names = matches.select("year", F.explode(F.array("home_team", "away_team")).alias("name"))
    return (
        names.join(currents, "name", "inner")
        .groupBy("name", "year")
        .agg(F.count(F.lit(1)).alias("matches"), F.first("current_names").alias("current_names"))
    )


def team_name_periods(former_names: DataFrame) -> DataFrame:
    rows = former_names.select(
        F.col("current").alias("team"), F.col("former").alias("name"), F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"), F.lit(False).alias("is_current"),
    ).distinct()
    now = former_names.groupBy(F.col("current").alias("team")).agg(
        F.date_add(F.max("end_date"), 1).alias("valid_from")
    ).select("team", F.col("team").alias("name"), "valid_from", F.lit(None).cast("date").alias("valid_to"),
             F.lit(True).alias("is_current"))
    return rows.unionByName(now)


def validate_former_names(former_names: DataFrame) -> DataFrame:
    """Rename rows that break or multiply renaming.

    The rename history is a small dimension (one row per rename), so the
    overlap check joins it with itself on the former name.
    """
    f = former_names.distinct()
    cols = ["former", "current", "start_date", "end_date"]
    nulls = f.where(F.col("start_date").isNull() | F.col("end_date").isNull()).select(
        F.lit("null_bound").alias("issue"), *cols, F.lit(None).cast("string").alias("other_current")
    )
    inverted = f.where(F.col("start_date") > F.col("end_date")).select(
        F.lit("inverted").alias("issue"), *cols, F.lit(None).cast("string").alias("other_current")
    )
    selfs = f.where(F.col("former") == F.col("current")).select(
        F.lit("self").alias("issue"), *cols, F.lit(None).cast("string").alias("other_current")
    )
    a = f.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = f.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    a_key = F.struct("a_current", "a_start_date", "a_end_date")
    b_key = F.struct("b_current", "b_start_date", "b_end_date")
    overlap = (  # an inverted interval holds no day, so it shares none
        (F.col("a_start_date") <= F.col("a_end_date")) & (F.col("b_start_date") <= F.col("b_end_date"))
        & (F.col("a_former") == F.col("b_former")) & (a_key < b_key)
        & (F.col("a_start_date") <= F.col("b_end_date")) & (F.col("b_start_date") <= F.col("a_end_date"))
    )
    pairs = a.join(b, overlap, "inner").select(
        F.lit("overlap").alias("issue"), F.col("a_former").alias("former"), F.col("a_current").alias("current"),
        F.col("a_start_date").alias("start_date"), F.col("a_end_date").alias("end_date"),
        F.col("b_current").alias("other_current"),
    )
    return nulls.unionByName(inverted).unionByName(pairs).unionByName(selfs)


# --- 2026 roster ------------------------------------------------------------

def group_strength_2026(participants: DataFrame) -> DataFrame:
    return participants.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("teams"),
        count_where(F.col("has_history")).alias("with_history"),
        F.avg("win_pct").alias("mean_win_pct"),
        F.avg("recent_win_pct_last20").alias("mean_recent_form"),
        F.min("fifa_ranking").alias("best_ranking"),
        F.sum(F.coalesce(F.col("wc_appearances"), F.lit(0))).cast("bigint").alias("wc_appearances"),
    )


def confederation_summary(participants: DataFrame) -> DataFrame:
    ranked = F.when(F.col("fifa_ranking").isNotNull(), F.struct("fifa_ranking", "team"))
    return participants.groupBy("confederation").agg(
        F.count(F.lit(1)).alias("teams"),
        count_where(F.col("is_host")).alias("hosts"),
        count_where(F.col("has_history")).alias("with_history"),
        F.avg("fifa_ranking").alias("mean_ranking"),
        F.sum(F.coalesce(F.col("wc_wins"), F.lit(0))).cast("bigint").alias("wc_wins"),
        F.min(ranked).getField("team").alias("best_team"),
    )


# Reference SQL (DuckDB dialect) stating what each report returns, over views of the
# Silver and Gold tables. Tests compare the reports with it.
_W = """
WITH side_rows AS (
  SELECT match_id, date, year, decade, is_world_cup, country, neutral, unnest([
    {'team': home_team, 'opponent': away_team, 'side': 'home', 'side_order': 0,
     'goals_for': home_score, 'goals_against': away_score, 'result': result_home},
    {'team': away_team, 'opponent': home_team, 'side': 'away', 'side_order': 1,
     'goals_for': away_score, 'goals_against': home_score, 'result': result_away}], recursive := true)
  FROM silver_matches WHERE result_home IS NOT NULL)"""

HEAD_TO_HEAD_SQL = _W + """,
h2h_rows AS (
  SELECT least(home_team, away_team) AS first_team, greatest(home_team, away_team) AS second_team,
         CASE WHEN home_team < away_team THEN result_home ELSE result_away END AS r,
         CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS fg,
         CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS sg, date
  FROM silver_matches WHERE result_home IS NOT NULL
),
h2h AS (
  SELECT first_team, second_team, count(*) AS matches, count_if(r = 'W') AS first_wins,
         count_if(r = 'D') AS draws, count_if(r = 'L') AS second_wins, CAST(sum(fg) AS BIGINT) AS first_goals,
         CAST(sum(sg) AS BIGINT) AS second_goals, min(date) AS first_date, max(date) AS last_date
  FROM h2h_rows GROUP BY first_team, second_team
)
SELECT * FROM h2h"""

MOST_FREQUENT_PAIRINGS_SQL = HEAD_TO_HEAD_SQL.replace(
    "SELECT * FROM h2h",
    "SELECT * FROM (SELECT first_team, second_team, matches, CAST(rank() OVER (ORDER BY matches DESC) AS INTEGER)"
    " AS rank FROM h2h) WHERE rank <= 50",
)

TEAM_DECADE_SUMMARY_SQL = _W + """
SELECT team, decade, count(*) AS matches_played, count_if(result = 'W') AS wins, count_if(result = 'D') AS draws,
       count_if(result = 'L') AS losses, CAST(sum(goals_for) AS BIGINT) AS goals_for,
       CAST(sum(goals_against) AS BIGINT) AS goals_against,
       CAST(sum(goals_for) - sum(goals_against) AS BIGINT) AS goal_difference,
       CAST((((2 * count_if(result = 'W') * 10000 + count(*)) // (2 * count(*))) / 10000.0) AS DOUBLE) AS win_pct
FROM side_rows GROUP BY team, decade"""

HOME_ADVANTAGE_BY_DECADE_SQL = _W + """
SELECT decade, neutral, count(*) AS matches, count_if(result_home = 'W') AS home_wins,
       count_if(result_home = 'D') AS draws, count_if(result_home = 'L') AS away_wins,
       count_if(result_home = 'W') / count(*) AS home_win_rate,
       avg(CAST(home_score - away_score AS DOUBLE)) AS mean_margin
FROM silver_matches WHERE result_home IS NOT NULL GROUP BY decade, neutral"""

CUMULATIVE_GOALS_BY_YEAR_SQL = _W + """
SELECT team, year, matches, goals_for,
       CAST(sum(matches) OVER (PARTITION BY team ORDER BY year) AS BIGINT) AS cum_matches,
       CAST(sum(goals_for) OVER (PARTITION BY team ORDER BY year) AS BIGINT) AS cum_goals_for
FROM (SELECT team, year, count(*) AS matches, CAST(sum(goals_for) AS BIGINT) AS goals_for
      FROM side_rows GROUP BY team, year)"""

HOST_COUNTRY_PERFORMANCE_SQL = _W + """
SELECT team, count_if(coalesce(country = team, false)) AS at_home,
       count_if(coalesce(country = team, false) AND result = 'W') AS at_home_wins,
       count_if(NOT coalesce(country = team, false)) AS elsewhere,
       count_if(NOT coalesce(country = team, false) AND result = 'W') AS elsewhere_wins,
       count_if(coalesce(country = team, false) AND result = 'W')
         / nullif(count_if(coalesce(country = team, false)), 0) AS at_home_win_rate,
       count_if(NOT coalesce(country = team, false) AND result = 'W')
         / nullif(count_if(NOT coalesce(country = team, false)), 0) AS elsewhere_win_rate
FROM side_rows GROUP BY team"""

TEAM_YEAR_RANK_SQL = _W + """
SELECT team, year, matches, wins, win_pct,
       CAST(rank() OVER (PARTITION BY year ORDER BY win_pct DESC) AS INTEGER) AS rank
FROM (SELECT team, year, count(*) AS matches, count_if(result = 'W') AS wins,
             count_if(result = 'W') / count(*) AS win_pct
      FROM side_rows GROUP BY team, year HAVING count(*) >= 5)"""

NEW_TEAMS_BY_DECADE_SQL = _W + """
SELECT decade, new_teams, CAST(sum(new_teams) OVER (ORDER BY decade) AS BIGINT) AS cum_teams
FROM (SELECT CAST(floor(year(first_match) / 10) * 10 AS INTEGER) AS decade, count(*) AS new_teams
      FROM team_stats GROUP BY 1)"""

WORLD_CUP_APPEARANCE_RANKING_SQL = _W + """
SELECT team, wc_appearances, wc_matches_played, wc_wins,
       CAST(rank() OVER (ORDER BY wc_appearances DESC) AS INTEGER) AS rank
FROM team_stats WHERE wc_appearances > 0"""

REST_DAYS_SUMMARY_SQL = _W + """,
days AS (
  SELECT team, date, count(*) AS n FROM (
    SELECT home_team AS team, date FROM silver_matches UNION ALL SELECT away_team, date FROM silver_matches)
  WHERE team IS NOT NULL AND date IS NOT NULL GROUP BY team, date
),
gaps AS (SELECT team, n, date - lag(date) OVER (PARTITION BY team ORDER BY date) AS gap FROM days)
SELECT team, count(*) AS match_days, avg(gap) AS mean_gap, CAST(min(gap) AS INTEGER) AS min_gap,
       CAST(max(gap) AS INTEGER) AS max_gap, count_if(n >= 2) AS same_day
FROM gaps GROUP BY team"""

TOURNAMENT_SUMMARY_SQL = _W + """,
t_teams AS (
  SELECT tournament_clean, count(DISTINCT team) AS teams FROM (
    SELECT tournament_clean, home_team AS team FROM silver_matches
    UNION ALL SELECT tournament_clean, away_team FROM silver_matches) GROUP BY tournament_clean
),
t_base AS (
  SELECT tournament_clean, count(*) AS matches, count_if(result_home IS NOT NULL) AS played,
         CAST(coalesce(sum(CASE WHEN result_home IS NOT NULL THEN home_score + away_score END), 0) AS BIGINT)
           AS total_goals,
         min(year) AS first_year, max(year) AS last_year
  FROM silver_matches GROUP BY tournament_clean
)
SELECT b.tournament_clean, matches, played, total_goals, total_goals / nullif(played, 0) AS avg_goals,
       first_year, last_year, t.teams
FROM t_base b JOIN t_teams t ON b.tournament_clean IS NOT DISTINCT FROM t.tournament_clean"""

WORLD_CUP_EDITION_SUMMARY_SQL = _W + """,
e_teams AS (
  SELECT year, count(DISTINCT team) AS teams FROM (
    SELECT year, home_team AS team FROM world_cup_fact UNION ALL SELECT year, away_team FROM world_cup_fact)
  GROUP BY year
),
e_base AS (
  SELECT year, count(*) AS matches, count_if(result_home IS NOT NULL) AS played,
         CAST(coalesce(sum(CASE WHEN result_home IS NOT NULL THEN home_score + away_score END), 0) AS BIGINT)
           AS goals,
         count_if(coalesce(result_home = 'D', false)) AS draws, count_if(had_shootout) AS shootouts
  FROM world_cup_fact GROUP BY year
)
SELECT b.year, matches, played, t.teams, goals, draws, shootouts, goals / nullif(played, 0) AS goals_per_match
FROM e_base b JOIN e_teams t ON b.year IS NOT DISTINCT FROM t.year"""

VENUE_COUNTRY_SUMMARY_SQL = _W + """
SELECT country, count(*) AS matches, count_if(coalesce(neutral, false)) AS neutral_matches, count(DISTINCT city) AS cities,
       min(year) AS first_year, max(year) AS last_year
FROM silver_matches GROUP BY country"""

HIGHEST_SCORING_MATCHES_SQL = _W + """
SELECT * FROM (
  SELECT match_id, date, home_team, away_team, home_score, away_score, home_score + away_score AS total_goals,
         CAST(rank() OVER (ORDER BY home_score + away_score DESC) AS INTEGER) AS rank
  FROM silver_matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL) WHERE rank <= 20"""

BIGGEST_WINS_PER_DECADE_SQL = _W + """
SELECT * FROM (
  SELECT decade, match_id, date,
         CASE WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
         CASE WHEN home_score > away_score THEN away_team ELSE home_team END AS loser,
         greatest(home_score, away_score) AS winner_goals, least(home_score, away_score) AS loser_goals,
         abs(home_score - away_score) AS margin,
         CAST(rank() OVER (PARTITION BY decade ORDER BY abs(home_score - away_score) DESC) AS INTEGER) AS rank
  FROM silver_matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_score <> away_score)
WHERE rank <= 5"""

UNPLAYED_FIXTURES_SQL = _W + """
SELECT m.match_id, m.date, m.home_team, m.away_team, m.tournament_clean, m.is_world_cup,
       EXISTS (SELECT 1 FROM silver_matches p WHERE p.date = m.date AND p.home_team = m.home_team
               AND p.away_team = m.away_team AND p.home_score IS NOT NULL AND p.away_score IS NOT NULL)
         AS played_later
FROM silver_matches m WHERE m.result_home IS NULL"""

DUPLICATE_MATCH_KEYS_SQL = _W + """
SELECT match_id, count(*) AS copies,
       count(DISTINCT (date, home_team, away_team, home_score, away_score, tournament_clean, city, country,
                       neutral, result_home, result_away, is_world_cup, had_shootout, shootout_winner, year,
                       decade)) AS distinct_rows
FROM silver_matches GROUP BY match_id HAVING count(*) >= 2"""

SHOOTOUT_RECORDS_SQL = _W + """,
so AS (
  SELECT home_team AS team, away_team AS other, shootout_winner AS w FROM silver_matches WHERE had_shootout
  UNION ALL SELECT away_team, home_team, shootout_winner FROM silver_matches WHERE had_shootout
)
SELECT team, count(*) AS shootouts, count_if(coalesce(w = team, false)) AS won,
       count_if(coalesce(w = other, false) AND NOT coalesce(w = team, false)) AS lost,
       count_if(NOT coalesce(w = team, false) AND NOT coalesce(w = other, false)) AS undecided
FROM so GROUP BY team"""

SCORER_TOTALS_SQL = _W + """,
per AS (
  SELECT scorer, team, count(*) AS goals, count_if(penalty) AS penalties, min(year) AS first_year,
         max(year) AS last_year
  FROM silver_goals WHERE NOT coalesce(own_goal, false) AND scorer IS NOT NULL GROUP BY scorer, team
)
SELECT *, CAST(rank() OVER (ORDER BY goals DESC) AS INTEGER) AS rank FROM per"""

TOP_SCORERS_PER_TEAM_SQL = SCORER_TOTALS_SQL.replace(
    "SELECT *, CAST(rank() OVER (ORDER BY goals DESC) AS INTEGER) AS rank FROM per",
    "SELECT * FROM (SELECT team, scorer, goals, CAST(rank() OVER (PARTITION BY team ORDER BY goals DESC)"
    " AS INTEGER) AS team_rank FROM per) WHERE team_rank <= 3",
)

HAT_TRICKS_SQL = _W + """
SELECT date, home_team, away_team, team, scorer, count(*) AS goals, count_if(penalty) AS penalties
FROM silver_goals WHERE NOT coalesce(own_goal, false) AND scorer IS NOT NULL
GROUP BY date, home_team, away_team, team, scorer HAVING count(*) >= 3"""

GOAL_MINUTE_HISTOGRAM_SQL = _W + """,
b AS (
  SELECT CASE WHEN minute IS NULL THEN 'unknown' WHEN minute <= 0 THEN 'other' WHEN minute >= 91 THEN 'extra'
              WHEN minute <= 15 THEN '01-15' WHEN minute <= 30 THEN '16-30' WHEN minute <= 45 THEN '31-45'
              WHEN minute <= 60 THEN '46-60' WHEN minute <= 75 THEN '61-75' ELSE '76-90' END AS bucket,
         penalty, own_goal
  FROM silver_goals
)
SELECT bucket, count(*) AS goals, count_if(penalty) AS penalties, count_if(own_goal) AS own_goals,
       count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket"""

GOAL_TYPE_RATES_BY_DECADE_SQL = _W + """
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS goals,
       count_if(penalty) / count(*) AS penalty_rate, count_if(own_goal) / count(*) AS own_goal_rate
FROM silver_goals GROUP BY 1"""

GOALS_VS_SCORE_CHECK_SQL = _W + """,
m AS (SELECT DISTINCT match_id, date, home_team, away_team, home_score, away_score FROM silver_matches
      WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
g AS (SELECT date, home_team, away_team, count_if(team = home_team) AS goal_rows_home,
             count_if(team = away_team) AS goal_rows_away,
             count_if(NOT coalesce(team = home_team OR team = away_team, false)) AS other_rows
      FROM silver_goals GROUP BY date, home_team, away_team)
SELECT match_id, home_score, away_score, goal_rows_home, goal_rows_away, other_rows,
       goal_rows_home = home_score AND goal_rows_away = away_score AND other_rows = 0 AS agrees
FROM m JOIN g ON m.date = g.date AND m.home_team = g.home_team AND m.away_team = g.away_team"""

ORPHAN_GOALS_SQL = _W + """
SELECT goal_id, date, home_team, away_team, team, scorer FROM silver_goals g
WHERE NOT EXISTS (SELECT 1 FROM silver_matches m WHERE m.date = g.date AND m.home_team = g.home_team
                  AND m.away_team = g.away_team)"""

GOAL_TEAM_MISMATCH_SQL = _W + """
SELECT goal_id, date, home_team, away_team, team FROM silver_goals
WHERE team IS NULL OR (team IS DISTINCT FROM home_team AND team IS DISTINCT FROM away_team)"""

NAME_CASING_VARIANTS_SQL = _W + """
SELECT canonical_name, count(*) AS spellings, list_sort(list(raw_name)) AS variants
FROM name_map GROUP BY canonical_name HAVING count(*) >= 2"""

FORMER_NAME_LEFTOVERS_SQL = _W + """,
cur AS (SELECT former AS name, list_sort(list(DISTINCT current)) AS current_names FROM former_names GROUP BY former),
sides AS (SELECT home_team AS name, year FROM silver_matches UNION ALL SELECT away_team, year FROM silver_matches)
SELECT s.name, s.year, count(*) AS matches, any_value(c.current_names) AS current_names
FROM sides s JOIN cur c ON s.name = c.name GROUP BY s.name, s.year"""

TEAM_NAME_PERIODS_SQL = """
SELECT DISTINCT current AS team, former AS name, start_date AS valid_from, end_date AS valid_to,
       false AS is_current FROM former_names
UNION ALL
SELECT current, current, CAST(max(end_date) + INTERVAL 1 DAY AS DATE), CAST(NULL AS DATE), true
FROM former_names GROUP BY current"""

GROUP_STRENGTH_2026_SQL = _W + """
SELECT group_name, count(*) AS teams, count_if(has_history) AS with_history, avg(win_pct) AS mean_win_pct,
       avg(recent_win_pct_last20) AS mean_recent_form, min(fifa_ranking) AS best_ranking,
       CAST(sum(coalesce(wc_appearances, 0)) AS BIGINT) AS wc_appearances
FROM participants GROUP BY group_name"""

CONFEDERATION_SUMMARY_SQL = _W + """
SELECT confederation, count(*) AS teams, count_if(is_host) AS hosts, count_if(has_history) AS with_history,
       avg(fifa_ranking) AS mean_ranking, CAST(sum(coalesce(wc_wins, 0)) AS BIGINT) AS wc_wins,
       arg_min(team, (fifa_ranking, team)) AS best_team
FROM participants GROUP BY confederation"""


# --- sequences --------------------------------------------------------------

def longest_unbeaten_streak(matches: DataFrame) -> DataFrame:
    return longest_runs(played_side_rows(matches, ["match_id", "date"]))


def team_current_streak(matches: DataFrame) -> DataFrame:
    return current_streak(played_side_rows(matches, ["match_id", "date"]))


def rolling_form(matches: DataFrame, window: int = 10) -> DataFrame:
    return rolling_rate(played_side_rows(matches, ["match_id", "date"]), window)


_SEQ = _W + """,
seq AS (
  SELECT team, match_id, date, side, result,
         row_number() OVER (PARTITION BY team ORDER BY date, match_id, side_order) AS pos
  FROM side_rows
)"""

ROLLING_FORM_SQL = _SEQ + """
SELECT team, match_id, date, side, result,
       count_if(result = 'W') OVER w / count(*) OVER w AS form10
FROM seq WINDOW w AS (PARTITION BY team ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

LONGEST_UNBEATEN_STREAK_SQL = _SEQ + """,
u AS (SELECT team, pos, date, pos - row_number() OVER (PARTITION BY team ORDER BY pos) AS k
      FROM seq WHERE result IN ('W', 'D')),
ur AS (SELECT team, k, count(*) AS len, min(pos) AS p0, arg_min(date, pos) AS d0, arg_max(date, pos) AS d1
       FROM u GROUP BY team, k),
ub AS (SELECT team, arg_min((len, d0, d1), (-len, p0)) AS best FROM ur GROUP BY team),
w AS (SELECT team, pos, pos - row_number() OVER (PARTITION BY team ORDER BY pos) AS k FROM seq WHERE result = 'W'),
wb AS (SELECT team, max(len) AS longest_winning FROM (SELECT team, k, count(*) AS len FROM w GROUP BY team, k)
       GROUP BY team)
SELECT t.team, CAST(coalesce(ub.best[1], 0) AS BIGINT) AS longest_unbeaten, ub.best[2] AS unbeaten_start,
       ub.best[3] AS unbeaten_end, CAST(coalesce(wb.longest_winning, 0) AS BIGINT) AS longest_winning
FROM (SELECT DISTINCT team FROM seq) t LEFT JOIN ub ON t.team = ub.team LEFT JOIN wb ON t.team = wb.team"""

CURRENT_STREAK_SQL = _SEQ + """,
isl AS (SELECT team, result, pos, date,
               pos - row_number() OVER (PARTITION BY team, result ORDER BY pos) AS k FROM seq),
runs AS (SELECT team, result, k, count(*) AS len, min(date) AS since, max(pos) AS last_pos,
                arg_max(date, pos) AS last_date FROM isl GROUP BY team, result, k)
SELECT team, arg_max(result, last_pos) AS streak_result, CAST(arg_max(len, last_pos) AS BIGINT) AS streak_length,
       arg_max(since, last_pos) AS since_date, arg_max(last_date, last_pos) AS last_date
FROM runs GROUP BY team"""


# --- approximate answers and samples ---------------------------------------

def approx_distinct_scorers(goals: DataFrame, rsd: float = 0.01) -> DataFrame:
    return approx_distinct(_scored(goals), ["team"], "scorer", "scorers", rsd)


def approx_goal_quantiles(matches: DataFrame) -> DataFrame:
    m = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()).select(
        "decade", (F.col("home_score") + F.col("away_score")).alias("total")
    )
    return approx_quantiles(m, ["decade"], "total", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])


def frequent_scorers(goals: DataFrame, share: float = 0.0005, error: float = 0.0001) -> DataFrame:
    return heavy_hitters(_scored(goals), ["scorer", "team"], share, error)


def stratified_match_sample(matches: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Each played row kept independently with probability ``fraction``; in every decade
    the kept count concentrates around fraction * n."""
    return bernoulli_sample(played(matches), fraction, seed).select(*matches.columns)


def scorer_name_variants(goals: DataFrame) -> DataFrame:
    """Scorer spellings that fold to the same name (case, accents, spacing).

    A group holds the spellings of one folded name, so collecting it is bounded.
    """
    g = goals.where(F.col("scorer").isNotNull()).withColumn("folded", fold_name(F.col("scorer")))
    return (
        g.groupBy("folded")
        .agg(F.count_distinct("scorer").alias("spellings"), F.sort_array(F.collect_set("scorer")).alias("variants"),
             F.count(F.lit(1)).alias("goals"))
        .where(F.col("spellings") >= 2)
    )

STANDINGS_SQL = _W + """
SELECT team, matches_played, wins, draws, losses, goals_for, goals_against FROM team_stats"""

DAILY_GOAL_COUNTS_SQL = _W + """
SELECT date, count(*) AS goals, count_if(penalty) AS penalties, count_if(own_goal) AS own_goals
FROM silver_goals GROUP BY date"""


FIRST_SHOOTER_ADVANTAGE_SQL = _W + """,
fs AS (
  SELECT s.date, coalesce(mh.canonical_name, trim(s.home_team, ' ')) AS home,
         coalesce(ma.canonical_name, trim(s.away_team, ' ')) AS away,
         coalesce(mw.canonical_name, trim(s.winner, ' ')) AS winner,
         coalesce(mf.canonical_name, trim(s.first_shooter, ' ')) AS first_shooter
  FROM shootouts s
  LEFT JOIN name_map mh ON trim(s.home_team, ' ') = mh.raw_name
  LEFT JOIN name_map ma ON trim(s.away_team, ' ') = ma.raw_name
  LEFT JOIN name_map mw ON trim(s.winner, ' ') = mw.raw_name
  LEFT JOIN name_map mf ON trim(s.first_shooter, ' ') = mf.raw_name
)
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, count(*) AS shootouts,
       count_if(coalesce(winner = first_shooter, false)) AS first_won,
       count_if(coalesce(winner = first_shooter, false)) / count(*) AS first_win_rate
FROM fs WHERE first_shooter = home OR first_shooter = away GROUP BY 1"""


VALIDATE_FORMER_NAMES_SQL = """
WITH f AS (SELECT DISTINCT * FROM former_names)
SELECT 'null_bound' AS issue, former, current, start_date, end_date, CAST(NULL AS VARCHAR) AS other_current
FROM f WHERE start_date IS NULL OR end_date IS NULL
UNION ALL SELECT 'inverted', former, current, start_date, end_date, NULL FROM f WHERE start_date > end_date
UNION ALL SELECT 'overlap', a.former, a.current, a.start_date, a.end_date, b.current
FROM f a JOIN f b ON a.former = b.former AND (a.current, a.start_date, a.end_date) < (b.current, b.start_date, b.end_date)
 AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
 AND a.start_date <= a.end_date AND b.start_date <= b.end_date
UNION ALL SELECT 'self', former, current, start_date, end_date, NULL FROM f WHERE former = current"""


# --- roster name resolution -------------------------------------------------

def resolve_roster_names(roster: DataFrame, stats: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Best history team for each roster spelling that has no exact match.

    Names are folded (case, accents, spacing). ``method`` is 'folded' where they then agree
    apart from spaces. Otherwise names are compared by their words, where a word weighs the
    more, the fewer history teams carry it: the score is the weight of the words shared, divided by that
    of the words of either name. From ``least_score`` on the best team is named ('words'), so one
    common word isn't enough; below it, or without a shared word, there is none ('none').
    """
    history = stats.select("team").distinct()
    unmatched = roster.select("team").where(F.col("team").isNotNull()).distinct().join(history, "team", "left_anti")
    compact = F.regexp_replace(fold_name(F.col("team")), " ", "")
    same = unmatched.select("team", compact.alias("key")).join(
        history.select(F.col("team").alias("candidate"), compact.alias("key")), "key").groupBy("team").agg(F.min("candidate").alias("same"))

    word = F.explode(F.array_distinct(F.split(fold_name(F.col("team")), " "))).alias("word")
    known = history.select(F.col("team").alias("candidate"), word)
    teams = history.count()
    weights = known.groupBy("word").agg(F.log1p(F.lit(float(teams)) / F.count(F.lit(1))).alias("weight"))
    known = known.join(weights, "word")
    asked = unmatched.select("team", word).join(weights, "word", "left").fillna(math.log1p(teams), "weight")
    shared = asked.join(known.select("candidate", "word"), "word").groupBy("team", "candidate").agg(F.sum("weight").alias("shared"))
    total = shared.join(asked.groupBy("team").agg(F.sum("weight").alias("asked")), "team").join(
        known.groupBy("candidate").agg(F.sum("weight").alias("known")), "candidate")
    scored = total.select("team", "candidate", (F.col("shared") / (F.col("asked") + F.col("known") - F.col("shared"))).alias("score"))
    best = scored.where(F.col("score") >= least_score).groupBy("team").agg(
        F.min(F.struct((-F.col("score")).alias("minus"), "candidate")).alias("best"))
    return unmatched.join(same, "team", "left").join(best, "team", "left").select(
        "team",
        F.coalesce("same", "best.candidate").alias("resolved_team"),
        F.when(F.col("same").isNotNull(), "folded").when(F.col("best").isNotNull(), "words").otherwise("none").alias("method"),
        F.when(F.col("same").isNotNull(), 1.0).otherwise(-F.col("best.minus")).alias("score"),
    )


# --- World Cups and comebacks -----------------------------------------------

def world_cup_top_scorers(goals: DataFrame, world_cup_fact: DataFrame) -> DataFrame:
    """Scorers of every World Cup edition; a goal counts once, however many match rows it meets.

    The days of these matches are few and sent to every task, so that goals of other days aren't shuffled.
    """
    match = ["date", "home_team", "away_team"]
    days = F.broadcast(world_cup_fact.select("date").distinct())
    scored = _scored(goals.join(days, "date", "left_semi")).join(world_cup_fact.select(*match).distinct(), match, "left_semi")
    totals = scored.groupBy("year", "scorer", "team").agg(
        F.count(F.lit(1)).alias("goals"), count_where(F.col("penalty")).alias("penalties"), F.count_distinct(*match).alias("matches"))
    return competition_rank(totals, "goals", by=["year"]).select("year", "scorer", "team", "goals", "penalties", "matches", "rank")


def world_cup_progression(team_editions: DataFrame) -> DataFrame:
    """Each team's results at a World Cup next to those at the last one it played."""
    year = Window.orderBy("wc_year")  # one row per edition
    numbered = team_editions.select("wc_year").distinct().withColumn("number", F.row_number().over(year))
    rates = team_editions.join(numbered, "wc_year").select(
        "team", "wc_year", "number", ratio(F.col("wins"), F.col("matches_played")).alias("win_rate"),
        ratio(F.col("goal_difference"), F.col("matches_played")).alias("goals_per_match_diff"))
    last = Window.partitionBy("team").orderBy("wc_year")
    return rates.select(
        "team", "wc_year", "win_rate", "goals_per_match_diff", F.lag("wc_year").over(last).alias("previous_year"),
        (F.col("number") - F.lag("number").over(last) - 1).cast("bigint").alias("editions_missed"),
        (F.col("win_rate") - F.lag("win_rate").over(last)).alias("win_rate_change"),
        (F.col("goals_per_match_diff") - F.lag("goals_per_match_diff").over(last)).alias("goal_diff_change"))


def comebacks(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Teams that were behind after some minute and did not lose, in matches whose goals are all recorded with their minute.

    Matches and goals meet once; the course of a match is then followed where its rows lie.
    """
    key = ["date", "home_team", "away_team"]
    t = F.col("team")
    change = F.coalesce((t == F.col("home_team")).cast("int"), F.lit(0)) - F.coalesce((t == F.col("away_team")).cast("int"), F.lit(0))
    course = F.collect_list(F.struct("minute", change.alias("change"))).alias("course")
    untimed = count_where(F.col("minute").isNull()).alias("untimed")
    match = [*key, "match_id", "result_home"]
    timed = goals_vs_score_check(matches, goals, (*key, "result_home"), (course, untimed)).where("agrees AND untimed = 0")
    minutes = timed.select(*match, F.inline("course")).groupBy(*match, "minute").agg(F.sum("change").alias("change"))
    order = Window.partitionBy(*match).orderBy("minute")
    lead = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    scores = minutes.select(*match, lead.alias("lead"), F.lead("minute").over(order).alias("next"))

    def side(team: str, opponent: str, result: Column, ahead: Column) -> tuple[list[Column], Column]:
        """How far a team was behind at most, and the minute from which on it no longer was."""
        found = [F.max(-ahead).cast("int").alias(f"{team}_deficit"), F.max(F.when(ahead < 0, F.col("next"))).alias(f"{team}_level")]
        return found, F.struct(F.col(team).alias("team"), F.col(opponent).alias("opponent"), result.alias("result"),
                               F.col(f"{team}_deficit").alias("deficit"), F.col(f"{team}_level").alias("level_minute"))

    result = F.col("result_home")
    home, home_row = side("home_team", "away_team", result, F.col("lead"))
    away, away_row = side("away_team", "home_team", F.when(result == WIN, LOSS).when(result == LOSS, WIN).otherwise(DRAW), -F.col("lead"))
    sides = scores.groupBy(*match).agg(*home, *away).select("match_id", "date", F.inline(F.array(home_row, away_row)))
    return sides.where((F.col("deficit") > 0) & (F.col("result") != LOSS))


def statistics_errors(matches: DataFrame, master: DataFrame) -> DataFrame:
    """Played matches that the team statistics count more or less often than they took place with that score.

    ``matches`` is what the statistics count, ``master`` holds every real match once with its
    latest score, which is given beside.
    """
    match, score = ["date", "home_team", "away_team"], ["home_score", "away_score"]
    sides = [df.where("home_score IS NOT NULL AND away_score IS NOT NULL").select(*match, *score, F.lit(a).alias("counted"), F.lit(b).alias("real"))
             for df, a, b in ((matches, 1, 0), (master, 0, 1))]
    rows = sides[0].union(sides[1]).groupBy(*match, *score).agg(F.sum("counted").alias("statistics_rows"), F.sum("real").alias("true_rows"))
    latest = master.select(*match, *[F.col(c).alias(f"latest_{c}") for c in score])
    return rows.where("statistics_rows != true_rows").join(latest, match, "left").select(
        *match, *score, "statistics_rows", "true_rows", "latest_home_score", "latest_away_score")
