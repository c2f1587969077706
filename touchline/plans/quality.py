"""The Silver and Gold data-quality suites (12 and 16 rules)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import DRAW, LOSS, WIN, on_or_after, parse_date, row_digest
from touchline.operators.quality import WARN, RuleSet
from touchline.plans.silver import FIRST_YEAR, RAW_RESULT_COLUMNS

ROSTER_SIZE = 48


def silver_rules(
    matches: DataFrame, goals: DataFrame, roster: DataFrame, raw_results: DataFrame, first_year: int = FIRST_YEAR
) -> RuleSet:
    rs = RuleSet()
    sm, sg, sr = "silver_match_results", "silver_goalscorers", "silver_wc2026_fixture"
    rs.table("m", matches).table("g", goals).table("r", roster)
    # Distinct raw rows (nine columns as stored) whose date parses to first_year or later.
    raw_kept = (
        raw_results.where(on_or_after(parse_date("date"), first_year)).select(row_digest(*RAW_RESULT_COLUMNS).alias("row")).distinct()
    )
    rs.table("raw", raw_kept)
    rs.equal_counts(sm, "row_count_matches_source_1930plus_deduped", "m", rs.rows("raw"))
    rs.unique(sm, "m", "match_id_unique", ["match_id"])
    rs.violations(sm, "m", "match_id_not_null", F.col("match_id").isNull())
    rs.violations(sm, "m", "no_pre_1930_rows", F.col("year") < first_year)
    rs.violations(
        sm, "m", "result_in_domain_W_D_L",
        F.col("result_home").isNotNull() & ~F.col("result_home").isin(WIN, DRAW, LOSS),
    )
    h, a, r = F.col("home_score"), F.col("away_score"), F.col("result_home")
    rs.violations(
        sm, "m", "result_consistent_with_score",
        h.isNotNull() & (((h > a) & (r != WIN)) | ((h == a) & (r != DRAW)) | ((h < a) & (r != LOSS))),
        WARN,
    )
    rs.violations(sm, "m", "neutral_not_null", F.col("neutral").isNull(), WARN)
    rs.unique(sg, "g", "goal_id_unique", ["goal_id"])
    rs.row_count(sg, "g", "row_count_positive")
    rs.violations(sg, "g", "no_pre_1930_rows", F.col("year") < first_year)
    rs.row_count(sr, "r", "exactly_48_teams", exactly=ROSTER_SIZE)
    rs.unique(sr, "r", "team_unique", ["team"])
    return rs


def gold_rules(
    match_fact: DataFrame,
    world_cup_fact: DataFrame,
    team_stats: DataFrame,
    participants: DataFrame,
    editions: DataFrame,
    silver_matches: DataFrame,
) -> RuleSet:
    rs = RuleSet()
    fm, fw, ts, fp, ed = (
        "fct_match_results", "fct_wc_only", "dim_team_stats", "fct_wc2026_participants", "dim_wc_team_edition",
    )
    rs.table("fm", match_fact).table("fw", world_cup_fact).table("ts", team_stats)
    rs.table("fp", participants).table("ed", editions).table("sm", silver_matches)
    rs.equal_counts(fm, "row_count_equals_silver", "fm", rs.rows("sm"))
    rs.unique(fm, "fm", "match_id_unique", ["match_id"])
    rs.violations(fw, "fw", "all_is_world_cup", ~F.col("is_world_cup"))
    sm_wc = rs.metric("sm", "world_cup_rows", F.count_if(F.coalesce(F.col("is_world_cup"), F.lit(False))))
    rs.equal_counts(fw, "row_count_equals_silver_wc", "fw", sm_wc)
    rs.unique(ts, "ts", "team_unique", ["team"])
    wdl = F.col("wins") + F.col("draws") + F.col("losses") != F.col("matches_played")
    rs.violations(ts, "ts", "wdl_sums_to_matches_played", wdl)
    rs.violations(ts, "ts", "no_negative_goals", (F.col("goals_for") < 0) | (F.col("goals_against") < 0))
    goals_for = rs.metric("ts", "sum_goals_for", F.sum("goals_for"))
    played_goals = rs.metric(
        "sm", "played_goals",
        F.sum(F.when(F.col("result_home").isNotNull(), F.col("home_score")).otherwise(0))
        + F.sum(F.when(F.col("result_away").isNotNull(), F.col("away_score")).otherwise(0)),
    )
    rs.equal_values(ts, "goals_reconcile_with_silver", goals_for, played_goals)
    rs.row_count(fp, "fp", "exactly_48", exactly=ROSTER_SIZE)
    rs.unique(fp, "fp", "team_unique", ["team"])
    rs.violations(fp, "fp", "all_have_history", ~F.col("has_history"), WARN)
    rs.violations(ts, "ts", "clean_sheets_not_exceed_matches", F.col("clean_sheets") > F.col("matches_played"))
    rf = F.col("recent_win_pct_last20")
    rs.violations(ts, "ts", "recent_form_in_range", (rf < 0) | (rf > 1))
    rs.unique(ed, "ed", "pk_unique", ["team", "wc_year"], metric_is_rows=True)
    rs.violations(ed, "ed", "wdl_sums_to_matches_played", wdl)
    ed_matches = rs.metric("ed", "sum_matches_played", F.sum("matches_played"))
    ts_wc = rs.metric("ts", "sum_wc_matches_played", F.sum("wc_matches_played"))
    rs.equal_values(ed, "reconciles_with_dim_team_stats_wc_matches", ed_matches, ts_wc)
    return rs


def silver_suite(matches, goals, roster, raw_results, at: dt.datetime | None = None) -> DataFrame:
    return silver_rules(matches, goals, roster, raw_results).evaluate(at)


def gold_suite(match_fact, world_cup_fact, team_stats, participants, editions, silver_matches,
               at: dt.datetime | None = None) -> DataFrame:
    return gold_rules(match_fact, world_cup_fact, team_stats, participants, editions, silver_matches).evaluate(at)


# Reference SQL (DuckDB dialect) for the rule outcomes, without the run time.
def _rules_sql() -> str:
    def unique(table, src, rule, key):
        return (f"SELECT '{table}', '{rule}', 'error', count(DISTINCT {key}), count(DISTINCT {key}) = count(*) "
                f"FROM {src}")

    def viol(table, src, rule, cond, crit="error"):
        return f"SELECT '{table}', '{rule}', '{crit}', count_if(coalesce({cond}, false)), " \
               f"count_if(coalesce({cond}, false)) = 0 FROM {src}"

    sm, sg, sr = "silver_match_results", "silver_goalscorers", "silver_wc2026_fixture"
    raw_rows = ("(SELECT count(*) FROM (SELECT DISTINCT * FROM results) d WHERE COALESCE("
                "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END, "
                "CASE WHEN regexp_matches(date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
                "THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END) >= DATE '1930-01-01')")
    silver = [
        f"SELECT '{sm}', 'row_count_matches_source_1930plus_deduped', 'error', count(*), count(*) = {raw_rows} "
        f"FROM silver_matches",
        unique(sm, "silver_matches", "match_id_unique", "match_id"),
        viol(sm, "silver_matches", "match_id_not_null", "match_id IS NULL"),
        viol(sm, "silver_matches", "no_pre_1930_rows", "year < 1930"),
        viol(sm, "silver_matches", "result_in_domain_W_D_L", "result_home NOT IN ('W', 'D', 'L')"),
        viol(sm, "silver_matches", "result_consistent_with_score",
             "home_score IS NOT NULL AND ((home_score > away_score AND result_home <> 'W') OR "
             "(home_score = away_score AND result_home <> 'D') OR (home_score < away_score AND result_home <> 'L'))",
             "warn"),
        viol(sm, "silver_matches", "neutral_not_null", "neutral IS NULL", "warn"),
        unique(sg, "silver_goals", "goal_id_unique", "goal_id"),
        f"SELECT '{sg}', 'row_count_positive', 'error', count(*), count(*) > 0 FROM silver_goals",
        viol(sg, "silver_goals", "no_pre_1930_rows", "year < 1930"),
        f"SELECT '{sr}', 'exactly_48_teams', 'error', count(*), count(*) = 48 FROM roster",
        unique(sr, "roster", "team_unique", "team"),
    ]
    wdl = "wins + draws + losses <> matches_played"
    gold = [
        "SELECT 'fct_match_results', 'row_count_equals_silver', 'error', count(*), true FROM silver_matches",
        unique("fct_match_results", "silver_matches", "match_id_unique", "match_id"),
        viol("fct_wc_only", "world_cup_fact", "all_is_world_cup", "NOT is_world_cup"),
        "SELECT 'fct_wc_only', 'row_count_equals_silver_wc', 'error', count(*), true FROM world_cup_fact",
        unique("dim_team_stats", "team_stats", "team_unique", "team"),
        viol("dim_team_stats", "team_stats", "wdl_sums_to_matches_played", wdl),
        viol("dim_team_stats", "team_stats", "no_negative_goals", "goals_for < 0 OR goals_against < 0"),
        "SELECT 'dim_team_stats', 'goals_reconcile_with_silver', 'error', coalesce(sum(goals_for), 0), "
        "coalesce(sum(goals_for), 0) = (SELECT coalesce(sum(home_score + away_score), 0) FROM silver_matches "
        "WHERE result_home IS NOT NULL) FROM team_stats",
        "SELECT 'fct_wc2026_participants', 'exactly_48', 'error', count(*), count(*) = 48 FROM participants",
        unique("fct_wc2026_participants", "participants", "team_unique", "team"),
        viol("fct_wc2026_participants", "participants", "all_have_history", "NOT has_history", "warn"),
        viol("dim_team_stats", "team_stats", "clean_sheets_not_exceed_matches", "clean_sheets > matches_played"),
        viol("dim_team_stats", "team_stats", "recent_form_in_range",
             "recent_win_pct_last20 < 0 OR recent_win_pct_last20 > 1"),
        "SELECT 'dim_wc_team_edition', 'pk_unique', 'error', count(*), "
        "count(*) = count(DISTINCT (team, wc_year)) FROM team_editions",
        viol("dim_wc_team_edition", "team_editions", "wdl_sums_to_matches_played", wdl),
        "SELECT 'dim_wc_team_edition', 'reconciles_with_dim_team_stats_wc_matches', 'error', "
        "coalesce(sum(matches_played), 0), coalesce(sum(matches_played), 0) = "
        "(SELECT coalesce(sum(wc_matches_played), 0) FROM team_stats) FROM team_editions",
    ]
    cols = "(table_name, rule, criticality, metric_value, passed)"
    return ("WITH silver_rules" + cols + " AS (\n  " + "\n  UNION ALL ".join(silver)
            + "\n),\ngold_rules" + cols + " AS (\n  " + "\n  UNION ALL ".join(gold) + "\n),\n"
            "all_rules AS (SELECT 'silver' AS layer, * FROM silver_rules UNION ALL "
            "SELECT 'gold', * FROM gold_rules)")


RULES_SQL = _rules_sql()

DQ_GATE_SQL = RULES_SQL + """
SELECT layer, table_name, rule, CAST(metric_value AS BIGINT) AS metric_value FROM all_rules
WHERE criticality = 'error' AND NOT coalesce(passed, false)"""

DQ_REVIEW_SQL = RULES_SQL + """
SELECT layer, CAST(row_number() OVER (PARTITION BY layer ORDER BY passed NULLS FIRST, criticality DESC,
                                      table_name, rule) AS INTEGER) AS position,
       table_name, rule, criticality, CAST(metric_value AS BIGINT) AS metric_value, passed
FROM all_rules"""

REFRESH_REPORT_SQL = RULES_SQL + """,
silver_blocked AS (SELECT count(*) > 0 AS b FROM silver_rules WHERE criticality = 'error' AND NOT coalesce(passed, false)),
counts(ord, table_name, n, gold) AS (
  SELECT 1, 'silver._team_name_map', (SELECT count(*) FROM name_map), false
  UNION ALL SELECT 2, 'silver.silver_match_results', (SELECT count(*) FROM silver_matches), false
  UNION ALL SELECT 3, 'silver.silver_goalscorers', (SELECT count(*) FROM silver_goals), false
  UNION ALL SELECT 4, 'silver.silver_wc2026_fixture', (SELECT count(*) FROM roster), false
  UNION ALL SELECT 5, 'silver._dq_results', (SELECT count(*) FROM silver_rules), false
  UNION ALL SELECT 6, 'gold.fct_match_results', (SELECT count(*) FROM silver_matches), true
  UNION ALL SELECT 7, 'gold.fct_wc_only', (SELECT count(*) FROM world_cup_fact), true
  UNION ALL SELECT 8, 'gold.dim_team_stats', (SELECT count(*) FROM team_stats), true
  UNION ALL SELECT 9, 'gold.fct_wc2026_participants', (SELECT count(*) FROM participants), true
  UNION ALL SELECT 10, 'gold.dim_wc_team_edition', (SELECT count(*) FROM team_editions), true
  UNION ALL SELECT 11, 'gold._dq_results', (SELECT count(*) FROM gold_rules), true
)
SELECT table_name, NOT (gold AND b) AS written, CAST(CASE WHEN gold AND b THEN NULL ELSE n END AS BIGINT) AS row_count
FROM counts, silver_blocked"""
