"""Runnable reports: each takes ``(spark, source_dir)``, and returns the report. Given a
``Lakehouse`` too, it reads the stored Silver and Gold tables; else it derives what it needs from the raw ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.dependencies import column_rules
from touchline.operators.similar import split_teams
from touchline.operators.tables import Lakehouse
from touchline.plans import forecasts as C
from touchline.plans import master as M
from touchline.plans import networks as N
from touchline.plans import profiling as P
from touchline.plans import reports as R
from touchline.plans.layers import Layers
from touchline.schemas import ACCEPTED, QUARANTINE
from touchline.plans.silver import parsed_matches


def head_to_head(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.head_to_head(Layers(spark, source_dir, lakehouse).silver_matches)


def most_frequent_pairings(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.most_frequent_pairings(R.head_to_head(Layers(spark, source_dir, lakehouse).silver_matches))


def team_decade_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.team_decade_summary(Layers(spark, source_dir, lakehouse).silver_matches)


def home_advantage_by_decade(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.home_advantage_by_decade(Layers(spark, source_dir, lakehouse).silver_matches)


def cumulative_goals_by_year(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.cumulative_goals_by_year(Layers(spark, source_dir, lakehouse).silver_matches)


def host_country_performance(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.host_country_performance(Layers(spark, source_dir, lakehouse).silver_matches)


def team_year_rank(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.team_year_rank(Layers(spark, source_dir, lakehouse).silver_matches)


def new_teams_by_decade(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.new_teams_by_decade(Layers(spark, source_dir, lakehouse).team_stats)


def world_cup_appearance_ranking(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.world_cup_appearance_ranking(Layers(spark, source_dir, lakehouse).team_stats)


def rest_days_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.rest_days_summary(Layers(spark, source_dir, lakehouse).silver_matches)


def tournament_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.tournament_summary(Layers(spark, source_dir, lakehouse).silver_matches)


def world_cup_edition_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.world_cup_edition_summary(Layers(spark, source_dir, lakehouse).world_cup_fact)


def venue_country_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.venue_country_summary(Layers(spark, source_dir, lakehouse).silver_matches)


def highest_scoring_matches(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.highest_scoring_matches(Layers(spark, source_dir, lakehouse).silver_matches)


def biggest_wins_per_decade(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.biggest_wins_per_decade(Layers(spark, source_dir, lakehouse).silver_matches)


def unplayed_fixtures(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.unplayed_fixtures(Layers(spark, source_dir, lakehouse).silver_matches)


def duplicate_match_keys(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.duplicate_match_keys(Layers(spark, source_dir, lakehouse).silver_matches)


def shootout_records(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.shootout_records(Layers(spark, source_dir, lakehouse).silver_matches)


def first_shooter_advantage(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.first_shooter_advantage(layers.bronze.shootouts, layers.name_map)


def orphan_shootouts(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    b = layers.bronze
    return R.orphan_shootouts(b.shootouts, layers.name_map, parsed_matches(b.results, layers.name_map))


def scorer_totals(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.scorer_totals(Layers(spark, source_dir, lakehouse).silver_goals)


def top_scorers_per_team(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.top_scorers_per_team(R.scorer_totals(Layers(spark, source_dir, lakehouse).silver_goals))


def hat_tricks(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.hat_tricks(Layers(spark, source_dir, lakehouse).silver_goals)


def goal_minute_histogram(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.goal_minute_histogram(Layers(spark, source_dir, lakehouse).silver_goals)


def goal_type_rates_by_decade(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.goal_type_rates_by_decade(Layers(spark, source_dir, lakehouse).silver_goals)


def goals_vs_score_check(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.goals_vs_score_check(layers.silver_matches, layers.silver_goals)


def orphan_goals(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.orphan_goals(layers.silver_goals, layers.silver_matches)


def goal_team_mismatch(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.goal_team_mismatch(Layers(spark, source_dir, lakehouse).silver_goals)


def name_casing_variants(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.name_casing_variants(Layers(spark, source_dir, lakehouse).name_map)


def former_name_leftovers(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.former_name_leftovers(layers.silver_matches, layers.bronze.former_names)


def team_name_periods(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.team_name_periods(Layers(spark, source_dir, lakehouse).bronze.former_names)


def validate_former_names(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.validate_former_names(Layers(spark, source_dir, lakehouse).bronze.former_names)


def group_strength_2026(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.group_strength_2026(Layers(spark, source_dir, lakehouse).participants)


def confederation_summary(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.confederation_summary(Layers(spark, source_dir, lakehouse).participants)


def profile_raw_results(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return P.profile_raw_results(layers.bronze.results, layers.name_map)


def quarantine_bad_results(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Split raw results: failing rows (with reasons) to a quarantine table, the rest to an accepted table."""
    lh = lakehouse or Lakehouse.for_run(spark, "quarantine")
    tagged = P.tag_reasons(Layers(spark, source_dir).bronze.results)
    lh.merge_sync(QUARANTINE, P.quarantined(tagged))
    lh.merge_sync(ACCEPTED, P.accepted(tagged))
    return lh.read(QUARANTINE)


def longest_unbeaten_streak(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.longest_unbeaten_streak(Layers(spark, source_dir, lakehouse).silver_matches)


def current_streak(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.team_current_streak(Layers(spark, source_dir, lakehouse).silver_matches)


def rolling_form(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.rolling_form(Layers(spark, source_dir, lakehouse).silver_matches)


def approx_distinct_scorers(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.approx_distinct_scorers(Layers(spark, source_dir, lakehouse).silver_goals)


def approx_goal_quantiles(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.approx_goal_quantiles(Layers(spark, source_dir, lakehouse).silver_matches)


def frequent_scorers(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.frequent_scorers(Layers(spark, source_dir, lakehouse).silver_goals)


def stratified_match_sample(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None, seed: int = 42) -> DataFrame:
    return R.stratified_match_sample(Layers(spark, source_dir, lakehouse).silver_matches, seed)


def scorer_name_variants(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.scorer_name_variants(Layers(spark, source_dir, lakehouse).silver_goals)


def opponent_components(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.opponent_components(Layers(spark, source_dir, lakehouse).silver_matches)


def rename_chains(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.rename_chains(Layers(spark, source_dir, lakehouse).bronze.former_names)


def team_pagerank(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.team_pagerank(Layers(spark, source_dir, lakehouse).silver_matches)


def massey_ratings(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.massey_ratings(Layers(spark, source_dir, lakehouse).silver_matches)


def massey_ratings_by_period(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.massey_ratings_by_period(Layers(spark, source_dir, lakehouse).silver_matches)


def goal_rate_model(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.goal_rate_model(Layers(spark, source_dir, lakehouse).silver_matches)


def outcome_model(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return N.outcome_model(spark, Layers(spark, source_dir, lakehouse).silver_matches)


def resolve_score_corrections(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return M.resolve_score_corrections(Layers(spark, source_dir, lakehouse).bronze.result_reports)


def resolve_roster_names(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.resolve_roster_names(layers.roster, layers.team_stats)


def world_cup_top_scorers(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.world_cup_top_scorers(layers.silver_goals, layers.world_cup_fact)


def world_cup_progression(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return R.world_cup_progression(Layers(spark, source_dir, lakehouse).team_editions)


def comebacks(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return R.comebacks(layers.silver_matches, layers.silver_goals)


def match_features(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    return C.build_match_features(Layers(spark, source_dir, lakehouse).silver_matches)


def forecast_2026_fixtures(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return C.forecast_fixtures(layers.world_cup_fact, layers.team_stats, layers.silver_matches)


def backtest_world_cup_forecasts(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    matches = Layers(spark, source_dir, lakehouse).silver_matches
    return C.backtest_forecasts(C.build_match_features(matches), matches)


def find_split_teams(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    layers = Layers(spark, source_dir, lakehouse)
    return split_teams(layers.silver_matches, layers.silver_goals, layers.bronze.former_names)


def trace_statistics_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compares the clean match table, which the team statistics count, with the match master."""
    layers = Layers(spark, source_dir)
    b = layers.bronze
    return R.statistics_errors(layers.silver_matches, M.build_match_master(b.result_reports, layers.name_map, b.shootouts, b.former_names))


def match_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every real match with its goals in order and the running score."""
    layers = Layers(spark, source_dir)
    b = layers.bronze
    return M.build_match_sheets(M.build_match_master(b.result_reports, layers.name_map, b.shootouts, b.former_names), layers.silver_goals)


def discover_column_rules(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Columns of the clean matches that determine others, as candidates for quality rules."""
    told = ["date", "home_team", "away_team", "home_score", "away_score", "tournament_clean", "city", "country", "neutral"]
    return column_rules(Layers(spark, source_dir, lakehouse).silver_matches, told)
