"""Runnable pipeline jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

A job that stores tables does so in a private lakehouse under the session's
shared checkpoint folder, so runs never collide; pass a :class:`Lakehouse`
to write somewhere durable instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas as S
from touchline.operators.quality import gate, review, run_time
from touchline.operators.tables import Lakehouse, classify_changes
from touchline.plans.layers import Layers
from touchline.plans.master import build_match_master
from touchline.plans.quality import silver_suite
from touchline.plans.refresh import REFRESH_ORDER, Warehouse
from touchline.plans.silver import MATCH_COLUMNS, build_silver_matches


def _warehouse(spark: SparkSession, source_dir: str, name: str, lakehouse: Lakehouse | None) -> Warehouse:
    return Warehouse(spark, source_dir, lakehouse or Lakehouse.for_run(spark, name))


def team_name_map(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "name-map", lakehouse)
    wh.build_name_map()
    return wh.read(S.NAME_MAP)


def silver_matches(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "silver-matches", lakehouse)
    wh.build_name_map()
    wh.build_silver_matches()
    return wh.read(S.SILVER_MATCHES)


def match_master(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write the match master once its keys are known not to repeat; a repeated run leaves the same rows."""
    wh = _warehouse(spark, source_dir, "match-master", lakehouse)
    wh.build_name_map()
    b = wh.bronze
    matches = build_match_master(b.result_reports, wh.read(S.NAME_MAP), b.shootouts, b.former_names).checkpoint(eager=True)
    repeated = matches.groupBy("match_id").count().where("count > 1").limit(5).collect()
    if repeated:
        raise ValueError(f"match keys repeat, nothing was written: {[r['match_id'] for r in repeated]}")
    wh.lh.merge_sync(S.MATCH_MASTER, matches)
    return wh.read(S.MATCH_MASTER)


def silver_goals(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "silver-goals", lakehouse)
    wh.build_name_map()
    wh.build_silver_goals()
    return wh.read(S.SILVER_GOALS)


def silver_roster(spark: SparkSession, source_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "silver-roster", lakehouse)
    wh.build_silver_roster()
    return wh.read(S.SILVER_ROSTER)


def _gold(spark, source_dir, name, lakehouse, spec: S.TableSpec) -> DataFrame:
    """Build one Gold table and only the tables it reads."""
    wh = _warehouse(spark, source_dir, name, lakehouse)
    wh.build_name_map()
    wh.build_silver_matches()
    builders = {
        S.MATCH_FACT.name: [wh.build_match_fact],
        S.WORLD_CUP_FACT.name: [wh.build_world_cup_fact],
        S.TEAM_STATS.name: [wh.build_team_stats],
        S.PARTICIPANTS.name: [wh.build_silver_roster, wh.build_team_stats, wh.build_participants],
        S.TEAM_EDITIONS.name: [wh.build_world_cup_fact, wh.build_team_editions],
    }
    for step in builders[spec.name]:
        step()
    return wh.read(spec)


def match_fact(spark, source_dir, lakehouse=None) -> DataFrame:
    return _gold(spark, source_dir, "match-fact", lakehouse, S.MATCH_FACT)


def world_cup_fact(spark, source_dir, lakehouse=None) -> DataFrame:
    return _gold(spark, source_dir, "world-cup-fact", lakehouse, S.WORLD_CUP_FACT)


def team_stats(spark, source_dir, lakehouse=None) -> DataFrame:
    return _gold(spark, source_dir, "team-stats", lakehouse, S.TEAM_STATS)


def participants(spark, source_dir, lakehouse=None) -> DataFrame:
    return _gold(spark, source_dir, "participants", lakehouse, S.PARTICIPANTS)


def team_editions(spark, source_dir, lakehouse=None) -> DataFrame:
    return _gold(spark, source_dir, "team-editions", lakehouse, S.TEAM_EDITIONS)


def silver_checks(spark, source_dir, lakehouse=None, at: dt.datetime | None = None) -> DataFrame:
    """Evaluate the Silver rules on freshly built Silver tables and record them."""
    wh = _warehouse(spark, source_dir, "silver-checks", lakehouse)
    wh.build_silver()
    wh.silver_checks(at)
    return wh.read(S.SILVER_DQ)


def gold_checks(spark, source_dir, lakehouse=None, at: dt.datetime | None = None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "gold-checks", lakehouse)
    wh.build_silver()
    wh.build_gold()
    wh.gold_checks(at)
    return wh.read(S.GOLD_DQ)


def _both_suites(spark, source_dir, name, lakehouse, at) -> DataFrame:
    wh = _warehouse(spark, source_dir, name, lakehouse)
    at = at or run_time()
    wh.build_silver()
    wh.silver_checks(at)
    wh.build_gold()
    wh.gold_checks(at)
    return wh.read(S.SILVER_DQ).withColumn("layer", F.lit("silver")).unionByName(
        wh.read(S.GOLD_DQ).withColumn("layer", F.lit("gold"))
    )


def promotion_gate(spark, source_dir, lakehouse=None, at: dt.datetime | None = None) -> DataFrame:
    """Failed error rules of both suites; empty means the data may be promoted."""
    outcomes = _both_suites(spark, source_dir, "gate", lakehouse, at)
    return gate(outcomes).select("layer", "table_name", "rule", "metric_value")


def quality_review(spark, source_dir, lakehouse=None, at: dt.datetime | None = None) -> DataFrame:
    """All outcomes numbered per layer: failures first, warn before error, table, rule."""
    outcomes = _both_suites(spark, source_dir, "review", lakehouse, at)
    return review(outcomes, by="layer").select(
        "layer", F.col("position").cast("int").alias("position"), "table_name", "rule", "criticality",
        "metric_value", "passed",
    )


def refresh_all_layers(spark, source_dir, lakehouse=None, at: dt.datetime | None = None,
                       fail_on_gate: bool = True) -> DataFrame:
    """Rebuild and check every layer; the report says which tables this run wrote."""
    wh = _warehouse(spark, source_dir, "refresh", lakehouse)
    return wh.refresh(at, fail_on_gate=fail_on_gate)


def refresh_report(spark, source_dir) -> DataFrame:
    """The refresh's report, also where a gate stops promotion."""
    return refresh_all_layers(spark, source_dir, fail_on_gate=False)


def load_bronze_tables(spark, source_dir, lakehouse=None) -> DataFrame:
    wh = _warehouse(spark, source_dir, "bronze", lakehouse)
    return wh.load_bronze(source_dir)


def document_tables(spark, source_dir, lakehouse=None) -> DataFrame:
    """Descriptions stored with every table of the warehouse (name-map columns carry none)."""
    wh = _warehouse(spark, source_dir, "documented", lakehouse)
    for spec in REFRESH_ORDER:
        wh.lh.ensure_table(spec)
    return wh.lh.describe(REFRESH_ORDER)


def dq_results_upsert(spark, source_dir, lakehouse=None, at0=None, at1=None, at2=None) -> DataFrame:
    """Upsert Silver outcomes into a results table holding a retired rule and stale outcomes."""
    at0 = at0 or dt.datetime(2026, 1, 1)
    at1 = at1 or dt.datetime(2026, 1, 2)
    at2 = at2 or max(run_time(), at1 + dt.timedelta(seconds=1))
    wh = _warehouse(spark, source_dir, "dq-upsert", lakehouse)
    wh.build_silver()
    stale = (
        silver_suite(
            wh.read(S.SILVER_MATCHES), wh.read(S.SILVER_GOALS), wh.read(S.SILVER_ROSTER), wh.bronze.results, at1
        ).withColumn("metric_value", F.lit(-1).cast("bigint"))
    )
    retired = spark.createDataFrame(
        [("silver_match_results", "retired_rule", "error", 1, False, at0)],
        "table_name string, rule string, criticality string, metric_value bigint, passed boolean, checked_at timestamp",
    )
    wh.lh.merge_sync(S.SILVER_DQ, retired.unionByName(stale))
    wh.silver_checks(at2)
    return wh.read(S.SILVER_DQ)


def merge_change_report(spark, source_dir) -> DataFrame:
    """Change class per match key between a partial earlier load and a full build.

    The earlier state is the build over raw rows whose date text has no
    digit 7; both states use the name map of all rows.
    """
    layers = Layers(spark, source_dir)
    b = layers.bronze
    previous_raw = b.results.where(~F.coalesce(F.col("date").contains("7"), F.lit(False)))
    previous = build_silver_matches(previous_raw, layers.name_map, b.shootouts, b.former_names)
    current = layers.silver_matches
    return classify_changes(previous, current, "match_id", MATCH_COLUMNS)


# Reference SQL (DuckDB dialect): the Bronze load copies every row.
LOAD_BRONZE_SQL = """
SELECT 'results' AS table_name, count(*) AS row_count FROM results
UNION ALL SELECT 'goalscorers', count(*) FROM goalscorers
UNION ALL SELECT 'shootouts', count(*) FROM shootouts
UNION ALL SELECT 'former_names', count(*) FROM former_names
UNION ALL SELECT 'wc2026_fixture', count(*) FROM wc2026_fixture"""
