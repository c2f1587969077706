"""Match master, features, forecasts and comebacks, against plain calculations over small tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from sql_checks import built_tables
from touchline.plans.reports import comebacks, world_cup_progression, world_cup_top_scorers

D = dt.date
REPORT = "report_id long, date string, home_team string, away_team string, home_score string, away_score string, tournament string, city string, country string, neutral string"


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return {name: spark.read.parquet(path.removesuffix("/*.parquet")) for name, path in built_tables(small_dir).items()}


def test_comebacks_follow_the_goals(spark):
    match = "match_id string, date date, home_team string, away_team string, home_score int, away_score int, result_home string, result_away string"
    # Made-up matches: a turned match, a draw after both led, a match with an unknown minute, a lost one.
    played = [("m1", D(2001, 1, 1), "A", "B", 3, 2, "W", "L"), ("m2", D(2001, 1, 2), "A", "B", 1, 1, "D", "D"),
              ("m3", D(2001, 1, 3), "A", "B", 1, 1, "D", "D"), ("m4", D(2001, 1, 4), "A", "B", 0, 1, "L", "W")]
    course = {1: [("B", 5), ("B", 9), ("A", 20), ("A", 20), ("A", 80)], 2: [("A", 1), ("B", 90)], 3: [("A", None), ("B", 3)], 4: [("B", 4)]}
    goals = [(D(2001, 1, d), "A", "B", t, m) for d, c in course.items() for t, m in c]
    got = comebacks(spark.createDataFrame(played + played[:1], match), spark.createDataFrame(goals, "date date, home_team string, away_team string, team string, minute int"))
    assert {(r.match_id, r.team, r.opponent, r.result, r.deficit, r.level_minute) for r in got.collect()} == {
        ("m1", "A", "B", "W", 2, 20), ("m2", "B", "A", "D", 1, 90)} and got.count() == 2


def test_world_cup_reports(spark):
    cup = spark.createDataFrame([(D(2002, 6, 1), "A", "B")] * 2 + [(D(2002, 6, 2), "A", "C")], "date date, home_team string, away_team string")
    # Made-up players.
    rows = [(D(2002, 6, 1), "A", "B", "A", "x", False, True), (D(2002, 6, 2), "A", "C", "A", "x", False, False), (D(2002, 6, 2), "A", "C", "C", "y", None, False),
            (D(2002, 6, 2), "A", "C", "C", "z", True, False), (D(2002, 6, 3), "A", "C", "C", "y", False, False), (D(2002, 6, 2), "A", "C", "A", None, False, False)]
    goals = spark.createDataFrame([(*r, 2002) for r in rows], "date date, home_team string, away_team string, team string, scorer string, own_goal boolean, penalty boolean, year int")
    assert {tuple(r) for r in world_cup_top_scorers(goals, cup).collect()} == {(2002, "x", "A", 2, 1, 2, 1), (2002, "y", "C", 1, 0, 1, 2)}
    editions = spark.createDataFrame([("A", 1990, 2, 1, 4), ("A", 2002, 4, 1, 2), ("B", 1994, 1, 0, -1)], "team string, wc_year int, matches_played long, wins long, goal_difference long")
    assert {tuple(r) for r in world_cup_progression(editions).collect()} == {
        ("A", 1990, 0.5, 2.0, None, None, None, None), ("A", 2002, 0.25, 0.5, 1990, 1, -0.25, -1.5), ("B", 1994, 0.0, -1.0, None, None, None, None)}
