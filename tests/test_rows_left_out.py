"""Rows that can't count for a report are left out before they are shuffled."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.operators.sequences import current_streak, since_last_change
from touchline.plans.reports import world_cup_top_scorers


def test_a_streak_reads_only_days_since_the_result_changed(spark):
    day = lambda n: dt.date(2000, 1, n)
    rows = [("A", day(n), f"m{n}", 0, "W" if n != 3 else "L") for n in range(1, 7)] + [("A", day(3), "m9", 0, "W")]
    rows += [("B", day(n), f"m{n}", 1, "D") for n in (1, 2)]
    sides = spark.createDataFrame(rows, "team string, date date, match_id string, side_order int, result string")
    left = since_last_change(sides).groupBy("team").agg(F.min("date"), F.count("*")).collect()
    assert {tuple(r) for r in left} == {("A", day(3), 5), ("B", day(1), 2)}
    assert {tuple(r) for r in current_streak(sides).collect()} == {("A", "W", 4, day(3), day(6)), ("B", "D", 2, day(1), day(2))}


def test_goals_of_days_without_a_world_cup_match_are_not_dealt_out(spark):
    day = lambda n: dt.date(2002, 6, n)
    goals = spark.createDataFrame(
        [(day(1), "A", "B", "A", "Ann", False, False, 2002), (day(2), "A", "B", "A", "Ann", False, False, 2002)] + [(day(3), "C", "D", "C", "Cid", False, False, 2002)] * 5,
        "date date, home_team string, away_team string, team string, scorer string, own_goal boolean, penalty boolean, year int")
    cup = spark.createDataFrame([(day(1), "A", "B"), (day(2), "E", "F")], "date date, home_team string, away_team string")
    found = world_cup_top_scorers(goals.repartition("date", "home_team", "away_team").distinct(), cup)
    assert [tuple(r) for r in found.collect()] == [(2002, "Ann", "A", 1, 0, 1, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    days = [i for i, line in enumerate(plan) if "Join LeftSemi, (date" in line and "home_team" not in line]
    assert days and all(any("RepartitionByExpression" in above and depth(above) < depth(plan[i]) for above in plan[:i]) for i in days)
