"""Pairs of names against a comparison of all pairs, and errors in the team statistics against their law."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from touchline.operators.similar import close_spellings, shared_members, split_teams
from touchline.operators.stats import team_stats
from touchline.plans.layers import Layers


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_close_spellings_are_found(spark):
    draw = random.Random(1)
    names = {"".join(draw.choices("abÉé ", k=draw.randint(1, 7))) for _ in range(150)} | {"Norland", "norland", "Norlnad", "Nörland", "Southmark", "A", ""}
    found = {tuple(r) for r in close_spellings(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    close = {p for p in combinations(sorted(names, key=str.encode), 2) if _distance(p[0].lower(), p[1].lower()) <= 2}
    assert found == close


def test_all_shared_scorers_are_found(spark):
    draw = random.Random(2)
    members = {t: {draw.randint(0, 40) if draw.random() < 0.7 else 1000 + t // 4 for _ in range(draw.randint(1, 14))} | {-1} for t in range(60)}
    table = spark.createDataFrame([(f"{t:02}", m) for t, own in members.items() for m in own], "name string, member long")
    expected = {(f"{a:02}", f"{b:02}") for a, b in combinations(members, 2)
                if len(members[a] & members[b]) >= max(3, min(len(members[a]), len(members[b])) / 2)}
    assert expected and {tuple(r) for r in shared_members(table).collect()} == expected


def test_split_teams_of_the_small_tables(spark, small_dir):
    layers = Layers(spark, small_dir)
    matches, goals, renames = layers.silver_matches, layers.silver_goals, layers.bronze.former_names
    met = {frozenset(r) for r in matches.select("home_team", "away_team").distinct().collect()}
    members = {n: set() for pair in met for n in pair if n and n.strip()}
    for team, scorer, year in goals.where("NOT coalesce(own_goal, false) AND scorer IS NOT NULL").select("team", "scorer", "year").collect():
        if team in members:
            members[team].add((scorer, year // 10))
    known, expected = {frozenset(r) for r in renames.select("former", "current").collect()}, set()
    for a, b in combinations(sorted(members, key=str.encode), 2):
        shared, distance = len(members[a] & members[b]), _distance(a.lower(), b.lower())
        if {a, b} not in met and (distance <= 2 or shared >= 3 and 2 * shared >= min(len(members[a]), len(members[b]))):
            expected.add((a, b, distance, shared, frozenset((a, b)) in known))
    assert {tuple(r) for r in split_teams(matches, goals, renames).collect()} == expected
