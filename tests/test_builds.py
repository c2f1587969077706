"""The Silver and Gold builds against a plain calculation over the raw rows, and table updates that fail."""

import datetime as dt
import hashlib
import re
import tempfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from touchline import schemas as S
from touchline.operators.tables import Lakehouse
from touchline.plans import pipeline_jobs
from touchline.plans.refresh import PromotionBlocked


class Plain:
    """Follows each raw row through cleaning, one at a time."""

    def __init__(self, spark, source_dir):
        read = lambda t: [tuple(r) for r in spark.read.parquet(f"{source_dir}/{t}.parquet").collect()]
        self.results, self.goals, self.shootouts, self.renames = map(read, ("results", "goalscorers", "shootouts", "former_names"))
        self.roster = read("wc2026_fixture")
        names = Counter()
        for rows, places in ((self.results, (1, 2)), (self.goals, (1, 2, 3)), (self.shootouts, (1, 2, 3))):
            names.update(r[i].strip(" ") for r in rows for i in places if r[i] and r[i].strip(" "))
        spellings = defaultdict(list)
        for name in names:
            spellings[name.lower()].append(name)
        self.canonical = {}
        for own in spellings.values():
            shouted = lambda n: n == n.upper() and re.search("[A-Z]{2}", n) is not None
            best = min(own, key=lambda n: (shouted(n), -names[n], n.encode()))
            if shouted(best):
                best = " ".join(w[:1].upper() + w[1:] for w in best.lower().split(" "))
            self.canonical |= dict.fromkeys(own, best)

    def name(self, raw):
        raw = raw if raw is None else raw.strip(" ")
        return self.canonical.get(raw, raw)

    def current(self, name, day):
        return [c for c, f, a, b in self.renames if f == name and a and b and a <= day <= b] or [name]

    @staticmethod
    def day(text):
        for pattern, order in ((r"(\d{4})-(\d\d)-(\d\d)", (0, 1, 2)), (r"(\d\d)/(\d\d)/(\d{4})", (2, 1, 0))):
            if m := re.fullmatch(pattern, text or ""):
                try:
                    return dt.date(*(int(m.groups()[i]) for i in order))
                except ValueError:
                    pass

    @staticmethod
    def key(*parts):
        return hashlib.sha256("|".join(str(p) for p in parts if p is not None).encode()).hexdigest()

    def matches(self):
        whole = lambda x: int(x) if re.fullmatch(r"\s*[+-]?\d+\s*", x or "", re.ASCII) else None
        trim = lambda x: x if x is None else x.strip(" ")
        decided = defaultdict(list)
        for day, home, away, winner, *_ in self.shootouts:
            decided[day, self.name(home), self.name(away)].append(self.name(winner))
        out = []
        for date, home, away, hs, as_, cup, city, country, neutral in {(r[0], self.name(r[1]), self.name(r[2]), *r[3:]) for r in self.results}:
            day = self.day(date)
            if day is None or day.year < 1930:
                continue
            hs, as_, cup = whole(hs), whole(as_), trim(cup)
            result = None if hs is None or as_ is None else "WDL"[(hs <= as_) + (hs < as_)]
            flag = {"TRUE": True, "FALSE": False}.get((trim(neutral) or "").upper())
            found = decided.get((day, home, away)) if home is not None and away is not None else None
            for winner in found or [None]:
                for h in self.current(home, day):
                    for a in self.current(away, day):
                        for w in self.current(winner, day):
                            out.append((
                                self.key(day, h, a, cup, hs, as_), day, h, a, hs, as_, cup, trim(city), trim(country), flag, result,
                                result and {"W": "L", "D": "D", "L": "W"}[result], None if cup is None else cup == "FIFA World Cup",
                                found is not None, w, day.year, day.year // 10 * 10,
                            ))
        return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_match_builds(spark, source):
    plain = Plain(spark, source)
    expected = Counter(plain.matches())
    assert dict(map(tuple, pipeline_jobs.team_name_map(spark, source).collect())) == plain.canonical
    assert Counter(map(tuple, pipeline_jobs.silver_matches(spark, source).collect())) == expected
    assert Counter(map(tuple, pipeline_jobs.match_fact(spark, source).collect())) == expected
    cups = Counter({k: n for k, n in expected.items() if k[12]})
    assert Counter(map(tuple, pipeline_jobs.world_cup_fact(spark, source).collect())) == cups
    editions = defaultdict(Counter)
    for m in cups.elements():
        if m[10]:
            for team, result, scored, let_in in ((m[2], m[10], m[4], m[5]), (m[3], m[11], m[5], m[4])):
                editions[team, m[15]].update({"n": 1, result: 1, "for": scored, "against": let_in})
    found = {(r[0], r[1]): tuple(r[2:9]) for r in pipeline_jobs.team_editions(spark, source).collect()}
    assert found == {k: (c["n"], c["W"], c["D"], c["L"], c["for"], c["against"], c["for"] - c["against"]) for k, c in editions.items()}


def test_team_records(spark, source):
    sides = defaultdict(list)
    for m in Plain(spark, source).matches():
        if m[10]:
            sides[m[2]].append((-m[1].toordinal(), m[0], 0, m[10], m[4], m[5], m))
            sides[m[3]].append((-m[1].toordinal(), m[0], 1, m[11], m[5], m[4], m))
    share = lambda a, b: float((Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    found = {r["team"]: r for r in pipeline_jobs.team_stats(spark, source).collect()}
    assert found.keys() == sides.keys()
    for team, rows in sides.items():
        r, n, wins = found[team], len(rows), sum(x[3] == "W" for x in rows)
        last = sorted(rows, key=lambda x: x[:3])[:20]
        assert (r["matches_played"], r["wins"], r["goals_for"], r["goals_against"]) == (n, wins, sum(x[4] for x in rows), sum(x[5] for x in rows))
        assert (r["win_pct"], r["recent_win_pct_last20"]) == (share(wins, n), share(sum(x[3] == "W" for x in last), len(last)))
        assert r["clean_sheets"] == sum(x[5] == 0 for x in rows) and r["wc_appearances"] == len({x[6][15] for x in rows if x[6][12]})
        assert (r["first_match"], r["last_match"]) == (min(x[6][1] for x in rows), max(x[6][1] for x in rows))
    history = {r["team"]: r["has_history"] for r in pipeline_jobs.participants(spark, source).collect()}
    assert history == {t.strip(" "): t.strip(" ") in sides for t in (r[0] for r in Plain(spark, source).roster) if t is not None} | ({None: False} if None in history else {})


def test_goal_build(spark, source):
    plain, expected = Plain(spark, source), set()
    text = lambda x: x if x is None else str(x).lower() if isinstance(x, bool) else x
    for day, home, away, team, scorer, minute, own, penalty in plain.goals:
        if day is None or day.year < 1930:
            continue
        scorer = scorer if scorer is None else scorer.strip(" ")
        minute = int(minute) if re.fullmatch(r"\s*[+-]?\d+\s*", minute or "") else None
        for h in plain.current(plain.name(home), day):
            for a in plain.current(plain.name(away), day):
                for t in plain.current(plain.name(team), day):
                    key = plain.key(day, h, a, t, scorer, "NA" if minute is None else minute, text(own), text(penalty))
                    expected.add((key, day, h, a, t, scorer, minute, own, penalty, day.year))
    assert Counter(map(tuple, pipeline_jobs.silver_goals(spark, source).collect())) == Counter(expected)


@pytest.mark.parametrize("merge", ["merge_sync", "merge_upsert"])
def test_a_failed_write_leaves_the_old_rows(spark, merge):
    lake = Lakehouse.for_run(spark, "failing")
    rule = lambda name, n: (S.SILVER_DQ.name, name, "error", n, True, dt.datetime(2026, 1, 1))
    rows = lambda *r: spark.createDataFrame(r, "table_name string, rule string, criticality string, metric_value bigint, passed boolean, checked_at timestamp")
    old, new = rows(rule("a", 1), rule("b", 2)), rows(*[rule(f"r{i}", i) for i in range(200)]).repartition(4)
    lake.merge_sync(S.SILVER_DQ, old)
    broken = new.withColumn("metric_value", F.when(F.col("rule") == "r150", F.raise_error(F.lit("stopped midway")).cast("bigint")).otherwise(F.col("metric_value")))
    with pytest.raises(Exception, match="stopped midway"):
        getattr(lake, merge)(S.SILVER_DQ, broken)
    assert {r["rule"] for r in lake.read(S.SILVER_DQ).collect()} == {"a", "b"}
    assert getattr(lake, merge)(S.SILVER_DQ, new) == (200 if merge == "merge_sync" else 202)


def test_all_tables_are_described_under_their_layer(spark, small_dir):
    rows = pipeline_jobs.document_tables(spark, small_dir).collect()
    keys = [(r["table_name"], r["column_name"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {"silver._dq_results", "gold._dq_results", "gold.dim_team_stats", "silver.silver_match_results"} <= {t for t, _ in keys}


def test_a_failed_gate_fails_the_refresh(spark, small_dir):
    with pytest.raises(PromotionBlocked):
        pipeline_jobs.refresh_all_layers(spark, small_dir)


def test_inverted_intervals_overlap_with_nothing(spark):
    from touchline.plans.reports import validate_former_names

    day = lambda y: dt.date(y, 1, 1)
    rows = [("New", "Old", day(1960), day(1950)), ("Other", "Old", day(1940), day(1970)), ("Third", "Old", day(1970), day(1980))]
    found = validate_former_names(spark.createDataFrame(rows, "current string, former string, start_date date, end_date date")).collect()
    assert {(r["issue"], r["current"], r["other_current"]) for r in found} == {("inverted", "New", None), ("overlap", "Other", "Third")}
