"""Queries without exact reference SQL, checked against brute force, bounds or held-out accuracy."""

import collections
import datetime as dt
import math

import numpy as np
import pytest

from sql_checks import DATA_DIR, duck_rows
from touchline.functions.text import fold_name_py
from touchline.plans import report_jobs as RJ

MATCH = {c: i for i, c in enumerate([
    "match_id", "date", "home_team", "away_team", "home_score", "away_score", "tournament_clean", "city",
    "country", "neutral", "result_home", "result_away", "is_world_cup", "had_shootout", "shootout_winner",
    "year", "decade"])}
GOAL = {c: i for i, c in enumerate([
    "goal_id", "date", "home_team", "away_team", "team", "scorer", "minute", "own_goal", "penalty", "year"])}


@pytest.fixture(scope="module")
def played(small_dir):
    _, rows = duck_rows(small_dir, "SELECT * FROM silver_matches ORDER BY date, match_id")
    return [r for r in rows if r[MATCH["result_home"]] is not None]


@pytest.fixture(scope="module")
def goals(small_dir):
    return duck_rows(small_dir, "SELECT * FROM silver_goals")[1]


def _index(played):
    teams = sorted({r[MATCH["home_team"]] for r in played} | {r[MATCH["away_team"]] for r in played})
    return teams, {t: i for i, t in enumerate(teams)}


def test_pagerank_matches_dense_solve(spark, small_dir, played):
    teams, ix = _index(played)
    n = len(teams)
    w = np.zeros((n, n))
    for r in played:
        h, a, res = ix[r[MATCH["home_team"]]], ix[r[MATCH["away_team"]]], r[MATCH["result_home"]]
        if res == "W":
            w[a, h] += 1
        elif res == "L":
            w[h, a] += 1
        else:
            w[h, a] += 0.5
            w[a, h] += 0.5
    out = w.sum(1)
    m = np.where(out[None, :] > 0, (w / np.where(out > 0, out, 1)[:, None]).T, 1.0 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    rank /= rank.sum()
    got = {x.team: x for x in RJ.team_pagerank(spark, small_dir).collect()}
    assert max(abs(got[t].rank - rank[ix[t]]) for t in teams) < 1e-12
    order = sorted(teams, key=lambda t: -rank[ix[t]])
    assert got[order[0]].position == 1


def test_massey_matches_least_squares(spark, small_dir, played):
    teams, ix = _index(played)
    parent = list(range(len(teams)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in played:
        parent[root(ix[r[MATCH["home_team"]]])] = root(ix[r[MATCH["away_team"]]])
    comps = sorted({root(i) for i in range(len(teams))})
    x = np.zeros((len(played) + len(comps), len(teams)))
    y = np.zeros(len(played) + len(comps))
    for i, r in enumerate(played):
        x[i, ix[r[MATCH["home_team"]]]] += 1
        x[i, ix[r[MATCH["away_team"]]]] -= 1
        y[i] = r[MATCH["home_score"]] - r[MATCH["away_score"]]
    for j, c in enumerate(comps):  # ratings of each connected group sum to zero
        x[len(played) + j, [i for i in range(len(teams)) if root(i) == c]] = 1.0
    sol = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.team: r for r in RJ.massey_ratings(spark, small_dir).collect()}
    assert got.keys() == set(teams)
    assert max(abs(got[t].rating - sol[ix[t]]) for t in teams) < 1e-8
    size = collections.Counter(root(i) for i in range(len(teams)))
    assert all(got[t].component_size == size[root(ix[t])] for t in teams)


def test_goal_rate_model_is_stationary(spark, small_dir, played):
    got = {r.team: r for r in RJ.goal_rate_model(spark, small_dir).collect()}
    c, h = next(iter(got.values())).intercept, next(iter(got.values())).home_adv
    grad = collections.defaultdict(float)
    gc = gh = 0.0
    for r in played:
        if r[MATCH["date"]] < dt.date(2000, 1, 1):
            continue
        home_flag = 0.0 if r[MATCH["neutral"]] else 1.0
        for att, dfn, flag, goals_ in ((r[MATCH["home_team"]], r[MATCH["away_team"]], home_flag, r[MATCH["home_score"]]),
                                       (r[MATCH["away_team"]], r[MATCH["home_team"]], 0.0, r[MATCH["away_score"]])):
            res = math.exp(c + h * flag + got[att].attack - got[dfn].defence) - goals_
            gc += res
            gh += res * flag
            grad[("a", att)] += res
            grad[("d", dfn)] -= res
    for t, r in got.items():
        grad[("a", t)] += r.attack
        grad[("d", t)] += r.defence
    assert abs(gc) < 1e-6 and abs(gh) < 1e-6 and max(abs(v) for v in grad.values()) < 1e-6


def test_outcome_model_beats_class_frequencies(spark):
    source = f"{DATA_DIR}/sf0.01"
    _, rows = duck_rows(source, "SELECT * FROM silver_matches")
    played_rows = [r for r in rows if r[MATCH["result_home"]] is not None]
    split = dt.date(2010, 1, 1)
    train = [r for r in played_rows if r[MATCH["date"]] < split]
    test = [r for r in played_rows if r[MATCH["date"]] >= split]
    freq = collections.Counter(r[MATCH["result_home"]] for r in train)
    base = -np.mean([math.log(freq[r[MATCH["result_home"]]] / len(train)) for r in test])
    got = RJ.outcome_model(spark, source).collect()
    assert len(got) == len(test)
    probs = {r.match_id: r for r in got}
    assert all(0 <= p <= 1 for r in got for p in (r.p_home_win, r.p_draw, r.p_away_win))
    assert all(abs(r.p_home_win + r.p_draw + r.p_away_win - 1) < 1e-9 for r in got)
    pick = {"W": "p_home_win", "D": "p_draw", "L": "p_away_win"}
    loss = -np.mean([math.log(getattr(probs[r[MATCH["match_id"]]], pick[r[MATCH["result_home"]]])) for r in test])
    assert loss <= 0.97 * base


def test_sketches_within_bounds(spark, small_dir, played, goals):
    scored = [g for g in goals if not g[GOAL["own_goal"]] and g[GOAL["scorer"]] is not None]
    exact = collections.defaultdict(set)
    for g in scored:
        exact[g[GOAL["team"]]].add(g[GOAL["scorer"]])
    est = {r.team: r.scorers for r in RJ.approx_distinct_scorers(spark, small_dir).collect()}
    errs = [abs(est[t] - len(v)) / len(v) for t, v in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs) and max(errs) <= 0.15
    by_decade = collections.defaultdict(list)
    for r in played:
        by_decade[r[MATCH["decade"]]].append(r[MATCH["home_score"]] + r[MATCH["away_score"]])
    for r in RJ.approx_goal_quantiles(spark, small_dir).collect():
        values = sorted(by_decade[r.decade])
        n = len(values)
        assert r.matches == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1
    counts = collections.Counter((g[GOAL["scorer"]], g[GOAL["team"]]) for g in scored)
    total = sum(counts.values())
    heavy = {(r.scorer, r.team): r.goals for r in RJ.frequent_scorers(spark, small_dir).collect()}
    assert {k for k, v in counts.items() if v >= 0.0005 * total} <= set(heavy)
    assert all(counts[k] >= 0.0004 * total and counts[k] - 0.0001 * total <= v <= counts[k] for k, v in heavy.items())


def test_sample_is_reproducible_and_within_bounds(spark, small_dir, played):
    first = sorted(tuple(r) for r in RJ.stratified_match_sample(spark, small_dir).collect())
    again = sorted(tuple(r) for r in RJ.stratified_match_sample(spark, small_dir).collect())
    assert first == again
    n = collections.Counter(r[MATCH["decade"]] for r in played)
    kept = collections.Counter(r[MATCH["decade"]] for r in first)
    assert all(abs(kept[d] - 0.01 * k) <= 4 * math.sqrt(0.01 * k) + 1 for d, k in n.items())
    assert set(first) <= {tuple(r) for r in played}


def test_scorer_variants_match_unicode_folding(spark, small_dir, goals):
    spellings, rows = collections.defaultdict(set), collections.Counter()
    for g in goals:
        if g[GOAL["scorer"]] is not None:
            f = fold_name_py(g[GOAL["scorer"]])
            spellings[f].add(g[GOAL["scorer"]])
            rows[f] += 1
    expected = {f: (len(v), sorted(v), rows[f]) for f, v in spellings.items() if len(v) >= 2}
    got = {r.folded: (r.spellings, list(r.variants), r.goals) for r in RJ.scorer_name_variants(spark, small_dir).collect()}
    assert got == expected
