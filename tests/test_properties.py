"""Properties over generated raw rows (team names are made up)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.names import apply_name_map, build_name_map
from touchline.plans.gold import build_team_stats
from touchline.sources.bronze import BRONZE_SCHEMAS

TEAMS = ["Norland", "NORLAND", "norland", " Soland", "SOLAND", "Eastby", "East By", "Westby"]
DATES = ["1931-01-05", "05/01/1931", "1955-06-30", "2001-02-29", "2010-12-31", "bad"]
SCORES = ["0", "1", "2", " 3", "NA", "1.0"]

row = st.tuples(
    st.sampled_from(DATES), st.sampled_from(TEAMS), st.sampled_from(TEAMS), st.sampled_from(SCORES),
    st.sampled_from(SCORES), st.sampled_from(["Friendly", "FIFA World Cup"]), st.just("Town"),
    st.just("Norland"), st.sampled_from(["TRUE", "false", None]),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, rows):
    results = spark.createDataFrame(rows, BRONZE_SCHEMAS["results"])
    empty = {n: spark.createDataFrame([], BRONZE_SCHEMAS[n]) for n in ("goalscorers", "shootouts", "former_names")}
    return results, empty


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_mapping_names_twice_equals_once(spark, rows):
    results, e = _frames(spark, rows)
    nm = build_name_map(results, e["goalscorers"], e["shootouts"])
    once = apply_name_map(results, nm, ["home_team", "away_team"])
    twice = apply_name_map(once, nm, ["home_team", "away_team"])
    assert _sorted(once) == _sorted(twice)
