"""Streaming restarts and the shape of the physical plans."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from touchline.operators import tables
from touchline.operators.tables import Lakehouse
from touchline.plans.layers import Layers
from touchline.operators.sequences import rolling_rate
from touchline.operators.names import build_name_map
from touchline.plans.reports import comebacks, longest_unbeaten_streak, rolling_form
from touchline.schemas import NAME_MAP, SILVER_GOALS, SILVER_MATCHES
from touchline.sources.bronze import Bronze
from touchline.streaming.ingest import COUNT_KEYS, use_rocksdb_state


def land(df, path):
    """Write a small frame as one Parquet file, the way a source system drops a file."""
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), path)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batches_can_be_added_deleted_from_and_changed(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_BATCHES", 2)
    lake, spec = Lakehouse.for_run(spark, "batches"), NAME_MAP
    rows = lambda *names: spark.createDataFrame([(n, n.upper()) for n in names], "raw_name string, canonical_name string")
    held = lambda: sorted(r.raw_name for r in lake.read(spec).collect())
    for number, names in enumerate(["ab", "c", "d", "e"]):
        assert lake.append(spec, rows(*names), number)
    assert held() == list("abcde") and lake.append(spec, rows("x").limit(0), 4)
    assert lake.delete_where(spec, F.col("raw_name") == "b") == 1 and not lake.append(spec, rows("e"), 3)
    lake.change(spec, rows("f"), gone=rows("a").select(*spec.keys), source=4)
    assert lake.append(spec, rows("g"), 5) and held() == list("cdefg")


def test_rename_join_is_hashed_not_nested_loop(spark, small_dir):
    plan = _plan(Layers(spark, small_dir).silver_matches)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_recent_form_uses_group_limit(spark, small_dir):
    plan = _plan(Layers(spark, small_dir).team_stats)
    assert "WindowGroupLimit" in plan


def test_rolling_form_has_no_python(spark, small_dir):
    plan = _plan(rolling_form(Layers(spark, small_dir).silver_matches))
    assert "Python" not in plan and "NestedLoopJoin" not in plan


def test_goals_and_matches_meet_in_one_shuffle_each(spark, small_dir):
    """Names reach every task whatever the limit for broadcasts, and goals are read once."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        layers = Layers(spark, small_dir)
        plan = _plan(comebacks(layers.silver_matches, layers.silver_goals))
        names = [line for line in plan.splitlines() if "__raw_" in line and "Join" in line]
        assert names and all("BroadcastHashJoin" in line for line in names)
        assert sum("FileScan" in line and "scorer" in line for line in plan.splitlines()) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rolling_form_stores_nothing_and_looks_back_over_years(spark):
    """Two matches a year: ten matches reach back over five years; made-up results alternate between wins and losses."""
    rows = [("A", f"m{y}{k}", f"{y}-0{k}-01", "home", 0, "W" if k == 1 else "L") for y in range(1990, 2000) for k in (1, 2)]
    sides = spark.createDataFrame(rows, "team string, match_id string, date string, side string, side_order int, result string")
    form = rolling_rate(sides.withColumn("date", F.to_date("date")))
    assert "cum_wins" not in _plan(form)  # no stored running totals
    found = [r["form10"] for r in form.orderBy("date").collect()]
    won = [r[5] == "W" for r in rows]
    assert found == [sum(won[max(0, i - 9) : i + 1]) / min(i + 1, 10) for i in range(len(won))]


def test_the_name_map_reads_each_raw_table_once(spark, small_dir):
    b = Bronze(spark, small_dir)
    assert _plan(build_name_map(b.results, b.goalscorers, b.shootouts)).count("FileScan parquet") == 3


def test_streams_do_not_search_their_state_to_count_it(spark):
    use_rocksdb_state(spark)
    assert spark.conf.get(COUNT_KEYS) == "false"


def test_runs_order_matches_by_half_as_long_keys(spark, small_dir):
    assert "unhex" in _plan(longest_unbeaten_streak(Layers(spark, small_dir).silver_matches))
