"""Comparison of DataFrames with SQL that DuckDB runs over the raw, Silver and Gold tables."""

import functools
import math
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from touchline.plans.layers import Layers

DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ["results", "goalscorers", "shootouts", "former_names", "wc2026_fixture"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@functools.cache
def built_tables(source_dir):
    """The Silver and Gold tables over a raw folder, stored for SQL to read."""
    folder, layers = tempfile.mkdtemp(prefix="built-"), Layers(SparkSession.getActiveSession(), source_dir)
    names = ["name_map", "silver_matches", "silver_goals", "roster", "team_stats", "participants", "team_editions", "world_cup_fact"]
    for name in names:
        getattr(layers, name).write.parquet(f"{folder}/{name}")
    return {name: f"{folder}/{name}/*.parquet" for name in names}


def duck_rows(source_dir, sql):
    con = duckdb.connect()
    for name, path in built_tables(source_dir).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_as_sql(df, source_dir, sql):
    cols, expected = duck_rows(source_dir, sql)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert df.columns == cols
    a, b = Counter(got), Counter(expected)
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])
