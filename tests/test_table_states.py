"""Numbered table states: pinned reads, partial rewrites, deletions and forgetting, on made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from touchline import schemas as S
from touchline.operators.tables import Lakehouse, changed_keys, missing_and_surplus

ITEMS = S.spec("silver", "items", ("id", "kind"), "Items.", [("id", "bigint", "Number."), ("kind", "string", None), ("price", "double", "Price; 'n/a' is NULL.")])
SCHEMA = "id long, kind string, price double"


@pytest.fixture
def lake(spark):
    return Lakehouse.for_run(spark, "items")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(lake):
    return set(lake.read(ITEMS).inputFiles())


def test_earlier_states_can_be_read_and_forgotten(spark, lake):
    for n in range(3):
        lake.overwrite(ITEMS, spark.createDataFrame([(n, "a", 1.0)], SCHEMA))
    assert lake.states(ITEMS) == [0, 1, 2] and lake.current_state(ITEMS) == 2
    assert _rows(lake.read(ITEMS, 1)) == [(1, "a", 1.0)] and _rows(lake.read(ITEMS)) == [(2, "a", 1.0)]
    folder = lake.location(ITEMS).removeprefix("file:")
    assert len(os.listdir(folder)) == 3
    assert lake.forget_states(ITEMS, keep=2) == [] and lake.states(ITEMS) == [1, 2] and len(os.listdir(folder)) == 2
    later = Lakehouse(spark, lake.root, lake.prefix)  # another run deletes none of these files, but names them
    assert len(later.forget_states(ITEMS)) == 1 and len(os.listdir(folder)) == 2 and _rows(later.read(ITEMS)) == [(2, "a", 1.0)]


def test_a_change_rewrites_only_the_parts_that_hold_its_keys(spark, lake):
    rows = [(i, "a" if i % 3 else None, i / 2) for i in range(5000)]
    lake.keep_in_parts(ITEMS, spark.createDataFrame(rows, SCHEMA), parts=50)
    before = _files(lake)
    assert len(before) == 50 and _rows(lake.read(ITEMS)) == sorted(rows, key=str)
    new = [(i, "a" if i % 3 else None, -1.0) for i in range(7)] + [(9999, "new", None), (11, "a", 5.5)]  # the last is stored as it is
    gone = [(100, "a"), (102, None), (77777, "never there")]
    touched = lake.change(ITEMS, spark.createDataFrame(new, SCHEMA), spark.createDataFrame(gone, "id long, kind string"))
    assert 1 < len(touched) <= 10 and len(before - _files(lake)) == len(touched)
    expected = sorted(rows[7:100] + [rows[101]] + rows[103:] + new[:-1], key=str)
    assert _rows(lake.read(ITEMS)) == expected and _rows(lake.read(ITEMS, 0)) == sorted(rows, key=str)
    state = lake.current_state(ITEMS)
    assert lake.change(ITEMS, spark.createDataFrame(new, SCHEMA), spark.createDataFrame(gone, "id long, kind string")) == []
    assert lake.current_state(ITEMS) == state
    lake.forget_states(ITEMS)
    assert _rows(lake.read(ITEMS)) == expected


@pytest.mark.parametrize("parts", [0, 8])
def test_deleting(spark, lake, parts):
    rows = spark.createDataFrame([(i, "a" if i < 5 else "b", None if i % 2 else 1.0) for i in range(40)], SCHEMA)
    lake.keep_in_parts(ITEMS, rows, parts) if parts else lake.overwrite(ITEMS, rows)
    assert lake.delete_where(ITEMS, F.col("price") > 5) == 0 and lake.states(ITEMS) == [0]
    assert lake.delete_where(ITEMS, F.col("kind") == "a") == 5
    assert _rows(lake.read(ITEMS)) == _rows(rows.where("id >= 5"))
    assert lake.delete_where(ITEMS, F.col("id") >= 0) == 35 and _rows(lake.read(ITEMS)) == []


def test_differences_count_copies_singly(spark):
    a = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (2, "x", None), (3, "x", 3.0), (4, "x", 4.0)], SCHEMA)
    b = spark.createDataFrame([(1, None, 1.0), (2, "x", None), (3, "x", 3.5), (5, "x", 5.0)], SCHEMA)
    assert missing_and_surplus(a, b) == (2, 3) and missing_and_surplus(a, a) == (0, 0) and missing_and_surplus(a.where("false"), a) == (5, 0)
    assert _rows(changed_keys(a, b, ["id", "kind"])) == [(1, None), (3, "x")]


def test_comments_are_stored(spark, lake):
    lake.ensure_table(ITEMS)
    assert ("silver.items", "price", "Price; 'n/a' is NULL.") in _rows(lake.describe([ITEMS]))
    assert not lake.ensure_table(ITEMS) and lake.read(ITEMS).count() == 0
