"""States of a table compared by digests of their rows."""

from touchline.operators.tables import changed_keys, classify_changes, missing_and_surplus


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_are_found_without_sorting_or_shuffling_whole_rows(spark):
    """Made-up keys: digests and other texts come back as they were."""
    key = "0f" * 32
    schema = "k string, n int, t string"
    old = spark.createDataFrame([(key, 1, None), ("same", 2, "x"), ("twice", 3, "x"), ("twice", 3, "x"), ("gone", 4, "x")], schema)
    new = spark.createDataFrame([(key, None, "1"), ("same", 2, "x"), ("twice", 3, "x"), ("new é", 5, "x")], schema)
    changes = classify_changes(old, new, "k", old.columns)
    assert "SortAggregate" not in _plan(changes)
    assert dict(map(tuple, changes.collect())) == {key: "updated", "same": "unchanged", "twice": "ambiguous", "gone": "deleted", "new é": "inserted"}
    assert {r.k for r in changed_keys(old, new, ["k"]).collect()} == {key, "twice"}
    assert _plan(changed_keys(old, new, ["k"])).count("Exchange") == 1
    assert missing_and_surplus(old, new) == (2, 3)
