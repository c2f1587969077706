"""Keys counted by the quality rules."""

from pyspark.sql import functions as F

from touchline.functions.expressions import row_digest
from touchline.operators.quality import RuleSet, packed_digest


def test_digests_are_counted_as_bytes_and_all_texts_stay_apart(spark):
    """Made-up keys: a digest takes 32 bytes; its upper-case form and other texts are different keys."""
    digest = "ab" * 32
    keys = spark.createDataFrame([(k,) for k in (digest, digest.upper(), digest + "\n", "ab", "AB", "", None)], "key string")
    packed = keys.select("key", packed_digest(F.col("key")).alias("packed"))
    assert packed.agg(F.count_distinct("packed")).first()[0] == 6
    assert packed.where(F.col("key") == digest).select(F.length("packed")).first()[0] == 32


def test_digests_tell_rows_apart_also_where_values_are_missing(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), ("", "a"), (None, None), ("a", None)], "x string, y string")
    assert rows.select(row_digest("x", "y").alias("d")).distinct().count() == 5


def test_unique_keys_are_counted_without_shuffling_them(spark):
    rules, keys = RuleSet(), spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "key string")
    rules.table("t", keys).unique("t", "t", "key_unique", ["key"])
    outcome = rules.evaluate()
    assert [(r.metric_value, r.passed) for r in outcome.collect()] == [(2, False)]
    assert "xxhash64" in outcome._jdf.queryExecution().executedPlan().toString()
