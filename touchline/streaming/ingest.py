"""Structured Streaming: ingest, validate and aggregate raw rows as they arrive.

Raw files landing in a folder are read as a stream, so many at a time as hold
a set number of bytes: each batch has fixed costs, whatever it holds. Reference data (the name map, shootouts, renames) is static and
joined stream-to-static. Each query keeps its progress and state in a
checkpoint folder, so a stopped query resumes after the last committed batch:

* clean rows are merged into the warehouse's Silver tables, which remember the
  last batch they took, so that a batch repeated after a failure adds nothing;
* rejected and accepted raw rows go to Spark's file sink, whose commit log makes
  each batch land exactly once;
* repeats are removed with streaming deduplication (``dropDuplicates``),
  whose keys live in the state store, so a repeat is dropped whatever its
  arrival time; on a cluster the RocksDB state store keeps that state off
  the JVM heap;
* running aggregates use complete output mode and overwrite their table
  on every batch, which is idempotent under replay.

Every function returns the started query; :func:`run_until_caught_up` drives
it over the data present now (``availableNow`` trigger).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.names import broadcast_if_small, rename_by_interval
from touchline.operators.stats import played_side_rows
from touchline.operators.tables import Lakehouse
from touchline.functions.expressions import DRAW, LOSS, WIN, count_where, outcome, row_digest
from touchline.plans.profiling import accepted, quarantined, row_flags, tag_reasons
from touchline.plans.silver import (
    RAW_RESULT_COLUMNS,
    canonical_results,
    canonical_shootouts,
    clean_goal_rows,
    keep_from_year,
    matches_from_parsed,
    type_match_rows,
)
from touchline.schemas import TableSpec
from touchline.sources.bronze import BRONZE_SCHEMAS, validate_schema

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_stream(spark: SparkSession, landing_dir: str, name: str, batch_bytes: int = 256 << 20) -> DataFrame:
    """``{name}*.parquet`` in ``landing_dir``, files or folders of part files, as a stream with the declared schema."""
    arriving = f"{landing_dir}/{name}*.parquet"
    sample = spark.read.parquet(arriving)
    validate_schema(name, sample.schema)
    return (
        spark.readStream.schema(BRONZE_SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(arriving)
    )


@dataclass
class Reference:
    """Static reference data joined to every batch."""

    name_map: DataFrame
    shootouts: DataFrame
    former_names: DataFrame


def distinct_match_stream(raw: DataFrame, ref: Reference) -> DataFrame:
    """Arriving raw results under their canonical names, typed; repeats dropped by state, which keeps a digest a row."""
    mapped = keep_from_year(canonical_results(raw, ref.name_map))
    same = row_digest(*RAW_RESULT_COLUMNS)
    told = type_match_rows(mapped.withColumns({"__a": same["a"], "__b": same["b"]}), ("__a", "__b"))
    return told.dropDuplicates(["__a", "__b"]).drop("__a", "__b")


def clean_match_stream(raw: DataFrame, ref: Reference) -> DataFrame:
    """Arriving raw results cleaned exactly as the batch build."""
    return matches_from_parsed(distinct_match_stream(raw, ref), ref.name_map, ref.shootouts, ref.former_names)


def clean_goal_stream(raw: DataFrame, ref: Reference) -> DataFrame:
    """Arriving goal rows cleaned as the batch build; a goal already ingested adds nothing."""
    goals = clean_goal_rows(raw, ref.name_map, ref.former_names)
    return goals.withColumn("__same", F.unhex("goal_id")).dropDuplicates(["__same"]).drop("__same")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already chose one.

    Its count of all keys is only for display and costs a search at every write, so it is left out unless asked for.
    """
    for name, value in ((STATE_STORE, ROCKSDB), (COUNT_KEYS, "false")):
        if not spark.conf.get(name, None):
            spark.conf.set(name, value)


def to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(path)


def to_lakehouse(df: DataFrame, lake: Lakehouse, spec: TableSpec, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add every batch to a stored table, once."""
    def write(batch: DataFrame, number: int) -> None:
        lake.append(spec, batch, number)

    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def to_table_snapshot(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Complete-mode aggregate, rewritten in full at every batch (idempotent on replay)."""
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    w = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def run_until_caught_up(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def repeated_shootouts(ref: Reference) -> DataFrame:
    """(date, home_team, away_team, copies) of matches that several shootout rows, or renames of a winner, turn into several rows."""
    winners = rename_by_interval(canonical_shootouts(ref.shootouts, ref.name_map), ref.former_names, ["winner"])
    copies = winners.groupBy("date", "home_team", "away_team").agg(F.count(F.lit(1)).alias("copies"))
    return broadcast_if_small(copies.where("copies > 1").checkpoint())


def standings(raw: DataFrame, ref: Reference) -> DataFrame:
    """Every team's record over the clean matches among these raw results.

    A shootout changes no score. All that counts of shootouts is how many rows the clean table
    has of a match, so rows needn't be shuffled to meet them.
    """
    matches = distinct_match_stream(raw, ref).join(repeated_shootouts(ref), ["date", "home_team", "away_team"], "left")
    scored = rename_by_interval(matches, ref.former_names, ["home_team", "away_team"]).select(
        "home_team", "away_team", "home_score", "away_score", F.coalesce("copies", F.lit(1)).alias("copies"),
        outcome("home_score", "away_score").alias("result_home"), outcome("away_score", "home_score").alias("result_away"))
    times = lambda value: F.sum(value * F.col("copies")).cast("bigint")
    return played_side_rows(scored, ["copies"]).groupBy("team").agg(
        times(F.lit(1)).alias("matches_played"),
        *[times((F.col("result") == code).cast("int")).alias(name) for name, code in (("wins", WIN), ("draws", DRAW), ("losses", LOSS))],
        times(F.col("goals_for")).alias("goals_for"), times(F.col("goals_against")).alias("goals_against"),
    )


def daily_goal_counts(clean_goals: DataFrame) -> DataFrame:
    return clean_goals.groupBy("date").agg(
        F.count(F.lit(1)).alias("goals"), count_where(F.col("penalty")).alias("penalties"),
        count_where(F.col("own_goal")).alias("own_goals"),
    )


def validation_streams(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, accepted rows); stateless, one check per row."""
    tagged = tag_reasons(raw)
    return quarantined(tagged), accepted(tagged)


def profile_parts(raw: DataFrame, name_map: DataFrame) -> dict[str, DataFrame]:
    """Running aggregates whose combination is the raw profile.

    Row flags are summed. Distinct rows come from streaming deduplication, which
    keeps a digest a row, followed by a count, so an identical row that arrives
    later, or in the same batch, counts as a duplicate. Names are few: each is kept
    with its kind and its number of places, which tasks add up before they shuffle.
    """
    flags = row_flags(raw, name_map)
    sums = flags.groupBy().agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("second_format")).alias("second_format_dates"),
        count_where(F.col("bad_date")).alias("bad_dates"),
        count_where(F.col("na_score")).alias("na_scores"),
        count_where(F.col("non_integer")).alias("non_integer_scores"),
        count_where(F.col("casing")).alias("casing_rows"),
        count_where(F.col("unplayed")).alias("unplayed"),
        count_where(F.col("bad_neutral")).alias("bad_neutral"),
    )
    same = F.unhex(F.sha2(F.to_json(F.struct(*RAW_RESULT_COLUMNS)), 256)).alias("same")
    rows = raw.select(same).dropDuplicates(["same"]).groupBy().agg(F.count(F.lit(1)).alias("distinct_rows"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("found")) for kind in ("spellings", "canonicals")])
    names = flags.select(F.inline(kinds)).select("kind", F.explode("found").alias("name")).where("name IS NOT NULL") \
        .groupBy("kind", "name").agg(F.count(F.lit(1)).alias("places"))
    return {"sums": sums, "rows": rows, "names": names}
