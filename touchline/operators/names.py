"""Team-name operators: spelling frequencies, the canonical name map, and renames.

The name map repairs casing corruption: every observed spelling of a team is
grouped with the spellings that share its lower-cased form, and the whole
group is mapped to one winner. Renames replace a former team name by its
current one when the match date lies inside the rename's validity interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import is_upper_spelling, title_words, trimmed


#: A map of so many names, some 50 MB, is sent to every task; a larger one is joined by shuffling.
MOST_SENT = 500_000


def broadcast_if_small(name_map: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """The same map, to be sent to every task if it is small, so that the rows it is applied to stay where they are.

    The map must be materialised: a checkpoint doesn't tell the planner its size, so it is counted here.
    """
    return F.broadcast(name_map) if name_map.count() <= most else name_map


def stack_columns(sources: list[tuple[DataFrame, list[str]]], out: str = "name") -> DataFrame:
    """Stack several trimmed string columns of several tables into one column, keeping repeats.

    Each table is scanned once: its columns are exploded from an array rather
    than selected in one UNION branch per column.
    """
    parts = [
        df.select(F.explode(F.array(*[trimmed(c) for c in cols])).alias(out))
        for df, cols in sources
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def drop_blank(df: DataFrame, c: str) -> DataFrame:
    """Drop rows whose value is NULL or empty."""
    return df.where(F.col(c).isNotNull() & (F.col(c) != ""))


def value_frequency(names: DataFrame, c: str = "name") -> DataFrame:
    """Occurrences per spelling, with its lower-cased group key and upper-case flag.

    Partial aggregation collapses each task's rows per spelling before the
    shuffle, so a dominant team costs one row per task.
    """
    return (
        names.groupBy(F.col(c).alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("group_key", F.lower("raw_name"))
        .withColumn("is_upper", is_upper_spelling("raw_name").cast("int"))
    )


def pick_best_variant(freq: DataFrame) -> DataFrame:
    """One canonical spelling per group key.

    Order: non-upper spellings first, then more occurrences, then raw_name in
    binary order. Computed as the minimum of a struct in one aggregation (no
    window sort). An upper-case winner is rewritten word by word in title case.
    """
    return freq.groupBy("group_key").agg(_best().alias("w")).select("group_key", _spelled("w").alias("canonical_name"))


def _best() -> Column:
    return F.min(F.struct(F.col("is_upper"), (-F.col("occurrences")).alias("neg"), F.col("raw_name")))


def _spelled(winner: str) -> Column:
    name = F.col(f"{winner}.raw_name")
    return F.when(F.col(f"{winner}.is_upper") == 1, title_words(name)).otherwise(name)


def build_name_map(results: DataFrame, goalscorers: DataFrame, shootouts: DataFrame) -> DataFrame:
    """raw_name -> canonical_name over all eight team-name columns of the raw tables.

    Frequencies count raw rows (no dedupe, no date cutoff). The winner of a group, as
    :func:`pick_best_variant` finds it, is put beside its spellings by a window over the
    few that share a key: joining it back would read all raw tables twice.
    """
    names = stack_columns(
        [
            (results, ["home_team", "away_team"]),
            (goalscorers, ["home_team", "away_team", "team"]),
            (shootouts, ["home_team", "away_team", "winner"]),
        ]
    )
    freq = value_frequency(drop_blank(names, "name"))
    won = freq.withColumn("w", _best().over(Window.partitionBy("group_key")))
    return won.select("raw_name", _spelled("w").alias("canonical_name"))


def apply_name_map(df: DataFrame, name_map: DataFrame, cols: list[str], suffix: str = "") -> DataFrame:
    """Replace each trimmed column value by its canonical name, else keep it trimmed.

    One left join per column against the map (unique on raw_name, so rows are
    never multiplied). The map is small after aggregation; adaptive execution
    turns these into broadcast joins when its measured size allows.
    """
    for c in cols:
        raw, canon = f"__raw_{c}", f"__canon_{c}"
        m = name_map.select(F.col("raw_name").alias(raw), F.col("canonical_name").alias(canon))
        df = (
            df.join(m, trimmed(c) == F.col(raw), "left")
            .withColumn(c + suffix, F.coalesce(F.col(canon), trimmed(c)))
            .drop(raw, canon)
        )
    return df


def rename_by_interval(
    df: DataFrame,
    history: DataFrame,
    cols: list[str],
    date_col: str = "date",
    suffix: str = "",
) -> DataFrame:
    """Replace a former team name by the current one when the date is inside [start, end].

    One hop, case-sensitive, both ends inclusive; a NULL bound never matches
    and overlapping intervals multiply rows. Each column is matched on its own
    value before any renaming (the join is an equi-join on the name with the
    date range as a residual condition, never a nested loop).
    """
    for c in cols:
        f_, cur, lo, hi = f"__former_{c}", f"__current_{c}", f"__start_{c}", f"__end_{c}"
        h = history.select(
            F.col("former").alias(f_), F.col("current").alias(cur),
            F.col("start_date").alias(lo), F.col("end_date").alias(hi),
        )
        cond = (F.col(c) == F.col(f_)) & F.col(date_col).between(F.col(lo), F.col(hi))
        df = (
            df.join(h, cond, "left")
            .withColumn(c + suffix, F.coalesce(F.col(cur), F.col(c)))
            .drop(f_, cur, lo, hi)
        )
    return df
