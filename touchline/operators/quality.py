"""Data-quality rules, evaluated with one aggregate per checked table.

A :class:`RuleSet` collects metrics per table. Evaluation runs one ``agg``
per table (so each table is scanned once however many rules read it), stacks
the one-row results, folds them into a single wide row with one global
aggregate (no cross join), and turns that row into one outcome row per rule.

Every outcome is ``(table_name, rule, criticality, metric_value, passed,
checked_at)``. Violation counts use ``count_if`` and are 0 on an empty table,
so an empty table passes a violation rule instead of yielding NULL.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import count_where, row_digest

ERROR, WARN = "error", "warn"


@dataclass
class _Rule:
    table_name: str
    rule: str
    criticality: str
    metric: Column
    passed: Column


@dataclass
class RuleSet:
    frames: dict[str, tuple[DataFrame, dict[str, Column]]] = field(default_factory=dict)
    rules: list[_Rule] = field(default_factory=list)

    def table(self, alias: str, df: DataFrame) -> "RuleSet":
        self.frames.setdefault(alias, (df, {}))
        return self

    def metric(self, alias: str, name: str, expr: Column) -> Column:
        """Register an aggregate over table ``alias``; returns its column in the wide row."""
        self.frames[alias][1][name] = expr
        return F.col(f"{alias}__{name}")

    def add(self, table_name: str, rule: str, criticality: str, metric: Column, passed: Column) -> None:
        self.rules.append(_Rule(table_name, rule, criticality, metric, passed))

    # --- rule kinds -------------------------------------------------------

    def rows(self, alias: str) -> Column:
        return self.metric(alias, "rows", F.count(F.lit(1)))

    def unique(self, table_name: str, alias: str, rule: str, cols: list[str], metric_is_rows: bool = False) -> None:
        """Distinct non-NULL keys equal the row count (a struct key for several columns)."""
        key = F.when(F.col(cols[0]).isNotNull(), row_digest(cols[0])) if len(cols) == 1 else F.struct(*cols)
        distinct = self.metric(alias, f"distinct_{'_'.join(cols)}", F.count_distinct(key))
        rows = self.rows(alias)
        self.add(table_name, rule, ERROR, rows if metric_is_rows else distinct, distinct == rows)

    def violations(self, table_name: str, alias: str, rule: str, violation: Column, criticality: str = ERROR) -> None:
        """Rows breaking a condition (NULL counts as not breaking); passes at 0."""
        v = self.metric(alias, f"v_{rule}", count_where(violation))
        self.add(table_name, rule, criticality, v, v == 0)

    def row_count(self, table_name: str, alias: str, rule: str, exactly: int | None = None) -> None:
        rows = self.rows(alias)
        self.add(table_name, rule, ERROR, rows, rows == exactly if exactly is not None else rows > 0)

    def equal_counts(self, table_name: str, rule: str, alias: str, other: Column) -> None:
        rows = self.rows(alias)
        self.add(table_name, rule, ERROR, rows, rows == other)

    def equal_values(self, table_name: str, rule: str, metric: Column, other: Column) -> None:
        self.add(table_name, rule, ERROR, metric, metric == other)

    # --- evaluation -------------------------------------------------------

    def wide_row(self) -> DataFrame:
        return metrics_row(self.frames)

    def evaluate(self, at: dt.datetime | None = None) -> DataFrame:
        """One outcome row per rule, stamped with the run time ``at``."""
        at = at or run_time()
        outcomes = [
            F.struct(
                F.lit(r.table_name).alias("table_name"), F.lit(r.rule).alias("rule"),
                F.lit(r.criticality).alias("criticality"), r.metric.cast("bigint").alias("metric_value"),
                r.passed.alias("passed"), F.lit(at).cast("timestamp").alias("checked_at"),
            )
            for r in self.rules
        ]
        return self.wide_row().select(F.inline(F.array(*outcomes)))


def packed_digest(key: Column) -> Column:
    """A text as bytes that differ wherever texts do; a SHA-256 digest in lower-case hex takes half its letters."""
    return F.when(key.rlike("^[0-9a-f]{64}\\z"), F.unhex(key)).otherwise(F.concat(F.encode(key, "utf-8"), F.encode(key, "utf-8"), F.lit(b"=")))


def unpacked_digest(packed: Column) -> Column:
    """The text that :func:`packed_digest` packed: only digests take 32 bytes, as other texts take an odd number."""
    text = F.decode(F.substring(packed, F.lit(1), F.floor(F.length(packed) / 2).cast("int")), "utf-8")
    return F.when(F.length(packed) == 32, F.lower(F.hex(packed))).otherwise(text)


def metrics_row(frames: dict[str, tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """One row holding every metric of every frame, named ``alias__metric``.

    Each frame is aggregated once; the one-row results are stacked as
    (metric, value) pairs and folded with a single global aggregate, so no
    cross join is needed. NULL aggregates (sums over empty input) become 0.
    """
    longs = []
    for alias, (df, metrics) in frames.items():
        names = list(metrics)
        one = df.agg(*[F.coalesce(metrics[n].cast("bigint"), F.lit(0)).alias(n) for n in names])
        pairs = [F.struct(F.lit(f"{alias}__{n}").alias("metric"), F.col(n).alias("value")) for n in names]
        longs.append(one.select(F.inline(F.array(*pairs))))
    stacked = longs[0]
    for part in longs[1:]:
        stacked = stacked.unionByName(part)
    keys = [f"{a}__{n}" for a, (_, ms) in frames.items() for n in ms]
    return stacked.agg(*[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(k) for k in keys])


def run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def gate(outcomes: DataFrame) -> DataFrame:
    """Failed error rules: passed false or NULL. Empty means safe to promote."""
    return outcomes.where((F.col("criticality") == ERROR) & ~F.coalesce(F.col("passed"), F.lit(False)))


def review_order() -> list[Column]:
    """Failures first (NULL first), warn before error, then table and rule."""
    return [
        F.col("passed").asc_nulls_first(), F.col("criticality").desc(), F.col("table_name").asc(),
        F.col("rule").asc(),
    ]


def review(outcomes: DataFrame, by: str | None = None) -> DataFrame:
    """Outcomes numbered in review order (per ``by`` group when given).

    The input is one row per rule, a bounded set, so the numbering window is cheap.
    """
    w = Window.partitionBy(by).orderBy(*review_order()) if by else Window.orderBy(*review_order())
    return outcomes.withColumn("position", F.row_number().over(w))
