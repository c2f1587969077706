"""Stored layers: build, check, gate and promote.

:class:`Warehouse` writes every Silver and Gold table into a
:class:`~touchline.operators.tables.Lakehouse`. Each build reads the stored
tables of the layer below (never an in-memory chain), so a stop at any point
is recovered by running again: every step is a full recomputation from its
stored inputs, and the merges converge to the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas as S
from touchline.operators.names import build_name_map
from touchline.operators.quality import gate, run_time
from touchline.operators.tables import Lakehouse
from touchline.plans.gold import (
    build_match_fact,
    build_participants,
    build_team_editions,
    build_team_stats,
    build_world_cup_fact,
)
from touchline.plans.quality import gold_suite, silver_suite
from touchline.sources.bronze import BRONZE_SCHEMAS, BRONZE_TABLES, Bronze, read_source

REPORT = S.spec(
    "silver", "_refresh_report", ("table_name",),
    "Outcome of the latest refresh: which tables it wrote and their row counts.",
    [("table_name", "string", "Layer-qualified table name."),
     ("written", "boolean", "Whether this run wrote the table."),
     ("row_count", "bigint", "Rows after the run; NULL when not written.")],
)

REFRESH_ORDER = (
    S.NAME_MAP, S.SILVER_MATCHES, S.SILVER_GOALS, S.SILVER_ROSTER, S.SILVER_DQ,
    S.MATCH_FACT, S.WORLD_CUP_FACT, S.TEAM_STATS, S.PARTICIPANTS, S.TEAM_EDITIONS, S.GOLD_DQ,
)

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("written", T.BooleanType()),
     T.StructField("row_count", T.LongType())]
)


class PromotionBlocked(RuntimeError):
    """A quality gate failed; the report of the run is attached."""

    def __init__(self, layer: str, failures: list, report: DataFrame):
        super().__init__(f"{layer} gate failed on {len(failures)} error rule(s): {failures}")
        self.layer, self.failures, self.report = layer, failures, report


def layer_name(spec: S.TableSpec) -> str:
    return f"{spec.layer}.{spec.name}"


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str | None, lakehouse: Lakehouse,
                 bronze: Bronze | None = None):
        self.spark = spark
        self.bronze = bronze or Bronze(spark, source_dir)
        self.lh = lakehouse

    def read(self, spec: S.TableSpec) -> DataFrame:
        return self.lh.read(spec)

    # --- Bronze -----------------------------------------------------------

    def load_bronze(self, source_dir: str) -> DataFrame:
        """Land the five raw sources unchanged (schemas checked) as Bronze tables."""
        rows = []
        for name in BRONZE_TABLES:
            df = read_source(self.spark, source_dir, name)
            spec = S.TableSpec("bronze", name, BRONZE_SCHEMAS[name], (), f"Raw {name} as delivered by the source.")
            rows.append((name, self.lh.merge_sync(spec, df)))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # --- Silver -----------------------------------------------------------

    def build_name_map(self) -> int:
        b = self.bronze
        return self.lh.replace_table(S.NAME_MAP, build_name_map(b.results, b.goalscorers, b.shootouts))

    def build_silver_matches(self) -> int:
        b = self.bronze
        df = build_silver_matches(b.results, self.read(S.NAME_MAP), b.shootouts, b.former_names)
        return self.lh.merge_sync(S.SILVER_MATCHES, df)

    def build_silver_goals(self) -> int:
        b = self.bronze
        return self.lh.merge_sync(S.SILVER_GOALS, build_silver_goals(b.goalscorers, self.read(S.NAME_MAP), b.former_names))

    def build_silver_roster(self) -> int:
        return self.lh.merge_sync(S.SILVER_ROSTER, build_silver_roster(self.bronze.wc2026_fixture))

    def silver_checks(self, at: dt.datetime | None = None) -> DataFrame:
        """Evaluate the Silver rules and upsert the outcomes; returns this run's outcomes."""
        outcomes = silver_suite(
            self.read(S.SILVER_MATCHES), self.read(S.SILVER_GOALS), self.read(S.SILVER_ROSTER),
            self.bronze.results, at,
        )
        self.lh.merge_upsert(S.SILVER_DQ, outcomes)
        return outcomes

    # --- Gold -------------------------------------------------------------

    def build_match_fact(self) -> int:
        return self.lh.merge_sync(S.MATCH_FACT, build_match_fact(self.read(S.SILVER_MATCHES)))

    def build_world_cup_fact(self) -> int:
        return self.lh.merge_sync(S.WORLD_CUP_FACT, build_world_cup_fact(self.read(S.SILVER_MATCHES)))

    def build_team_stats(self) -> int:
        return self.lh.merge_sync(S.TEAM_STATS, build_team_stats(self.read(S.SILVER_MATCHES)))

    def build_participants(self) -> int:
        return self.lh.merge_sync(
            S.PARTICIPANTS, build_participants(self.read(S.SILVER_ROSTER), self.read(S.TEAM_STATS))
        )

    def build_team_editions(self) -> int:
        return self.lh.merge_sync(S.TEAM_EDITIONS, build_team_editions(self.read(S.WORLD_CUP_FACT)))

    def gold_checks(self, at: dt.datetime | None = None) -> DataFrame:
        outcomes = gold_suite(
            self.read(S.MATCH_FACT), self.read(S.WORLD_CUP_FACT), self.read(S.TEAM_STATS),
            self.read(S.PARTICIPANTS), self.read(S.TEAM_EDITIONS), self.read(S.SILVER_MATCHES), at,
        )
        self.lh.merge_upsert(S.GOLD_DQ, outcomes)
        return outcomes

    def layer_gate(self, spec: S.TableSpec) -> list:
        """Failed error rules of a layer, as recorded in its results table."""
        return [tuple(r) for r in gate(self.read(spec)).select("table_name", "rule", "metric_value").collect()]

    # --- Entry point ------------------------------------------------------

    def build_silver(self) -> dict:
        return {
            layer_name(S.NAME_MAP): self.build_name_map(),
            layer_name(S.SILVER_MATCHES): self.build_silver_matches(),
            layer_name(S.SILVER_GOALS): self.build_silver_goals(),
            layer_name(S.SILVER_ROSTER): self.build_silver_roster(),
        }

    def build_gold(self) -> dict:
        return {
            layer_name(S.MATCH_FACT): self.build_match_fact(),
            layer_name(S.WORLD_CUP_FACT): self.build_world_cup_fact(),
            layer_name(S.TEAM_STATS): self.build_team_stats(),
            layer_name(S.PARTICIPANTS): self.build_participants(),
            layer_name(S.TEAM_EDITIONS): self.build_team_editions(),
        }

    def refresh(self, at: dt.datetime | None = None, fail_on_gate: bool = True) -> DataFrame:
        """Silver, its checks and gate, then Gold, its checks and gate.

        Returns one row per table (table_name, written, row_count). When a gate
        fails, the report is still written and later layers are left
        untouched; then :class:`PromotionBlocked` is raised, or, with
        ``fail_on_gate=False``, the report is returned (a scheduler reads the
        blocked layer from its ``written`` column).
        """
        at = at or run_time()
        counts = self.build_silver()
        self.silver_checks(at)
        counts[layer_name(S.SILVER_DQ)] = self.read(S.SILVER_DQ).count()
        failed = self.layer_gate(S.SILVER_DQ)
        if failed:
            report = self._report(counts)
            if fail_on_gate:
                raise PromotionBlocked("silver", failed, report)
            return report
        counts.update(self.build_gold())
        self.gold_checks(at)
        counts[layer_name(S.GOLD_DQ)] = self.read(S.GOLD_DQ).count()
        failed = self.layer_gate(S.GOLD_DQ)
        report = self._report(counts)
        if failed and fail_on_gate:
            raise PromotionBlocked("gold", failed, report)
        return report

    def _report(self, counts: dict) -> DataFrame:
        rows = [
            (layer_name(s), layer_name(s) in counts, counts.get(layer_name(s))) for s in REFRESH_ORDER
        ]
        self.lh.merge_sync(REPORT, self.spark.createDataFrame(rows, REPORT_SCHEMA))
        return self.read(REPORT).withColumn("__order", F.array_position(
            F.array(*[F.lit(layer_name(s)) for s in REFRESH_ORDER]), F.col("table_name"))
        ).orderBy("__order").drop("__order")
