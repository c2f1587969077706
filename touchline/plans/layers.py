"""Silver and Gold frames for reports: the stored tables, or frames derived from one raw folder.

With a :class:`~touchline.operators.tables.Lakehouse`, reports read its stored tables and no raw
file, apart from raw tables that a report is about. Without one, they derive what they need. The name map, which
every clean table joins several times, is checkpointed once to the shared
checkpoint folder so that each plan reads it instead of re-aggregating all
eight raw name columns per join.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas as S
from touchline.operators.names import broadcast_if_small, build_name_map
from touchline.operators.tables import Lakehouse
from touchline.plans.gold import (
    build_participants,
    build_team_editions,
    build_team_stats,
    build_world_cup_fact,
)
from touchline.plans.silver import build_silver_goals, build_silver_matches, build_silver_roster
from touchline.session import checkpoint_root
from touchline.sources.bronze import Bronze


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str | None = None, lakehouse: Lakehouse | None = None, bronze: Bronze | None = None):
        self.spark = spark
        self.lakehouse = lakehouse
        self.bronze = bronze or Bronze(spark, source_dir)

    @cached_property
    def name_map(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.NAME_MAP)
        checkpoint_root(self.spark)
        b = self.bronze
        return broadcast_if_small(build_name_map(b.results, b.goalscorers, b.shootouts).checkpoint(eager=True))

    @cached_property
    def silver_matches(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.SILVER_MATCHES)
        b = self.bronze
        return build_silver_matches(b.results, self.name_map, b.shootouts, b.former_names)

    @cached_property
    def silver_goals(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.SILVER_GOALS)
        return build_silver_goals(self.bronze.goalscorers, self.name_map, self.bronze.former_names)

    @cached_property
    def roster(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.SILVER_ROSTER)
        return build_silver_roster(self.bronze.wc2026_fixture)

    @cached_property
    def world_cup_fact(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.WORLD_CUP_FACT)
        return build_world_cup_fact(self.silver_matches)

    @cached_property
    def team_stats(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.TEAM_STATS)
        return build_team_stats(self.silver_matches)

    @cached_property
    def participants(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.PARTICIPANTS)
        return build_participants(self.roster, self.team_stats)

    @cached_property
    def team_editions(self) -> DataFrame:
        if self.lakehouse:
            return self.lakehouse.read(S.TEAM_EDITIONS)
        return build_team_editions(self.world_cup_fact)
