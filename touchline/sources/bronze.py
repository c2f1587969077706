"""Bronze sources: the five raw tables with declared schemas.

Raw files are read with their declared schema after the file's own schema has
been checked against it, so a source that changed shape fails the job with its
name instead of silently producing NULL columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, B, L = T.StringType(), T.DateType(), T.BooleanType(), T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "results": _schema(
        ("date", S), ("home_team", S), ("away_team", S), ("home_score", S), ("away_score", S),
        ("tournament", S), ("city", S), ("country", S), ("neutral", S),
    ),
    "goalscorers": _schema(
        ("date", D), ("home_team", S), ("away_team", S), ("team", S), ("scorer", S),
        ("minute", S), ("own_goal", B), ("penalty", B),
    ),
    "shootouts": _schema(("date", D), ("home_team", S), ("away_team", S), ("winner", S), ("first_shooter", S)),
    "former_names": _schema(("current", S), ("former", S), ("start_date", D), ("end_date", D)),
    "wc2026_fixture": _schema(("team", S), ("group", S), ("confederation", S), ("fifa_ranking", L), ("is_host", B)),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

#: The log behind ``results``: every report of a match under its arrival number.
BRONZE_SCHEMAS["result_reports"] = T.StructType([T.StructField("report_id", L, True), *BRONZE_SCHEMAS["results"].fields])


class SourceSchemaError(ValueError):
    """A raw source whose columns or types differ from its declared schema."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def validate_schema(name: str, actual: T.StructType) -> None:
    declared = BRONZE_SCHEMAS[name]
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SourceSchemaError(
            f"source {name!r} does not match its declared schema: "
            f"expected {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )


def read_source(spark: SparkSession, source_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (checked against the file first)."""
    path = source_path(source_dir, name)
    if validate:
        validate_schema(name, spark.read.parquet(path).schema)
    return spark.read.schema(BRONZE_SCHEMAS[name]).parquet(path)


@dataclass
class Bronze:
    """The five raw tables as DataFrames, read lazily from one folder."""

    spark: SparkSession
    source_dir: str
    validate: bool = True
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name, self.validate)
        return self._cache[name]

    @property
    def results(self) -> DataFrame:
        return self.table("results")

    @property
    def result_reports(self) -> DataFrame:
        return self.table("result_reports")

    @property
    def goalscorers(self) -> DataFrame:
        return self.table("goalscorers")

    @property
    def shootouts(self) -> DataFrame:
        return self.table("shootouts")

    @property
    def former_names(self) -> DataFrame:
        return self.table("former_names")

    @property
    def wc2026_fixture(self) -> DataFrame:
        return self.table("wc2026_fixture")

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Bronze":
        """Wrap already-built DataFrames (for example streamed batches or test rows)."""
        b = cls(spark, "", validate=False)
        b._cache.update(frames)
        return b
