"""Tables: numbered states in Spark's catalog, keyed merges, deletions and table documentation.

A :class:`Lakehouse` maps each layer (bronze, silver, gold) to a database. A table is a view that
shows one of its numbered states, and each state is a Parquet table of its own. The view moves on
only once the next state is written in full: a write that fails midway leaves the old rows in
place, and repeating it completes the update. Earlier states stay readable by number until they
are forgotten. Writers are assumed to take turns.

* :meth:`Lakehouse.merge_sync` (update matched, insert new, delete missing): after such a merge
  the target equals the source, so the source is written as the next state.
* :meth:`Lakehouse.merge_upsert` (update matched, insert new, keep the rest) writes the rows of both.
* :meth:`Lakehouse.delete_where` leaves out the rows that match a condition.

A table kept in parts (:meth:`Lakehouse.keep_in_parts`) places every row by the hash of its key.
Its next state takes over the folders of all parts that a change does not touch
(:meth:`Lakehouse.change`), so changing a few keys rewrites only the parts that hold them.

A table that only grows (:meth:`Lakehouse.append`) keeps each batch as a part of its own.

A derived table may remember the state of its source that it was worked out from. What changed
since (:meth:`Lakehouse.changes_between`) is read from the parts that the two states don't share.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.expressions import row_digest
from touchline.operators.names import broadcast_if_small
from touchline.operators.quality import packed_digest, unpacked_digest
from touchline.schemas import TableSpec
from touchline.session import checkpoint_root, run_folder, run_prefix

PART = "_part"
#: In place of a number of parts: every appended batch is one. So many are kept before they are written together.
BY_BATCH, MOST_BATCHES = -1, 400
#: So many 64-bit digests of differing rows, some 60 MB, are sent to every task; more are joined by shuffling.
MOST_DIGESTS = 2_000_000


@dataclass
class Lakehouse:
    spark: SparkSession
    root: str
    prefix: str = ""
    _written: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Lakehouse":
        """A private lakehouse for one run: fresh folder, unique database names."""
        return cls(spark, run_folder(spark, name), run_prefix())

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, spec: TableSpec, state: int | None = None) -> str:
        name = spec.name if state is None else f"{spec.name}__{state:05d}"
        return f"`{self.database(spec.layer)}`.`{name}`"

    def location(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def ensure_database(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def exists(self, spec: TableSpec) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(spec.layer)}.{spec.name}")

    def ensure_table(self, spec: TableSpec) -> bool:
        """Create the typed, documented table, without rows, if it is missing; True when created."""
        self.ensure_database(spec.layer)
        if self.exists(spec):
            return False
        self._show(spec, {f"{self.location(spec)}/empty": None})
        return True

    # --- States -----------------------------------------------------------

    def states(self, spec: TableSpec) -> list[int]:
        """Numbers of the states that can be read, oldest first."""
        if not self.spark.catalog.databaseExists(self.database(spec.layer)):
            return []
        found = self.spark.sql(f"SHOW TABLES IN `{self.database(spec.layer)}` LIKE '{spec.name}__*'").collect()
        return sorted(int(r["tableName"].removeprefix(f"{spec.name}__")) for r in found)

    def current_state(self, spec: TableSpec) -> int:
        """Number of the state that readers see."""
        return int(self._property(self.qualified(spec), "state"))

    def _property(self, table: str, name: str) -> str:
        return self.spark.sql(f"SHOW TBLPROPERTIES {table} ('{name}')").first()["value"]

    def _folders(self, spec: TableSpec, state: int) -> dict[str, list[int] | None]:
        """A state's folders, each with the parts that it holds (None: the whole table)."""
        return json.loads(self._property(self.qualified(spec, state), "folders"))

    def source_state(self, spec: TableSpec) -> int | None:
        """The state of its source that a derived table was last worked out from, if it was told."""
        noted = self._property(self.qualified(spec, self.current_state(spec)), "source") if self.exists(spec) else ""
        return int(noted) if noted.isdigit() else None

    def changes_between(self, spec: TableSpec, old: int, new: int) -> DataFrame:
        """Rows that two states differ in, with ``extra``: how many more the new one has. Parts that both share aren't read."""
        homes = [{(f, p) for f, own in self._folders(spec, s).items() for p in own or [None]} for s in (old, new)]
        differing = homes[0] ^ homes[1]
        sides = []
        for state in (old, new):
            rows = self.spark.table(self.qualified(spec, state))
            sides.append((rows.where(F.col(PART).isin(*{p for _, p in differing})) if PART in rows.columns else rows).select(*spec.columns))
        if not differing:
            return sides[0].limit(0).withColumn("extra", F.lit(0).cast("long"))
        checkpoint_root(self.spark)
        return row_differences(*_unlike_rows(*sides)).checkpoint()

    def _show(self, spec: TableSpec, folders: dict[str, list[int] | None], parts: int = 0, source: int | None = None) -> None:
        """Register these folders as the next state, and let readers see it."""
        state = max(self.states(spec), default=-1) + 1
        table, whole = self.qualified(spec, state), next(iter(folders), f"{self.location(spec)}/empty")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
        properties = f"TBLPROPERTIES ('folders' = {_quote(json.dumps(folders))}, 'parts' = '{parts}', 'source' = '{source}')"
        if parts:
            self.spark.sql(f"CREATE TABLE {table} ({columns}, {PART} int) USING parquet PARTITIONED BY ({PART}) LOCATION '{whole}' {properties}")
            places = " ".join(f"PARTITION ({PART} = {p}) LOCATION '{folder}/{PART}={p}'" for folder, own in folders.items() for p in own)
            if places:
                self.spark.sql(f"ALTER TABLE {table} ADD {places}")
        else:
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{whole}' {properties}")
        described = ", ".join(
            f"`{f.name}`" + (f" COMMENT {_quote(f.metadata['comment'])}" if f.metadata.get("comment") else "") for f in spec.schema.fields
        )
        # The condition lets Spark list the parts' files when it plans, so that it knows the table's size.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(spec)} ({described}) COMMENT {_quote(spec.comment)} TBLPROPERTIES ('state' = '{state}') "
            f"AS SELECT {', '.join(f'`{c}`' for c in spec.columns)} FROM {table}" + (f" WHERE {PART} >= 0" if parts else "")
        )

    def read(self, spec: TableSpec, state: int | None = None) -> DataFrame:
        """The table's rows as readers see them now, or as an earlier state had them."""
        return self.spark.table(self.qualified(spec, state)).select(*spec.columns)

    def forget_states(self, spec: TableSpec, keep: int = 1) -> list[str]:
        """Forget all states but the latest ``keep``, and delete the files that only they used.

        Only folders that this object wrote are deleted. Those of earlier runs are returned,
        for the storage's own rules or its owner to remove.
        """
        states = self.states(spec)
        old = [s for s in states[: len(states) - keep] if s != self.current_state(spec)]
        unused = set().union(*[self._folders(spec, s) for s in old]) - set().union(*[self._folders(spec, s) for s in states if s not in old])
        for state in old:
            self.spark.sql(f"DROP TABLE {self.qualified(spec, state)}")
        earlier_runs = unused - self._written
        for folder in unused & self._written:
            self._remove(folder)
        return sorted(f for f in earlier_runs if not f.endswith("/empty"))

    def _remove(self, folder: str) -> None:
        """Delete a folder that this object wrote."""
        self._written.remove(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, spec: TableSpec, df: DataFrame, by_part: bool = False, gather: bool = True) -> str:
        """Write rows to a folder of their own; what a failed write leaves is removed."""
        folder = f"{self.location(spec)}/{uuid.uuid4().hex[:12]}"
        self._written.add(folder)
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], *([PART] if by_part else []))
        if by_part and gather:
            rows = rows.repartition(PART).sortWithinPartitions(PART, *spec.keys)
        # Keys are hex digests, which zstd stores in half the room that snappy takes.
        writer = rows.write.option("compression", "zstd")
        try:
            (writer.partitionBy(PART) if by_part else writer).parquet(folder)
        except Exception:
            self._remove(folder)
            raise
        return folder

    # --- Whole tables -----------------------------------------------------

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace the table's rows, keeping its declared schema and comments."""
        self.ensure_database(spec.layer)
        self._show(spec, {self._write(spec, df): None})

    def replace_table(self, spec: TableSpec, df: DataFrame) -> int:
        """Rebuild a table from a query (the name map); returns its row count."""
        self.overwrite(spec, df)
        return self.read(spec).count()

    def merge_sync(self, spec: TableSpec, source: DataFrame) -> int:
        """Update matched keys, insert new ones, delete keys missing from the source.

        The resulting state equals the source row for row (repeated keys
        included), so it is written directly. Returns the row count after
        the merge.
        """
        self.overwrite(spec, source)
        return self.read(spec).count()

    def merge_upsert(self, spec: TableSpec, source: DataFrame, keys: list[str] | None = None) -> int:
        """Update matched rows, insert new ones, keep target rows the source lacks.

        Keys compare with plain equality, so a NULL key never matches: such a
        target row is kept and such a source row is inserted.
        """
        keys = list(keys or spec.keys)
        self.ensure_table(spec)
        target = self.read(spec)
        self.overwrite(spec, upsert_state(target, source.select(*spec.columns), keys))
        return self.read(spec).count()

    def delete_where(self, spec: TableSpec, condition: F.Column) -> int:
        """Delete the rows for which ``condition`` is true; returns how many. Without any, the state stays."""
        state = self.current_state(spec)
        parts = int(self._property(self.qualified(spec, state), "parts"))
        rows, hit = self.spark.table(self.qualified(spec, state)), F.coalesce(condition, F.lit(False))
        if not parts:
            deleted = rows.where(hit).count()
            if deleted:
                self.overwrite(spec, rows.where(~hit))
            return deleted
        touched = {r[PART]: r["count"] for r in rows.where(hit).groupBy(PART).count().collect()}
        if touched:
            batch = self.source_state(spec) if parts == BY_BATCH else None
            self._rewrite_parts(spec, state, rows.where(F.col(PART).isin(*touched) & ~hit), set(touched), batch)
        return sum(touched.values())

    # --- Tables kept in parts ---------------------------------------------

    def _placed(self, spec: TableSpec, df: DataFrame, parts: int) -> DataFrame:
        keys = [F.col(f.name).cast(f.dataType) for f in spec.schema.fields if f.name in spec.keys]
        return df.withColumn(PART, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))

    def _held(self, spec: TableSpec, folder: str) -> list[int]:
        """The parts that a folder just written has rows of."""
        files = self.spark.read.schema(spec.schema).parquet(folder).inputFiles()
        return sorted({int(f.split(f"/{PART}=")[1].split("/")[0]) for f in files if f"/{PART}=" in f})

    def keep_in_parts(self, spec: TableSpec, df: DataFrame, parts: int = 64, source: int | None = None) -> None:
        """Replace the table's rows and place each by the hash of its key in one of ``parts`` (at most some 800).

        ``source``: the state of another table that these rows are worked out from.
        """
        self.ensure_database(spec.layer)
        folder = self._write(spec, self._placed(spec, df, parts), by_part=True)
        self._show(spec, {folder: self._held(spec, folder)}, parts, source)

    def append(self, spec: TableSpec, rows: DataFrame, batch: int) -> bool:
        """Add a numbered batch of rows, and write nothing else; False if it, or a later one, was added before.

        Batches come in order, so a batch repeated after a failure adds nothing.
        """
        self.ensure_table(spec)
        added = self.source_state(spec)
        if added is not None and batch <= added:
            return False
        state = self.current_state(spec)
        growing = int(self._property(self.qualified(spec, state), "parts")) == BY_BATCH
        folders = self._folders(spec, state) if growing else {}
        number = 1 + max((p for own in folders.values() for p in own), default=-1)
        if not growing or len(folders) >= MOST_BATCHES:
            rows, folders = self.read(spec, state).unionByName(rows.select(*spec.columns)), {}
        folder = self._write(spec, rows.withColumn(PART, F.lit(number)), by_part=True, gather=False)
        self._show(spec, folders | {folder: held for held in [self._held(spec, folder)] if held}, BY_BATCH, batch)
        return True

    def change(self, spec: TableSpec, rows: DataFrame | None = None, gone: DataFrame | None = None, source: int | None = None) -> list[int]:
        """Bring a table up to date: ``rows`` replace those with their keys, keys in ``gone`` go.

        A table that isn't kept in parts by key counts as one part.

        Only parts in which some row really changes are written; returns their numbers. Where
        nothing does, as in a repeated update, the state stays. Keys compare with NULL equal to
        NULL. All rows of a key are replaced together, so the source names each key with all its rows.
        """
        checkpoint_root(self.spark)
        state, keys = self.current_state(spec), list(spec.keys)
        parts = max(0, int(self._property(self.qualified(spec, state), "parts")))
        stored = self.spark.table(self.qualified(spec, state))
        if not parts:
            stored = stored.withColumn(PART, F.lit(0))
        given = self._placed(spec, rows if rows is not None else stored.limit(0), parts or 1).select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], PART).checkpoint()
        leaving = self._placed(spec, gone if gone is not None else given.limit(0), parts or 1).select(*keys, PART).checkpoint()
        named = broadcast_if_small(given.select(*keys, PART).union(leaving).distinct().checkpoint())
        same_key = lambda a, b: [a[k].eqNullSafe(b[k]) for k in [PART, *keys]]
        affected = stored.join(named, same_key(stored, named), "left_semi")
        differing = row_differences(_digests(affected, spec.columns, [PART]), _digests(given, spec.columns, [PART])).select(PART).distinct()
        touched = {r[PART] for r in differing.collect()}
        if touched:
            mine = lambda df: df.where(F.col(PART).isin(*touched))
            old = mine(stored)
            kept = old.join(named, same_key(old, named), "left_anti")
            changed = kept.unionByName(mine(given))
            if parts:
                self._rewrite_parts(spec, state, changed, touched, source)
            else:
                self._show(spec, {self._write(spec, changed): None}, source=source)
        elif source is not None:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec, state)} SET TBLPROPERTIES ('source' = '{source}')")
        return sorted(touched)

    def _rewrite_parts(self, spec: TableSpec, state: int, rows: DataFrame, touched: set[int], source: int | None = None) -> None:
        """The next state: these rows for the touched parts, and the other parts' folders as they are."""
        parts = int(self._property(self.qualified(spec, state), "parts"))
        folder = self._write(spec, rows, by_part=True)
        folders = {f: [p for p in own if p not in touched] for f, own in self._folders(spec, state).items()} | {folder: self._held(spec, folder)}
        self._show(spec, {f: own for f, own in folders.items() if own}, parts, source)

    def describe(self, specs: list[TableSpec] | tuple[TableSpec, ...]) -> DataFrame:
        """Table and column comments of the given tables, as rows; tables are named with their layer.

        One row per table (column_name NULL) holding its description, plus one
        row per column that carries a comment.
        """
        rows = []
        for spec in specs:
            if not self.exists(spec):
                continue
            qual = f"{self.database(spec.layer)}.{spec.name}"
            table = self.spark.catalog.getTable(qual)
            rows.append((f"{spec.layer}.{spec.name}", None, table.description))
            for c in self.spark.catalog.listColumns(qual):
                if c.description:
                    rows.append((f"{spec.layer}.{spec.name}", c.name, c.description))
        schema = T.StructType(
            [T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
             T.StructField("comment", T.StringType())]
        )
        return self.spark.createDataFrame(rows, schema)


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that occur more often on one side, NULLs equal, with ``extra``: how much more often in ``after`` (below 0: in ``before``)."""
    sides = before.withColumn("extra", F.lit(-1)).unionByName(after.withColumn("extra", F.lit(1)))
    return sides.groupBy(*before.columns).agg(F.sum("extra").alias("extra")).where("extra != 0")


def _unlike_rows(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of two states without most of those that both have equally often.

    Only digests of all rows are shuffled. As long as those that differ are few, the rows themselves stay where they are.
    """
    told = [df.withColumn("__digest", row_digest(*df.columns)["a"]) for df in (before, after)]
    unlike = row_differences(*[df.select("__digest") for df in told]).select("__digest").checkpoint()
    unlike = broadcast_if_small(unlike, MOST_DIGESTS)
    return tuple(df.join(unlike, "__digest", "left_semi").drop("__digest") for df in told)


def missing_and_surplus(found: DataFrame, finished: DataFrame) -> tuple[int, int]:
    """How many rows of ``finished`` a table lacks, and how many it has that ``finished`` lacks; copies count singly."""
    lacking = F.coalesce(F.sum(F.greatest("extra", F.lit(0))), F.lit(0))
    surplus = F.coalesce(F.sum(F.greatest(-F.col("extra"), F.lit(0))), F.lit(0))
    alike = finished.select(*[F.col(f.name).cast(f.dataType) for f in found.schema.fields])
    return tuple(row_differences(_digests(found, found.columns), _digests(alike, found.columns)).agg(lacking, surplus).first())


def _digests(df: DataFrame, columns: list[str], beside: list[str | F.Column] | tuple = ()) -> DataFrame:
    """A digest of these columns for every row, after the columns ``beside``."""
    return df.select(*beside, row_digest(*columns).alias("__row"))


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present on both sides whose rows differ in some column or in number. Rows are compared by digest."""
    old, new = (_digests(df, before.columns, keys).withColumn("side", F.lit(side)) for df, side in ((before, -1), (after, 1)))
    # Dealt out by key once, for both sums: copies of a row first, then the rows of a key.
    rows = old.unionByName(new).repartition(*keys).groupBy(*keys, "__row").agg(
        F.sum("side").alias("extra"), F.min("side").alias("first"), F.max("side").alias("last"))
    per_key = rows.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max(F.abs("extra")).alias("extra"))
    return per_key.where("first = -1 AND last = 1 AND extra > 0").select(*keys)


def upsert_state(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Next state of an upsert: source rows plus target rows whose key the source lacks."""
    cond = [target[k] == source[k] for k in keys]
    kept = target.join(source.select(*keys), cond, "left_anti")
    return kept.unionByName(source)


def classify_changes(previous: DataFrame, current: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: inserted, deleted, updated, unchanged, or ambiguous (repeated on either side).

    Each side is first reduced to one row per key (a count and, for single
    rows, a digest of the row), so the full outer join never meets a
    repeated key and cannot multiply rows.
    """
    def per_key(df: DataFrame, tag: str) -> DataFrame:
        rows = _digests(df, [c for c in columns if c != key], [packed_digest(F.col(key)).alias(key)])
        a, b = (F.first(f"__row.{half}").alias(f"{tag}_{half}") for half in "ab")
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias(f"{tag}_n"), a, b)

    p, c = per_key(previous, "prev"), per_key(current, "cur")
    j = p.join(c, key, "full")
    change = (
        F.when((F.col("prev_n") > 1) | (F.col("cur_n") > 1), "ambiguous")
        .when(F.col("prev_n").isNull(), "inserted")
        .when(F.col("cur_n").isNull(), "deleted")
        .when((F.col("prev_a") == F.col("cur_a")) & (F.col("prev_b") == F.col("cur_b")), "unchanged")
        .otherwise("updated")
    )
    return j.select(unpacked_digest(F.col(key)).alias(key), change.alias("change"))


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
