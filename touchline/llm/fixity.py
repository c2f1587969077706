"""Fixity audit of archive replicas with Merkle trees over record ranges.

A record's hash is a leaf. Each level above joins ranges of ``FANOUT`` consecutive
positions into one hash, up to a single root. Replicas with equal roots are equal; where
they differ, only the children of differing ranges are looked at, level by level, until the
damaged records are named. Hashes are checkpointed, so records are read once, and what
moves between tasks is one short hash for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FANOUT = 64


def leaves(records: DataFrame, position: str, content: list[str]) -> DataFrame:
    """(``node``, ``digest``) for each position: a hash over the record's columns, nulls told from empty ones.

    Records that share a position count together: how often each occurs goes into the hash.
    Rows without a position are taken to stand at -1.
    """
    sizes = [F.coalesce(F.length(c), F.lit(-1)).cast("string") for c in content]
    record = F.sha2(F.concat_ws("\n", *sizes, *[F.col(c).cast("string") for c in content]), 256)
    each = records.select(F.coalesce(F.col(position).cast("long"), F.lit(-1)).alias("node"), record.alias("record"))
    counted = each.groupBy("node", "record").count()
    return _join_hashes(counted.select("node", F.struct("record", "count").alias("part")))


def _join_hashes(parts: DataFrame) -> DataFrame:
    return parts.groupBy("node").agg(F.sha2(F.to_json(F.sort_array(F.collect_list("part"))), 256).alias("digest"))


def tree(leaf_hashes: DataFrame, height: int) -> list[DataFrame]:
    """The tree's levels, leaves first. Each node covers ``FANOUT`` times the positions of those below."""
    levels = [leaf_hashes.checkpoint()]
    for _ in range(height):
        parts = levels[-1].select(F.floor(F.col("node") / FANOUT).alias("node"), F.struct("node", "digest").alias("part"))
        levels.append(_join_hashes(parts).checkpoint())
    return levels


def audit(original: DataFrame, replica: DataFrame, position: str, content: list[str]) -> DataFrame:
    """Records in which the replica differs: ``position``, ``status``, ``original_sha256``, ``replica_sha256``.

    ``status`` is ``changed``, ``missing`` (not in the replica) or ``extra`` (only there). Equal
    replicas, empty ones included, give no rows.
    """
    sides = [leaves(x, position, content) for x in (original, replica)]
    highest = max(x.agg(F.max(F.col(position).cast("long"))).first()[0] or 0 for x in (original, replica))
    height = 1
    while FANOUT**height <= highest:
        height += 1
    trees = [tree(x, height) for x in sides]
    suspect = None
    for a, b in zip(*map(reversed, trees)):
        a, b = (x if suspect is None else x.join(suspect, F.floor(x["node"] / FANOUT) == suspect["parent"], "left_semi") for x in (a, b))
        a, b = a.withColumnRenamed("digest", "original_sha256"), b.withColumnRenamed("digest", "replica_sha256")
        differing = a.join(b, "node", "full").where(~F.col("original_sha256").eqNullSafe(F.col("replica_sha256"))).checkpoint()
        suspect = differing.select(F.col("node").alias("parent"))
    status = F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("original_sha256").isNull(), "extra").otherwise("changed")
    return differing.select(F.col("node").alias(position), status.alias("status"), "original_sha256", "replica_sha256")
