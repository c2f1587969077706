"""The trie of conversation prefixes: what conversations share, and what storing shared turns once would save.

A node stands for a distinct sequence of first turns. Its digest is the exclusive or of its
turns' hashes, each taken with the turn's position, so that running digests are window sums and
a parent's digest follows from its child's. Digests are counted by partial aggregation, so a
conversation or an opening that a third of all rows hold costs a row a task.

What adds up over subtrees (leaves, savings) is worked out in node tables: blocks of whole
conversations, each with the digests of its paths in the slots of a minimal perfect hash, and
flat arrays of counts that are added to the parents' slots from the deepest level up. Every
conversation brings only the nodes that it owns as their smallest member, so any split into
blocks gives the same sums, and the blocks' partial sums are added by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import run_folder

#: Rows of one node table; the conversation that exceeds it is still taken whole.
BLOCK_ROWS = 500_000
#: Turns of a conversation that one window runs over; longer ones are put together from such spans.
SPAN = 1024
#: Conversation ids in one piece of the text that is hashed for a node.
IDS_A_PIECE = 1000

NODE = ["hi", "lo"]


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests, checked against the digests in its slots.

    In each round a digest takes a slot if no other falls on its place; the rest go on to the
    next round, with other places.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray):
        self.rounds: list[tuple[np.ndarray, np.ndarray]] = []  # by place: taken; slots before it
        self.hi, self.lo = np.empty_like(hi), np.empty_like(lo)
        used, left = 0, np.arange(len(hi))
        while len(left):
            if len(self.rounds) == 200:
                raise ValueError("digests repeat in the node table")
            place = self._place(hi[left], lo[left], len(self.rounds), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = used + np.cumsum(alone) - 1
            self.rounds.append((alone, slots))
            fits = alone[place]
            self.hi[slots[place[fits]]], self.lo[slots[place[fits]]] = hi[left[fits]], lo[left[fits]]
            used, left = used + int(fits.sum()), left[~fits]

    @staticmethod
    def _place(hi: np.ndarray, lo: np.ndarray, number: int, size: int) -> np.ndarray:
        odd, half = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
        mixed = (hi.view(np.uint64) ^ (lo.view(np.uint64) * odd)) + np.uint64(number + 1)
        for _ in range(2):
            mixed = (mixed ^ (mixed >> half)) * odd
        return ((mixed ^ (mixed >> half)) % np.uint64(size)).astype(np.int64)

    def slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slots of digests, all of which must be in the table."""
        found, left = np.full(len(hi), -1), np.arange(len(hi))
        for number, (alone, slots) in enumerate(self.rounds):
            place = self._place(hi[left], lo[left], number, len(alone))
            fits = alone[place]
            found[left[fits]], left = slots[place[fits]], left[~fits]
        if len(left) or (self.hi[found] != hi).any() or (self.lo[found] != lo).any():
            raise ValueError("a digest is not in the node table")
        return found


def accumulate(rows: dict[str, np.ndarray]) -> list[np.ndarray]:
    """Sums of ``leaves`` and ``saved`` over the subtrees of a block's nodes: hi, lo, leaves, saved.

    A row is a step of some conversation's path, with its node, the node's parent and what the
    conversation adds there; a path's steps are complete up from the root.
    """
    distinct = np.unique(np.rec.fromarrays([rows["hi"], rows["lo"]]))
    table = SlotTable(np.ascontiguousarray(distinct["f0"]), np.ascontiguousarray(distinct["f1"]))
    size, slot, inner = len(distinct), table.slots(rows["hi"], rows["lo"]), rows["depth"] > 0
    parent, depth, sums = np.zeros(size, np.int64), np.zeros(size, np.int64), []
    depth[slot] = rows["depth"]
    parent[slot[inner]] = table.slots(rows["parent_hi"][inner], rows["parent_lo"][inner])
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    for name in ("leaves", "saved"):
        total = np.zeros(size, np.int64)
        np.add.at(total, slot, rows[name])
        for level in levels[:0:-1]:
            np.add.at(total, parent[level], total[level])
        sums.append(total)
    return [table.hi, table.lo, *sums]


def _subtree_sums(steps: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` by node, from all conversations' steps."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held, size = ["hi", "lo", "leaves", "saved"], [], 0

        def summed(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
            block = {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}
            return pa.RecordBatch.from_arrays([pa.array(x) for x in accumulate(block)], names)

        for batch in batches:
            part = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
            if size >= BLOCK_ROWS and len(begins := np.flatnonzero(part["depth"] == 0)):  # a conversation starts here
                yield summed([*held, {c: x[: begins[0]] for c, x in part.items()}])
                held, size, part = [], 0, {c: x[begins[0] :] for c, x in part.items()}
            held.append(part)
            size += len(part["depth"])
        if size:
            yield summed(held)

    columns = steps.select("depth", *NODE, "parent_hi", "parent_lo", "leaves", "saved")
    blocks = columns.mapInArrow(sums, "hi long, lo long, leaves long, saved long")
    return blocks.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _running(rows: DataFrame, key: str, span: Column, order: list[Column], values: dict[str, tuple]) -> DataFrame:
    """Running values along each key, in two levels, so that no window holds more than one span of a key.

    ``values``: by new column, an aggregate function, what it takes, and how two of its results are joined.
    """
    inside = Window.partitionBy(key, "_span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key, "_span")
    part = rows.withColumn("_span", span).select(
        "*", *[f(x).over(inside).alias(n) for n, (f, x, _) in values.items()], *[f(x).over(whole).alias(f"_all_{n}") for n, (f, x, _) in values.items()])
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = part.groupBy(key, "_span").agg(*[F.first(f"_all_{n}").alias(f"_all_{n}") for n in values])
    spans = spans.select(key, "_span", *[F.coalesce(f(f"_all_{n}").over(before), F.lit(0)).alias(f"_before_{n}") for n, (f, *_) in values.items()])
    joined = part.join(spans, [key, "_span"])
    return joined.select(*rows.columns, *[join(F.col(n), F.col(f"_before_{n}")).alias(n) for n, (*_, join) in values.items()])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth, from 0: the node reached, its parent and its last text's bytes."""
    texts = turns.select("conv", "turn", F.octet_length("text").cast("long").alias("bytes"), *[F.xxhash64(F.lit(i), "role", "text").alias(f"t{i}") for i in range(3)])
    span = F.coalesce(F.floor(F.col("turn") / SPAN).cast("long"), F.lit(-(2**62)))
    order = [F.col("turn").asc_nulls_first(), F.col("t0"), F.col("t1")]
    numbered = _running(texts, "conv", span, order, {"depth": (F.sum, F.lit(1), lambda a, b: a + b)})
    hashed = numbered.select("conv", "depth", "bytes", *[F.xxhash64("depth", f"t{i}").alias(f"h{i}") for i in range(3)])
    xor = lambda a, b: a.bitwiseXOR(b)
    running = _running(hashed, "conv", F.floor(F.col("depth") / SPAN), [F.col("depth")], {n: (F.bit_xor, F.col(h), xor) for n, h in (("hi", "h0"), ("lo", "h1"), ("check", "h2"))})
    steps = running.select("conv", "depth", "bytes", *NODE, "check", xor(F.col("hi"), F.col("h0")).alias("parent_hi"), xor(F.col("lo"), F.col("h1")).alias("parent_lo"))
    zero = F.lit(0).cast("long")
    roots = conversations.select("conv", *[zero.alias(c) for c in ("depth", "bytes", *NODE, "check")], *[F.lit(None).cast("long").alias(c) for c in ("parent_hi", "parent_lo")])
    return steps.union(roots)


def _ends(last: DataFrame) -> DataFrame:
    """SHA-256 by node over the ids of the conversations that end there, ascending and comma-joined.

    Ids are sorted over all partitions and joined into pieces; a node's pieces are then hashed one
    after another, without being held together.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hi, lo, conv = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("hi", "lo", "conv"))
            starts = np.flatnonzero((hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])) + 1
            cuts = np.union1d(starts, np.arange(0, len(hi) + IDS_A_PIECE, IDS_A_PIECE).clip(max=len(hi)))
            texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(cuts[:-1])) for c in ("hi", "lo", "conv")] + [pa.array(texts, pa.string())], ["hi", "lo", "conv", "ids"])

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, sha256()
        for batch in batches:
            done = []
            for hi, lo, ids in zip(*(batch.column(c).to_pylist() for c in ("hi", "lo", "ids"))):
                if (hi, lo) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (hi, lo), sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("hi", "lo", "ends_sha256"), x)) for x in done], pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("ends_sha256", pa.string())]))
        if node:
            yield pa.RecordBatch.from_pydict({"hi": [node[0]], "lo": [node[1]], "ends_sha256": [state.hexdigest()]})

    order = [*NODE, "conv"]
    joined = last.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pieces, "hi long, lo long, conv long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(hashes, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    Turns are taken in order of ``turn``, nulls first, ties by what they say. A null role or text
    counts as empty. ``conversations`` may list the ids of conversations without turns, or of all.
    Rows without an id belong to no conversation and are left out. Ids are integers. Columns: the
    smallest id among the conversations that start so, as ``key``; ``depth``; the parent's, as
    ``parent_`` and ``key``; ``n_convs`` that start so; ``n_children``; ``n_leaves``, the subtree's
    nodes without children; ``saved_tokens``, the bytes of text that storing the subtree's turns
    once would save; and ``ends_sha256`` over the ids of the conversations that end here, ascending
    and comma-joined. No conversations give no rows.
    """
    spark = turns.sparkSession
    given = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ids = given.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    folder = run_folder(spark, "prefixes")
    _paths(given, ids.distinct()).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    once = lambda c: F.when(F.min(c).eqNullSafe(F.max(c)), F.min(c)).otherwise(F.raise_error(F.lit("two prefixes have the same digest")))
    paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), once("check").alias("check"),
        *[once(c).alias(c) for c in ("depth", "bytes", "parent_hi", "parent_lo")],
    ).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parent = [F.col(f"parent_{c}").alias(c) for c in NODE]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, NODE, "left").fillna(0, ["n_children"])

    # Below the first turn that a conversation has to itself, nothing is shared: one leaf and no savings.
    alone = F.col("n_convs") == 1
    adds = counted.select("conv", "depth", (alone | (F.col("n_children") == 0)).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    reach = nodes.groupBy("conv").agg(F.coalesce(F.min(F.when(alone, F.col("depth"))), F.max("depth")).alias("reach"))
    steps = paths.join(reach, "conv").where("depth <= reach").join(adds, ["conv", "depth"], "left").fillna(0, ["leaves", "saved", "parent_hi", "parent_lo"])
    sums = _subtree_sums(steps.repartition("conv").sortWithinPartitions("conv", "depth"))

    last = paths.groupBy("conv").agg(F.max(F.struct("depth", *NODE)).alias("last")).select("conv", "last.*")
    owners = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv").alias("parent_conv"))
    all_of = counted.join(sums, NODE, "left").join(_ends(last), NODE, "left").join(owners, ["parent_hi", "parent_lo"], "left")
    return all_of.select(
        F.col("conv").alias(key), "depth", F.col("parent_conv").alias(f"parent_{key}"), "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
