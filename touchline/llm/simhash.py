"""Near-duplicate groups by SimHash fingerprints, joined through their segments' bit counts.

A fingerprint's 64 bits are cut into segments, and each segment is mapped to the number of
its set bits. The Manhattan distance of two such vectors never exceeds the number of bits
in which the fingerprints differ, so near fingerprints lie near in this small grid. The
range join over the grid follows from that bound: the segments form ``radius + GROUPED``
groups, and if the vectors are at most ``radius`` apart, at least ``GROUPED`` groups agree
in all counts. Fingerprints that share such a cell are candidates; those within the
Manhattan distance are then compared bit by bit.

Equal fingerprints are joined to one row before all this. A cell returns a spanning forest
of its links rather than all pairs: groups stay whole, and output stays in proportion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.links import components

#: Bits of a segment. Smaller segments make a closer bound and more counts to compare.
SEGMENT_BITS = 2
#: Groups of segments that a cell is made of.
GROUPED = 3
#: Candidates of one cell compared in one step.
BLOCK_ROWS = 200_000


def fingerprint_words(words: list[bytes], shingle: int, seed: int = 42) -> int:
    """The bits set in over half of the shingles' hashes; zero without words."""
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())], ">u8")
    bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """64-bit SimHash of a text column over shingles of white-space separated words, as a long.

    A-Z count as lower case. A text with fewer words is one shingle; without words, or if
    null, its fingerprint is zero.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [fingerprint_words((x.as_py() or "").encode("utf-8", "replace").lower().split(), shingle) for x in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def segment_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Set bits of each segment, one row a fingerprint."""
    bits = np.unpackbits(fingerprints.astype(">u8").view(np.uint8)).reshape(-1, 64 // SEGMENT_BITS, SEGMENT_BITS)
    return bits.sum(axis=2, dtype=np.int8)


def _cells(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Each fingerprint's cells, one column for every choice of groups."""
    counts = segment_counts(fingerprints).astype(np.uint64)
    groups = []
    for part in np.array_split(np.arange(counts.shape[1]), radius + GROUPED):
        code = np.zeros(len(counts), np.uint64)
        for segment in part:
            code = code * np.uint64(SEGMENT_BITS + 1) + counts[:, segment]
        groups.append(code)
    cells = []
    for number, chosen in enumerate(combinations(groups, GROUPED)):
        cell = np.full(len(counts), number, np.uint64)
        for code in chosen:
            cell = cell * np.uint64((SEGMENT_BITS + 1) ** 8) + code
        cells.append(cell)
    return np.stack(cells, axis=1).view(np.int64)


def _spanning_links(cell: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` bits in a cell, without redundant ones. Sorted by cell."""
    n = len(cell)
    counts, root = segment_counts(bits), np.arange(n)
    left, right = [], []
    at, apart = np.arange(n), 1

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    while True:
        at = at[at + apart < n]
        at = at[cell[at] == cell[at + apart]]
        if not len(at):
            return np.array(left, np.int64), np.array(right, np.int64)
        open_pairs = at[root[at] != root[at + apart]]
        near = open_pairs[np.abs(counts[open_pairs] - counts[open_pairs + apart]).sum(axis=1) <= radius]
        near = near[np.bitwise_count(bits[near] ^ bits[near + apart]) <= radius]
        for i in near.tolist():
            a, b = find(i), find(i + apart)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + apart)
        if len(near):
            root = root[root]
        apart += 1


def link(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ids whose fingerprints differ in at most ``radius`` bits.

    ``fingerprints`` has ``id`` and ``bits``, each fingerprint once.
    """

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for given in batches:
            for at in range(0, given.num_rows, 10_000):
                batch = given.slice(at, 10_000)
                bits = batch.column("bits").to_numpy(zero_copy_only=False)
                cells = _cells(bits.view(np.uint64), radius)
                each = np.repeat(np.arange(len(bits)), cells.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), batch.column("id").take(pa.array(each)), pa.array(bits[each])], ["cell", "id", "bits"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of what is held waits for the next batch."""
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            ids = table.column("id").combine_chunks()
            a, b = _spanning_links(table.column("cell").to_numpy(), table.column("bits").to_numpy().view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

        for given in batches:
            held.append(given)
            if sum(x.num_rows for x in held) < BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            cell = table.column("cell").to_numpy()
            whole = int(np.searchsorted(cell, cell[-1]))
            if whole:
                yield links(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    cells = fingerprints.select("id", "bits").mapInArrow(spread, "cell long, id long, bits long")
    placed = cells.repartition("cell").sortWithinPartitions("cell")
    return placed.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents link if their fingerprints differ in at most ``radius`` bits, and a group is
    all that links connect; its id is the smallest key in it. Keys are integers. Texts
    without words have the fingerprint zero and link like any other; a row repeated with its
    key appears as often as it was given. An empty table gives no rows.
    """
    hashed = documents.select(F.col(key).cast("long").alias("id"), fingerprint(F.col(text), shingle).alias("bits")).checkpoint()
    distinct = hashed.groupBy("bits").agg(F.min("id").alias("id")).checkpoint()
    groups = components(link(distinct, radius), "a", "b")
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(named, "bits").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
