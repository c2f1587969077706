"""Packing documents into training windows, in order, with cuts where text allows them.

Token streams keep the order of the documents. Windows end at a document's end, at a
sentence's end, or, inside a passage without either, at one of some spare places.
Dynamic programming over these places picks the cuts that cost least in all: padding,
plus a penalty for each cut inside a document. As padding is linear in where a window
starts, the best start of every window is the front of a monotone queue.

Each partition of the input packs its own stream, a block of tokens at a time; nothing
is shuffled and memory stays bounded. Only a partition's last window is left part empty.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bpe import encoder

#: Tokens gathered before windows are cut.
BLOCK_TOKENS = 2_000_000
#: Cost of a cut at a sentence's end and elsewhere in a document, in tokens of padding.
SENTENCE_PENALTY, SPLIT_PENALTY = 4, 64
#: Passages without a sentence's end may be cut after every so many tokens.
SPARE_EVERY = 128

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indexes into ``places`` (ascending, from 0, at most ``window`` apart) where the windows end.

    Minimises the padding of all windows plus the penalties of the cuts taken. Windows as
    long as a smaller power of two need no padding, which the larger of these can use.
    """
    at, penalty = places.tolist(), penalties.tolist()
    exact: dict[int, list[int]] = {}
    size = window // 2
    while size >= max(window // 8, 1):
        begins = np.searchsorted(places, places - size)
        for i in np.flatnonzero((places >= size) & (places[begins] == places - size)).tolist():
            exact.setdefault(i, []).append(int(begins[i]))
        size //= 2
    cost, came_from = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # cost so far plus position, lowest in front; index
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        low, best = queue[0]
        low += window - here
        if i in exact:
            for j in exact[i]:
                if cost[j] < low:
                    low, best = cost[j], j
        low += penalty[i]
        cost[i], came_from[i] = low, best
        low += here
        while queue and queue[-1][0] >= low:
            queue.pop()
        queue.append((low, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(i)
        i = came_from[i]
    return cuts[::-1]


class _Packer:
    """One partition's stream: documents go in, pieces come out."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_sequence: int):
        self.window, self.ends_sentence, self.sequence = window, ends_sentence, first_sequence
        self.held: list[tuple[object, int, int, np.ndarray]] = []  # id, tokens in all, start of these, these
        self.tokens = 0

    def add(self, key: object, ids: np.ndarray) -> Iterator[tuple]:
        """Take a document; a long one comes in parts, so that no block outgrows memory."""
        for start in range(0, len(ids), BLOCK_TOKENS):
            part = ids[start : start + BLOCK_TOKENS]
            self.held.append((key, len(ids), start, part))
            self.tokens += len(part)
            if self.tokens >= BLOCK_TOKENS:
                yield from self.cut(last=False)

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of the windows chosen; all but the last block leave their final window for the next."""
        if not self.held:
            return
        stream = np.concatenate([ids for *_, ids in self.held])
        ends = np.cumsum([len(ids) for *_, ids in self.held])
        starts = ends - [len(ids) for *_, ids in self.held]
        penalty = np.full(len(stream) + 1, -1.0)
        penalty[1:][self.ends_sentence[stream]] = SENTENCE_PENALTY
        penalty[ends] = [0 if first + len(ids) == total else SPLIT_PENALTY for _, total, first, ids in self.held]
        penalty[0] = 0
        places = np.flatnonzero(penalty >= 0)
        gaps = np.flatnonzero(np.diff(places) > SPARE_EVERY)
        for a, b in zip(places[gaps].tolist(), places[gaps + 1].tolist()):
            penalty[a + SPARE_EVERY : b : SPARE_EVERY] = SPLIT_PENALTY
        places = np.flatnonzero(penalty >= 0)
        windows = places[choose_cuts(places, penalty[places], self.window)]
        if not last:
            windows = windows[:-1]
        done = int(windows[-1]) if len(windows) else 0
        begins = np.concatenate([[0], windows[:-1]])
        borders = np.unique(np.concatenate([starts[starts < done], begins, [done]])) if done else np.zeros(1, int)
        of_document = np.searchsorted(ends, borders[:-1], side="right")
        of_window = np.searchsorted(windows, borders[:-1], side="right")
        for a, b, d, w in zip(borders[:-1].tolist(), borders[1:].tolist(), of_document.tolist(), of_window.tolist()):
            key, total, first, _ = self.held[d]
            yield key, first + a - int(starts[d]), b - a, zlib.crc32(stream[a:b]), total, self.sequence + w, a - int(begins[w])
        self.sequence += len(windows)
        rest = [(h, int(s)) for h, s, e in zip(self.held, starts, ends) if e > done]
        self.held = [(k, n, f + max(0, done - s), ids[max(0, done - s) :]) for (k, n, f, ids), s in rest]
        self.tokens = len(stream) - done


def sentence_ends(vocabulary: str) -> np.ndarray:
    """By token id: whether a sentence may end after it, as it closes a run of punctuation with a full stop or the like."""
    words = encoder(vocabulary)
    ends = np.zeros(max(words.token) + 1, bool)
    for i, token in words.token.items():
        body = token.removesuffix(words.suffix)
        ends[i] = body != token and bool(set(body) & set(".!?")) and not any(c.isalnum() for c in body)
    return ends


def pack(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents in windows of at most ``window`` tokens.

    Each document's ids are those of its text and then ``end_id``; a null or empty text has
    the latter alone. Every id lies in exactly one piece. One row per piece: the key,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Repeated keys are packed as documents of their own. An empty table
    gives no rows. The input should be a stored table, whose partitions keep their order
    when a lost task runs again.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], np.uint32).tobytes()
        packer = _Packer(window, sentence_ends(vocabulary), TaskContext.get().partitionId() << 33)
        names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], key_type), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        for given in batches:
            keys, key_type = given.column(0), given.schema.field(0).type
            rows = []
            for k, ids in zip(keys.to_pylist(), words.encode(x.as_py() for x in given.column(1))):
                rows.extend(packer.add(k, np.frombuffer(ids + end, np.uint32)))
            if rows:
                yield batch(rows)
        if rows := list(packer.cut(last=True)):
            yield batch(rows)

    out = source.mapInArrow(pieces, f"key {source.schema['key'].dataType.simpleString()}, {PIECES}")
    return out.withColumnRenamed("key", key)
