"""Document quality from word vectors: random indexing, pooling, and a small calibrated network.

Every word has a fixed random index vector, sparse and ternary. A word's vector is the sum of the
index vectors of its neighbours over all documents, so words in like surroundings get like
vectors. Words are kept in a table of fixed size by their hash, which is what each task adds to
and what the driver and the workers hold. A document is the mean of its words' vectors. A network
with one hidden layer learns from these means what the labels say, and a temperature fitted on
documents that it did not learn from turns its output into probabilities.

A word is a run of letters and digits or a run of other signs; one that repeats the word before
it counts as the sign for repetition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import run_folder

#: Places for words, by hash; the first is the sign for repetition. Words that share a place share a vector.
PLACES = 1 << 15
#: Length of the vectors, and how many entries of an index vector are not zero.
SIZE, FILLED = 32, 4
#: Labelled texts that the network learns from at most, drawn by hash from the distinct ones.
MOST_LABELLED = 20_000
#: Bytes of text split into words at a time, and words whose vectors are held at a time, which bound a worker's memory.
BYTES_AT_A_TIME, WORDS_AT_A_TIME = 4_000_000, 200_000

_WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_OTHER_BYTES = bytes(b for b in range(33, 128) if not chr(b).isalnum())
_SPACES = bytes(32 if b < 33 else b for b in range(256))

_rng = np.random.default_rng(11)
#: By place: where its index vector is not zero, and the signs there.
_FILLED_AT = np.argsort(_rng.random((PLACES, SIZE)), axis=1)[:, :FILLED].astype(np.int64)
_SIGNS = _rng.choice([-1.0, 1.0], (PLACES, FILLED))


def _slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about the size that is worked on at a time, each with its first text's number."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BYTES_AT_A_TIME
    begins = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    yield from ((a, texts.slice(a, b - a)) for a, b in zip(begins, begins[1:]) if b > a)


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all words in a batch of texts, and the number of the text that each is in."""
    _, _, data = texts.buffers()
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    whole, columns, of_text = memoryview(data or b""), [], None
    rows = [whole[a:b].tobytes().translate(_SPACES) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    for kept_out in (_OTHER_BYTES, _WORD_BYTES):  # letters between spaces, then the signs between the same spaces
        parts = pc.split_pattern(pa.array([r.translate(None, kept_out) for r in rows], pa.binary()), b" ")
        coded = parts.values.dictionary_encode()
        places = np.array([1 + zlib.crc32(w) % (PLACES - 1) if w else -1 for w in coded.dictionary.to_pylist()], np.int64)
        columns.append(places[coded.indices.to_numpy()] if len(places) else np.empty(0, np.int64))
        of_text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    letters, signs = columns
    filled = np.flatnonzero(letters >= 0)
    again = filled[1:][(letters[filled[1:]] == letters[filled[:-1]]) & (of_text[filled[1:]] == of_text[filled[:-1]])]
    letters = letters.copy()
    letters[again] = 0
    words, of_word = np.stack([letters, signs], 1).ravel(), np.repeat(of_text, 2)
    return words[words >= 0], of_word[words >= 0]


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """By place, the words' vectors from all documents, each scaled to length 1; unseen places have zeros."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(PLACES * SIZE)
        for _, texts in (part for batch in batches for part in _slices(batch.column(0))):
            words, of_text = word_places(texts)
            near = np.flatnonzero(of_text[1:] == of_text[:-1])
            for word, neighbour in ((words[near], words[near + 1]), (words[near + 1], words[near])):
                for i in range(FILLED):
                    table += np.bincount(word * SIZE + _FILLED_AT[neighbour, i], _SIGNS[neighbour, i], len(table))
        table = table.reshape(PLACES, SIZE)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, table[seen].T)], ["place", *names])

    names = [f"v{i}" for i in range(SIZE)]
    parts = documents.select(F.coalesce(text, F.lit(""))).mapInArrow(sums, "place long, " + ", ".join(f"{n} double" for n in names))
    table = np.zeros((PLACES, SIZE))
    for row in parts.groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).collect():
        table[row[0]] = row[1:]
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def pool(documents: DataFrame, vectors: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """The columns in ``keep`` and, as ``pooled``, the mean of each text's word vectors and how long the text is."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def means(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, count = np.zeros((len(batch), SIZE)), np.zeros((len(batch), 1), np.int64)
            for first, texts in _slices(batch.column(len(keep))):
                words, of_text = word_places(texts)
                count[first : first + len(texts), 0] = np.bincount(of_text, minlength=len(texts))
                for start in range(0, len(words), WORDS_AT_A_TIME):
                    part = of_text[start : start + WORDS_AT_A_TIME] + first
                    begins = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1])
                    total[part[begins]] += np.add.reduceat(shared.value[words[start : start + WORDS_AT_A_TIME]], begins, axis=0)
            rows = np.hstack([total / np.maximum(count, 1), np.log1p(count) / 10]).astype(np.float32)
            pooled = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * (SIZE + 1), pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pooled], [*keep, "pooled"])

    source = documents.select(*keep, F.coalesce(text, F.lit("")).alias("_pooled_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(means, f"{kept}, pooled array<float>")


@dataclass
class Network:
    """Two layers over pooled vectors; ``score`` gives the probability of label 1."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.centre) / self.spread @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logit(rows) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _loss(chance: np.ndarray, labels: np.ndarray) -> float:
    chance = np.clip(chance, 1e-9, 1 - 1e-9)
    return float(-np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)))


def train(rows: np.ndarray, labels: np.ndarray, width: int = 24, steps: int = 600, rate: float = 0.01, decay: float = 1e-2) -> Network:
    """Fit a network to labels from 0 to 1; every fifth row only serves to stop in time and to set the temperature."""
    rng = np.random.default_rng(5)
    checked = np.arange(len(rows)) % 5 == 4
    if not checked.any():
        checked = np.ones(len(rows), bool)
    x, y = (rows[~checked], labels[~checked]) if not checked.all() else (rows, labels)
    share = (y.sum() + 1) / (len(y) + 2)
    net = Network(x.mean(0), x.std(0) + 1e-3, rng.normal(0, 0.3, (x.shape[1], width)), np.zeros(width), np.zeros(width), float(np.log(share / (1 - share))))
    scaled = (x - net.centre) / net.spread
    values = [net.hidden, net.hidden_bias, net.out, np.array([net.out_bias])]
    first, second, best, kept = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], np.inf, None
    for step in range(1, steps + 1):
        inner = np.tanh(scaled @ values[0] + values[1])
        error = (_sigmoid(inner @ values[2] + values[3]) - y) / len(y)
        back = np.outer(error, values[2]) * (1 - inner**2)
        slopes = [scaled.T @ back + decay * values[0], back.sum(0), inner.T @ error + decay * values[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.999 * second[i] + 0.001 * slope**2
            values[i] = values[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if step % 20 == 0:
            net.hidden, net.hidden_bias, net.out, net.out_bias = *values[:3], float(values[3][0])
            if (loss := _loss(net.score(rows[checked]), labels[checked])) < best:
                best, kept = loss, Network(**vars(net))
    logits = kept.logit(rows[checked])
    kept.temperature = float(min(np.geomspace(0.25, 8, 61), key=lambda t: _loss(_sigmoid(logits / t), labels[checked])))
    return kept


def fit(pooled: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> Network | float:
    """A network from the pooled documents that have a label; their share of label 1 if all labels are alike.

    Copies of a text count once, with the mean of their labels. Without any label the share is a half.
    """
    known = pooled.join(labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label")), key)
    texts = known.groupBy("pooled").agg(F.avg("_label").alias("label"))
    rows = texts.orderBy(F.xxhash64("pooled"), "pooled").limit(MOST_LABELLED).collect()
    y = np.array([r["label"] for r in rows])
    if len(rows) < 2 or y.min() == y.max():
        return float((y.sum() + 1) / (len(y) + 2))
    return train(np.array([r["pooled"] for r in rows], np.float64), y)


def classify(documents: DataFrame, labels: DataFrame, learn_from: F.Column | None = None, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``key`` and ``score`` of every document: the probability that its label is 1.

    Word vectors come from all documents, labels only from those for which ``learn_from`` is true.
    Null and empty texts count as texts without words and get a score as well; so do documents
    without a key, which no label fits. Repeated rows are scored alike. An empty table gives no rows.
    """
    spark = documents.sparkSession
    path = f"{run_folder(spark, 'pooled')}/documents"
    kept = documents.select(key, (learn_from if learn_from is not None else F.lit(True)).alias("learn"), F.col(text).alias("text"))
    pool(kept, word_vectors(documents, text), [key, "learn"]).write.parquet(path)
    pooled = spark.read.parquet(path)
    network = fit(pooled.where("learn"), labels, key, label)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy().reshape(len(batch), SIZE + 1)
            chance = np.full(len(batch), network) if isinstance(network, float) else network.score(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], [key, "score"])

    return pooled.select(key, "pooled").mapInArrow(scores, f"`{key}` {pooled.schema[key].dataType.simpleString()}, score double")
