"""Language identification with unigram models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can
be cut into such pieces in many ways; its probability is the sum over all of them, which a
forward pass over its letters gives without listing any. Pieces never cross white space,
so a text's log-probability is the sum over its words, and each distinct word of a slice of
text is scored once.

The model is fitted by expectation maximisation on a bounded number of labelled texts per
language, in Spark; scoring covers every word of every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts a language is learnt from, about: more change little, and time stays bounded.
TEXTS_PER_LANGUAGE = 1000
ROUNDS = 2
#: Longest piece used, and longest run of letters scored as one word; longer ones are scored in parts.
LONGEST_PIECE, LONGEST_WORD = 10, 24
#: Text split at a time.
SLICE_CHARS = 2_000_000
#: Words whose letters are worked through in one step.
WORDS_AT_ONCE = 8_000
#: Probability of a letter that the vocabulary lacks, and weight of pieces not seen in a language.
UNKNOWN, SMOOTHING = 1e-7, 0.1
UNDETERMINED = "und"
#: A text whose log-probability for each letter is so many times its language's median is in another language.
#: Of 853 labelled texts none came to more than 1.52; with their language left out of the model nearly all came to over 1.8.
FOREIGN = 1.6

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; numerals such as a half or a circled one are none."""
    return any(map(str.isalpha, text))


def read_pieces(path: str) -> list[str]:
    """The vocabulary's pieces without control entries; a word begins with the mark U+2581."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [p for p in map(model.id_to_piece, plain) if len(p) <= LONGEST_PIECE]


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of code points, filled up with zeros, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max(initial=1))
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width), lengths


class Pieces:
    """Finds the pieces that end at each letter of many words at once."""

    def __init__(self, pieces: tuple[str, ...]):
        self.size = len(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        codes, lengths = _codes(list(pieces))
        for k in range(codes.shape[1]):
            hashes = np.where(k < lengths, (hashes + codes[:, k]) * _MULTIPLIER, hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def at(self, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For each (start, end): the piece that every word has there, or ``size`` for none."""
        found = {}
        for start in range(codes.shape[1]):
            code = np.zeros(len(codes), np.uint64)
            for end in range(start + 1, min(start + LONGEST_PIECE, codes.shape[1]) + 1):
                code = (code + codes[:, end - 1]) * _MULTIPLIER
                place = np.minimum(np.searchsorted(self.hashes, code), self.size - 1)
                found[start, end] = np.where(self.hashes[place] == code, self.order[place], self.size)
        return found


@dataclass(frozen=True)
class LanguageModel:
    """``probability[piece, language]``; the last row stands for text that is no piece."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    probability: np.ndarray


@lru_cache(maxsize=2)
def _finder(pieces: tuple[str, ...]) -> Pieces:
    return Pieces(pieces)


def _forward(found: dict, width: int, probability: np.ndarray, rows: int) -> np.ndarray:
    """alpha[end]: probability of all ways to cut the first ``end`` letters, by word and language."""
    alpha = np.zeros((width + 1, rows, probability.shape[1]))
    alpha[0] = 1
    for end in range(1, width + 1):
        for start in range(max(0, end - LONGEST_PIECE), end):
            piece = found[start, end]
            share = probability[piece]
            if end - start > 1:
                share[piece == len(probability) - 1] = 0
            alpha[end] += alpha[start] * share
    return alpha


def _marked(words: Iterable[str]) -> list[str]:
    return ["▁" + w for w in words]


def _split(text: str) -> list[str]:
    """Lower-case words, long ones in parts."""
    words = text.lower().replace("\0", " ").split()
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language."""
    scores = np.zeros((len(words), len(model.languages)))
    marked = _marked(words)
    order = sorted(range(len(words)), key=lambda i: len(marked[i]))
    for at in range(0, len(order), WORDS_AT_ONCE):
        chosen = order[at : at + WORDS_AT_ONCE]
        codes, lengths = _codes([marked[i] for i in chosen])
        alpha = _forward(_finder(model.pieces).at(codes), codes.shape[1], model.probability, len(chosen))
        scores[chosen] = np.log(np.maximum(alpha[lengths, np.arange(len(chosen))], 1e-300))
    return scores


def _expected_counts(words: list[str], weights: np.ndarray, pieces: tuple[str, ...], probability: np.ndarray) -> np.ndarray:
    """How often each piece is used over all segmentations, by language; weights: each word's count in each language."""
    counts = np.zeros_like(probability)
    marked = _marked(words)
    order = sorted(range(len(words)), key=lambda i: len(marked[i]))
    for at in range(0, len(order), WORDS_AT_ONCE):
        chosen = np.array(order[at : at + WORDS_AT_ONCE])
        codes, lengths = _codes([marked[i] for i in chosen])
        width, rows = codes.shape[1], len(chosen)
        found = _finder(pieces).at(codes)
        alpha = _forward(found, width, probability, rows)
        total = np.maximum(alpha[lengths, np.arange(rows)], 1e-300)
        beta = np.zeros_like(alpha)
        beta[lengths, np.arange(rows)] = 1
        for end in range(width, 0, -1):
            for start in range(max(0, end - LONGEST_PIECE), end):
                piece = found[start, end]
                share = probability[piece]
                if end - start > 1:
                    share[piece == len(probability) - 1] = 0
                used = alpha[start] * share * beta[end] / total * weights[chosen]
                for k in range(counts.shape[1]):
                    counts[:, k] += np.bincount(piece, used[:, k], len(counts))
                beta[start] += share * beta[end]
    return counts


def _normalised(counts: np.ndarray) -> np.ndarray:
    smooth = counts + SMOOTHING
    smooth /= smooth.sum(axis=0)
    smooth[-1] = UNKNOWN
    return smooth


def _sample(labelled: DataFrame, text: str, lang: str, texts_per_language: int) -> tuple[dict[str, int], DataFrame]:
    """How many distinct texts each language has, and about ``texts_per_language`` of them as ``text`` and ``lang``."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return sizes, rows
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    return sizes, rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()


def fit(labelled: DataFrame, pieces: list[str], text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows whose text and language are not null.

    About ``texts_per_language`` distinct texts of each language are used, chosen by a hash of the
    text, so repeated runs agree; copies of a text count once. Without any labelled row the model knows no language.
    """
    sizes, chosen = _sample(labelled, text, lang, texts_per_language)
    languages, names = tuple(sorted(sizes)), tuple(pieces)
    if not languages:
        return LanguageModel(names, (), np.zeros((len(names) + 1, 0)))

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for x, k in zip(*map(pa.Array.to_pylist, batch.columns)):
                counts.update((k, w) for w in _split(x))
        columns = [[k for k, _ in counts], [w for _, w in counts], list(counts.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    words = chosen.mapInArrow(count_words, "lang string, word string, n long").groupBy("word").pivot("lang", list(languages)).sum("n").na.fill(0).checkpoint()
    # every piece starts as likely as random letters would make it
    probability = np.repeat(np.array([*(20.0 ** -len(p) for p in pieces), 0.0])[:, None], len(languages), axis=1)
    probability = _normalised(probability * 1e6)
    for _ in range(ROUNDS):

        def expect(batches: Iterable[pa.RecordBatch], probability: np.ndarray = probability) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(probability)
            for batch in batches:
                if batch.num_rows:
                    weights = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1)
                    counts += _expected_counts(batch.column(0).to_pylist(), weights, names, probability)
            piece, k = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(counts[piece, k])], ["piece", "language", "n"])

        # at most one row for each piece and language comes back
        sums = words.mapInArrow(expect, "piece long, language long, n double").groupBy("piece", "language").sum("n").toPandas()
        counts = np.zeros_like(probability)
        counts[sums["piece"], sums["language"]] = sums["sum(n)"]
        probability = _normalised(counts)
    return LanguageModel(names, languages, probability)


def least_likelihood(named: DataFrame, text: str = "text", lang: str = "lang", likelihood: str = "likelihood") -> dict[str, float]:
    """For each language the ``likelihood`` that ``identify`` gives at least to texts in it.

    It follows from the median of all texts labelled with the language; copies of a text count once.
    ``named`` holds what ``identify`` found for every text.
    """
    rows = named.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(likelihood).isNotNull())
    texts = rows.groupBy(F.col(lang).alias("lang"), F.unhex(F.md5(text)).alias("copy")).agg(F.first(likelihood).alias("likelihood"))
    medians = texts.groupBy("lang").agg(F.percentile_approx("likelihood", 0.5).alias("median"))
    return {r["lang"]: FOREIGN * r["median"] for r in medians.collect()}


def identify(text: str | Column, model: LanguageModel) -> Column:
    """The most likely language of a text column, as a struct of ``lang``, ``score`` and ``likelihood``.

    ``score`` is the language's posterior probability among those known; ``likelihood`` is the
    text's log-probability in it for each letter, over words with letters, and so tells texts in
    no known language. Null texts, texts without a letter and a model without languages give
    ``und``, 0 and null. Of equally likely languages the first by name is taken.
    """

    @F.arrow_udf("lang string, score double, likelihood double")
    def named(texts: pa.Array) -> pa.Array:
        languages, scores, likelihoods = [], [], []
        for part in _slices(texts):
            index: dict[str, int] = {}
            known = [t is not None and bool(model.languages) and has_letter(t) for t in part]
            words = [[index.setdefault(w, len(index)) for w in _split(t)] if k else [] for t, k in zip(part, known)]
            each = word_scores(list(index), model)
            letters = np.array([len(w) + 1 if has_letter(w) else 0 for w in index], np.int64)
            for k, own in zip(known, words):
                if not k:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    likelihoods.append(None)
                    continue
                total = each[own].sum(axis=0)
                best = int(total.argmax())
                languages.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total.max()).sum()))
                size = letters[own]
                likelihoods.append(float(each[own, best] @ (size > 0) / size.sum()))
        columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(likelihoods, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "likelihood"])

    return named.asNondeterministic()(text)  # else a filter on the result would work it out twice


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    part, size = [], 0
    for x in texts:
        part.append(x.as_py())
        size += len(part[-1] or "")
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    yield part
