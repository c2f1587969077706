"""Ranked search of all documents for a set of items, one term at a time.

Documents are reduced once to the counts of the items' terms, which are stored. Each task then
ranks its documents for every item: terms come rarest first, and a document gets an accumulator
when a term first scores for it. Once all terms still to come could not lift a new document to
the item's k-th best score so far, no accumulator is made any more, and the existing ones are
brought up to date exactly. The k-th best score is carried from one lot of documents to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from touchline.session import run_folder

#: Items searched for in one pass over the documents.
ITEMS_A_PASS = 1000

#: Digits, letters and all bytes beyond ASCII make up terms; A-Z become a-z, others white space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

COUNTS = "doc long, n long, terms array<int>, times array<int>"


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text, with repeats; a null text has none."""
    _, offsets, data = texts.buffers()
    written = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES) if data else b"")
    terms = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, written], offset=texts.offset))
    return pa.ListArray.from_arrays(terms.offsets, terms.values)


def item_terms(text: str | None) -> list[str]:
    """An item's distinct terms, sorted."""
    return sorted({t.decode() for t in (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()})


def _count(documents: DataFrame, key: str, text: str, vocabulary: list[str]) -> DataFrame:
    """Per document with a term: how many it has, and which terms of the vocabulary how often."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.string())
        for batch in batches:
            terms = split_terms(batch.column(1))
            filled = pc.not_equal(terms.values, "").to_numpy(zero_copy_only=False)
            of_text = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
            found = pc.index_in(terms.values, wanted).fill_null(-1).to_numpy()
            pairs, times = np.unique((of_text * len(vocabulary) + found)[found >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(batch) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % max(len(vocabulary), 1), times)]
            n = np.bincount(of_text[filled], minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["doc", "n", "terms", "times"]).filter(pa.array(n > 0))

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(counted, COUNTS)


class TermAtATime:
    """The best documents of every item, over lots of documents that come one after another."""

    def __init__(self, items: list[list[int]], weights: np.ndarray, k: int):
        self.items = [sorted(terms, key=lambda t: (-weights[t], t)) for terms in items]  # rarest first
        self.weights, self.k = weights, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]  # scores, documents

    def add(self, documents: np.ndarray, begins: np.ndarray, of_document: np.ndarray, scores: np.ndarray) -> None:
        """Rank a lot of documents. ``scores`` of single terms and their documents' places are sorted by term, which starts at ``begins``."""
        highest = [int(scores[a:b].max()) if b > a else 0 for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
        for number, terms in enumerate(self.items):
            accumulators = np.zeros(len(documents), np.int64)
            to_come = sum(highest[t] for t in terms)
            known = self.best[number][0]
            limit = int(known.min()) if len(known) == self.k else 0
            held = None
            for term in terms:
                places, gains = (x[begins[term] : begins[term + 1]] for x in (of_document, scores))
                if held is None and to_come < limit:
                    held = np.flatnonzero(accumulators)
                if held is None:
                    accumulators[places] += gains
                    if len(places) >= self.k:
                        limit = max(limit, int(np.partition(accumulators, -self.k)[-self.k]))
                elif len(places) and len(held):
                    at = np.searchsorted(places, held).clip(max=len(places) - 1)
                    there = places[at] == held
                    accumulators[held[there]] += gains[at[there]]
                to_come -= highest[term]
            found = np.flatnonzero(accumulators >= max(limit, 1))
            self._keep(number, accumulators[found], documents[found])

    def _keep(self, number: int, scores: np.ndarray, documents: np.ndarray) -> None:
        scores, documents = (np.concatenate(x) for x in zip(self.best[number], (scores, documents)))
        order = np.lexsort((documents, -scores))[: self.k]
        self.best[number] = scores[order], documents[order]


def _rank(counts: DataFrame, items: list[list[int]], weights: np.ndarray, total: Row, k: int) -> DataFrame:
    """Each task's best documents by item number."""

    def ranked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TermAtATime(items, weights, k)
        for batch in batches:
            documents, n = batch.column(0).fill_null(-(2**63)).to_numpy(), batch.column(1).to_numpy()
            terms, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            of_document = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(2)).to_numpy())
            length = 50 + 50 * n * total["documents"] // total["terms"]
            scores = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[of_document]))
            order = np.argsort(terms, kind="stable")
            search.add(documents, np.searchsorted(terms[order], np.arange(len(weights) + 1)), of_document[order], scores[order])
        rows = [(i, d, s) for i, (scores, found) in enumerate(search.best) for s, d in zip(scores.tolist(), found.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3, ["item", "doc", "score"])

    return counts.mapInArrow(ranked, "item long, doc long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: ``item_key``, ``rank`` from 1, ``key`` and ``score``.

    A document's score is a sum over the item's distinct terms of a weight that falls with the
    documents holding the term, times a share that grows with its occurrences in the document and
    falls with the document's length. Equal scores rank by the smaller key; a null key comes first.
    Only scores above 0 count. Keys are integers. Null and empty texts have no terms: as documents
    they are not found, and not counted; as items they find nothing. Repeated documents each rank;
    an item given twice with the same text counts once. Columns of other names are left aside.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "search")
    wanted = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).distinct()
    passes = math.ceil(wanted.count() / ITEMS_A_PASS) or 1
    found = []
    for number in range(passes):
        lot = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        terms = [item_terms(r["text"]) for r in lot]
        vocabulary = sorted(set().union(*terms))
        numbers = {t: i for i, t in enumerate(vocabulary)}
        _count(documents, key, text, vocabulary).write.parquet(f"{folder}/{number}")
        counts = spark.read.parquet(f"{folder}/{number}")
        total = counts.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        best = _rank(counts, [[numbers[t] for t in own] for own in terms], weights, total, k)
        place = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc")
        best = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(lot)], f"item long, id {wanted.schema['item_id'].dataType.simpleString()}")
        found.append(best.join(ids, "item").select(F.col("id").alias(item_key), "rank", F.when(F.col("doc") > -(2**63), F.col("doc")).alias(key), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
