"""Ranked search against a plain ranking, and the quality classifier on texts held out; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from touchline.llm import classifier, jobs, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def test_later_lots_change_no_rank():
    """The k-th best score so far stops new accumulators only where they could not matter."""
    rng = np.random.default_rng(4)
    weights, items = np.sort(rng.integers(1, 9000, 30))[::-1].copy(), [rng.choice(30, 8, replace=False).tolist() for _ in range(20)]
    scores = np.where(rng.random((3000, 30)) < np.linspace(0.01, 0.9, 30), rng.integers(1, 50, (3000, 30)), 0) * weights
    ranked = search.TermAtATime(items, weights, 10)
    for lot in np.split(np.arange(3000), 6):
        terms, of_document = np.nonzero(scores[lot].T)
        ranked.add(lot, np.searchsorted(terms, np.arange(31)), of_document, scores[lot].T[terms, of_document])
    for own, (best, documents) in zip(items, ranked.best):
        total = scores[:, own].sum(axis=1)
        order = np.lexsort((np.arange(3000), -total))[:10]
        assert best.tolist() == total[order].tolist() and documents.tolist() == order.tolist()


def _pages(n, seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(["ka", "lo", "mi", "ter", "un", "sol"], k=draw.randint(1, 4)))
    good = lambda: " ".join(word() for _ in range(draw.randint(20, 80))) + "."
    bad = [lambda: " ".join(word().upper() + "!!" for _ in range(40)), lambda: " | ".join(word() for _ in range(40)), lambda: " ".join([word()] * 40)]
    return [(i, draw.choice(bad)() if i % 4 == 0 else good(), int(i % 4 != 0)) for i in range(n)]


def test_quality_of_unseen_texts(spark):
    rows = _pages(1200, 5)
    odd = [(5000, None), (5001, ""), (5002, " \n "), (None, "ka lo"), (5003, "x" * 100_000), (5003, "x" * 100_000)]
    documents = spark.createDataFrame([(*r[:2], 0.5, "q") for r in rows] + [(*r, 0.5, "q") for r in odd], "doc_id long, text string, score double, pooled string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 900] + [(5000, None), (None, 1)], "doc_id long, quality int")
    found = classifier.classify(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in found.collect()}
    assert found.columns == ["doc_id", "score"] and found.count() == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == q for i, _, q in rows[900:]) >= 0.97 * 300
    assert classifier.classify(documents.where("false"), labels).collect() == []
    alike = classifier.classify(documents, labels.where("quality = 1")).select("score").distinct().collect()
    assert len(alike) == 1 and alike[0][0] > 0.9
    assert {r["score"] for r in classifier.classify(documents, labels.where("false")).collect()} == {0.5}


def test_words_and_repetition():
    words, of_text = classifier.word_places(pa.array(["Ab!! cd", "", None, "cd cd  cd\n?", "cd"], pa.string()))
    assert of_text.tolist() == [0, 0, 0, 3, 3, 3, 3, 4]
    cd = words[2]
    assert words[3:].tolist()[:3] == [cd, 0, 0] and words[7] == cd and len(set(words.tolist())) == 5


def test_network_learns_what_one_layer_cannot():
    rng = np.random.default_rng(6)
    rows = rng.uniform(-1, 1, (2000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    network = classifier.train(rows[:1500], labels[:1500])
    chance = network.score(rows[1500:])
    assert ((chance > 0.5) == labels[1500:]).mean() > 0.93
    assert abs(chance.mean() - labels[1500:].mean()) < 0.05  # calibrated


def test_jobs_hold_out_by_key(spark, small_dir):
    scored = jobs.quality_scores(spark, small_dir)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(r["held_out"] == r["expected"] and r["predicted"] == (r["score"] >= 0.7) for r in scored.selectExpr("*", "crc32(string(doc_id)) % 4 = 2 expected").collect())
    assert scored.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
