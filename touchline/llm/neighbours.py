"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again into clusters of equal size, whose means are the
centroids. Every vector goes to the list of its nearest centroid and, near a border, to the
lists of others hardly farther away. A query visits the lists of its nearest centroids, up
to a ratio of the nearest one's distance. Centroids are found by walking a graph of their
neighbours that every worker holds in memory.

Lists are dealt out in parts of bounded size, so a long list is many small tasks' work.
Of equal vectors only as many as could ever be returned are searched: those with the
smallest ids, which win all ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that centroids are learnt from, and of these for each centroid.
SAMPLE, PER_CENTROID = 20_000, 40
#: Lists a vector may be in, and how much farther than the nearest their centroids may be.
COPIES, COPY_RATIO = 2, 1.1
#: Lists a query visits at most, and how much farther their centroids may be. Of 50,000 vectors in clusters
#: a query is compared with 1 %; where all directions are alike, so are the distances, and it takes 61 % for a recall of 0.96.
VISITS, VISIT_RATIO = 160, 1.6
#: Neighbours of a centroid in the graph, and centroids kept while walking it.
DEGREE, BEAM = 16, 64
#: Vectors of a list, and queries to it, that one task compares.
PART_VECTORS, PART_QUERIES = 20_000, 20_000


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids and, for each, the numbers of its neighbours."""

    centroids: np.ndarray
    near: np.ndarray

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of each vector's nearest centroids, nearest first; -1 and infinity fill up."""
        rows, total = np.arange(len(vectors)), len(self.centroids)
        width = min(max(BEAM, count), total)
        starts = np.linspace(0, total - 1, min(width, 8)).astype(int)
        beam = np.full((len(vectors), width), -1)
        reach = np.full(beam.shape, np.inf)
        beam[:, : len(starts)] = starts
        reach[:, : len(starts)] = self._distances(vectors, np.tile(starts, (len(vectors), 1)))
        met = np.zeros((len(vectors), total), bool)
        met[:, starts] = True
        walked = np.zeros((len(vectors), total), bool)
        while True:
            open_reach = np.where((beam >= 0) & ~walked[rows[:, None], beam], reach, np.inf)
            best = open_reach.argmin(axis=1)
            active = rows[np.isfinite(open_reach[rows, best])]
            if not len(active):
                break
            node = beam[active, best[active]]
            walked[active, node] = True
            around = self.near[node]
            fresh = ~met[active[:, None], around]
            met[active[:, None], around] = True
            distance = np.where(fresh, self._distances(vectors[active], around), np.inf)
            ids, far = np.hstack([beam[active], np.where(fresh, around, -1)]), np.hstack([reach[active], distance])
            order = far.argsort(axis=1, kind="stable")[:, :width]
            beam[active], reach[active] = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        order = reach.argsort(axis=1, kind="stable")[:, :count]
        return np.take_along_axis(beam, order, 1), np.take_along_axis(reach, order, 1)

    def _distances(self, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        apart = self.centroids[chosen] - vectors[:, None, :]
        return np.sqrt(np.einsum("ijk,ijk->ij", apart, apart))


def _halves(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Clusters of at most ``size`` vectors, made by cutting at the median between two means."""
    parts, done = [vectors], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            done.append(part)
            continue
        axis = part[np.square(part - part.mean(axis=0)).sum(axis=1).argmax()] - part.mean(axis=0)
        for _ in range(6):
            order = (part @ axis).argsort(kind="stable")
            axis = part[order[len(part) // 2 :]].mean(axis=0) - part[order[: len(part) // 2]].mean(axis=0)
        order = (part @ axis).argsort(kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    return done


def learn(sample: np.ndarray) -> CentroidGraph:
    """Balanced clusters of the sample and the graph of their centroids, joined in both directions and along a ring."""
    centroids = np.array([c.mean(axis=0) for c in _halves(sample, PER_CENTROID)])
    n = len(centroids)
    square = np.square(centroids).sum(axis=1)
    apart = square[:, None] - 2 * centroids @ centroids.T + square
    order = apart.argsort(axis=1, kind="stable")[:, : min(DEGREE, n)]
    ring = (np.arange(n)[:, None] + [1, -1, n // 3, -(n // 3)]) % n
    return CentroidGraph(centroids, np.hstack([order, ring]))


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have a length and no null or non-finite component."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).cast("long").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest vectors: ``query_id``, ``rank`` (from 1), the key and ``score`` (Euclidean distance).

    Both tables hold the key and the vector; a vector under the query's own key is left out.
    Distances are exact, ties go to the smaller key. Rows whose vector is null, zero or holds
    null or non-finite components take no part, nor do those of another length than most of
    the sample. Fewer vectors than ``k`` are all returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    names = f"query_id long, rank int, {key} long, score double"
    each, asked = usable(vectors, key, vector), usable(queries, key, vector).distinct()
    total = each.count()
    share = min(1.0, SAMPLE / max(total, 1))
    rows = each.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select("vector").limit(2 * SAMPLE).collect()
    rows = rows or each.select("vector").limit(SAMPLE).collect()
    if not rows:
        return spark.createDataFrame([], names)
    sizes = np.bincount([len(r["vector"]) for r in rows])
    width = int(sizes.argmax())
    graph = learn(np.array([r["vector"] for r in rows if len(r["vector"]) == width]))
    shared = spark.sparkContext.broadcast(graph)  # at most SAMPLE / PER_CENTROID centroids or twice that

    of_width = F.size("vector") == width
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = each.where(of_width).distinct().withColumn("n", smallest).where(F.col("n") <= k + 1).drop("n")
    asked = asked.where(of_width)
    parts = max(1, -(-total * COPIES // (PART_VECTORS * len(graph.centroids))))
    questions = asked.groupBy("vector").agg(F.min("id").alias("question")).checkpoint()
    n_questions = questions.count()
    query_parts = max(1, -(-n_questions * VISITS // (PART_QUERIES * len(graph.centroids))))

    def lists(count: int, ratio: float):
        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for given in batches:
                for at in range(0, given.num_rows, 2000):
                    batch = given.slice(at, 2000)
                    found = np.array(batch.column(1).flatten()).reshape(-1, width)
                    near, far = shared.value.search(found, count)
                    row, place = np.nonzero((near >= 0) & (far <= far[:, :1] * ratio + 1e-12))
                    taken = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(near[row, place])], ["id", "vector", "list"])

        return assign

    def compare(key_of_part: tuple, held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"question": [], "id": [], "score": []})
        points, ids = np.stack(held["vector"]), held["id"].to_numpy()
        found, scores = [], []
        for v in wanted["vector"]:
            apart = points - v
            distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            best = np.lexsort((ids, distance))[: k + 1] if len(ids) <= 4 * k else None
            if best is None:
                close = np.flatnonzero(distance <= np.partition(distance, k)[k])
                best = close[np.lexsort((ids[close], distance[close]))[: k + 1]]
            found.append(ids[best])
            scores.append(distance[best])
        questions = np.repeat(wanted["id"].to_numpy(), [len(x) for x in found])
        return pd.DataFrame({"question": questions, "id": np.concatenate(found), "score": np.concatenate(scores)})

    schema = "id long, vector array<double>, list long"
    placed = kept.mapInArrow(lists(COPIES, COPY_RATIO), schema).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    placed = placed.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    visits = questions.select(F.col("question").alias("id"), "vector").mapInArrow(lists(VISITS, VISIT_RATIO), schema)
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    visits = visits.withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int"))
    by = ["list", "part", "query_part"]
    found = placed.groupBy(*by).cogroup(visits.groupBy(*by)).applyInPandas(compare, "question long, id long, score double").distinct()
    first = F.row_number().over(Window.partitionBy("question").orderBy("score", "id"))
    found = found.withColumn("n", first).where(F.col("n") <= k + 1).drop("n")
    answers = asked.join(questions, "vector").select(F.col("id").alias("query_id"), "question").join(found, "question")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    answers = answers.where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", F.col("id").alias(key), "score")
