"""Jobs over a corpus folder: each takes ``(spark, source_dir)`` and returns its full result.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet tables. Vocabulary
files are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, classifier, language, licenses, neighbours, packing, quality, search, secrets, simhash, urls
from touchline.session import checkpoint_root

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def word_vocabulary(folder: str | None = None) -> str:
    """The lower-case vocabulary with word ends."""
    return bpe.read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def piece_vocabulary(folder: str | None = None) -> list[str]:
    """The pieces that languages are modelled with."""
    return language.read_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge(_read(spark, source_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; returns token counts and checksums of both directions."""
    digest = bpe.digest("text", word_vocabulary())
    return _read(spark, source_dir, "documents").select("doc_id", digest.alias("d")).select("doc_id", "d.*")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.detect(_read(spark, source_dir, "documents"))


def held_out(key: str = "doc_id") -> F.Column:
    """A third of the documents, by checksum of the key, that models do not learn from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from those not held out."""
    documents = _read(spark, source_dir, "documents")
    model = language.fit(documents.where(~held_out()), piece_vocabulary())
    named = documents.select("doc_id", held_out().alias("held_out"), language.identify("text", model).alias("p"))
    return named.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_read(spark, source_dir, "documents"), shingle=4, radius=4)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.pack(_read(spark, source_dir, "documents"), word_vocabulary(), window=2048)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _read(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    judged = _read(spark, source_dir, "documents").select("doc_id", quality.assess("text").alias("q"))
    return judged.select("doc_id", "q.*").drop("text")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by known pattern, their checksum, and all spans."""
    documents = _read(spark, source_dir, "documents")
    model = secrets.fit(documents)
    found = documents.select("doc_id", secrets.scan("text", model).alias("s"))
    known = F.filter("s", lambda x: x["kind"] != "format")
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("s")).alias("spans"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is of good quality; a quarter of the labels, by checksum of the key, is held out."""
    documents = _read(spark, source_dir, "documents")
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    scored = classifier.classify(documents, _read(spark, source_dir, "labels"), learn_from=~unseen)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to judge what of it has leaked into the corpus."""
    return search.search(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"), k=50)
