"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes ``(spark, docs, source_dir)``, works on all documents that its predecessor
kept, and returns a DataFrame with the columns of ``documents``; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import language, packing, quality, secrets, simhash
from touchline.llm.jobs import piece_vocabulary, word_vocabulary
from touchline.session import checkpoint_root, run_folder


def _free(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove menus, notices and repeated lines; reject documents that lose too much by it."""
    found = _free(docs, "quality")
    judged = docs.select(*docs.columns, quality.assess("text").alias(found)).where(f"{found}.kept")
    changed = {"text": F.col(f"{found}.text")} | ({"n_chars": F.length(f"{found}.text").cast("long")} if "n_chars" in docs.columns else {})
    return judged.select(*[changed[c].alias(c) if c in changed else c for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents whose language is one that the labelled ones are in; all, if none is labelled."""
    checkpoint_root(spark)
    model = language.fit(docs, piece_vocabulary())
    if not model.languages:
        return docs
    path, found = run_folder(spark, "languages"), _free(docs, "language")
    # stored, as every text is identified once, and all labelled ones set what is asked of the others
    docs.select(*docs.columns, language.identify("text", model).alias(found)).write.parquet(path)
    named = spark.read.parquet(path)
    least = language.least_likelihood(named, likelihood=f"{found}.likelihood")
    if not least:
        return docs
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])[F.col(f"{found}.lang")]
    return named.where(F.col(f"{found}.likelihood") >= limit).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies keep one row: that with the smallest id, or any if no row has an id."""
    path, row = run_folder(spark, "rows"), _free(docs, "row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)  # stored, as numbers given anew may differ
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows, key=row, shingle=4, radius=4).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials by a mask; all documents stay."""
    checkpoint_root(spark)
    model = secrets.fit(docs)
    masked = docs.withColumn("text", secrets.redact("text", model))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 2048 tokens."""
    return packing.pack(docs, word_vocabulary(), window=2048)


STAGES = [
    ("quality rules", clean_lines),
    ("language ID", known_languages),
    ("SimHash near-dedup", one_of_each_group),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
