"""Corpus jobs over a folder of tables, one per operator.

Each job reads its whole table, applies one operator with production settings
and returns one digest row per document or page.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.clustering import cluster_vectors
from orderlake.llm.contamination import find_contamination
from orderlake.llm.extraction import extract_text
from orderlake.llm.fingerprints import link_near_fingerprints
from orderlake.llm.hard_negatives import mine_hard_negatives
from orderlake.llm.language import fit_language_model, fold, predict_language
from orderlake.llm.licenses import scan_licenses
from orderlake.llm.mixing import mix_sources
from orderlake.llm.overlap_join import link_overlapping
from orderlake.llm.quality import judge_quality
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.tables import word_array
from orderlake.llm.tokens import count_tokens
from orderlake.llm.urls import judge_urls

#: A document quotes a benchmark if one word in twenty lies in its passages.
CONTAMINATED = "n_hit > 0 AND 20 * n_hit >= n_words"

#: URL rules, by host and start of the path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Sites of adverts, gambling, adult content and spam, each under three endings.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_DOMAINS = tuple(f"{site}.example.{end}" for site in BLOCKED_SITES for end in ("com", "net", "org"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two of three folds.

    Documents of the third fold are marked `held_out`; they show how well the
    model does on texts that it has not seen.
    """
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.where(fold() != 1))
    found = predict_language(docs, model)
    return found.select("doc_id", (fold() == 1).alias("held_out"), "lang_pred", "score")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds the context `limit`.

    `tokenizer` is the path of a tokenizer file on the machine that starts the
    job; by default `word_bpe_49k.json` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counted = count_tokens(_table(spark, folder, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items they quote; `contaminated` from one word in twenty on."""
    found = find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        F.expr(CONTAMINATED).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return judge_quality(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    blocked = spark.range(1).select(F.explode(F.array(*map(F.lit, BLOCKED_DOMAINS))).alias("key"))
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, blocked)


def weighted_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Size in words of every document and its weight: 2 if labelled good, 0.5 if labelled bad, else 1."""
    graded = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("grade"))
    quality = F.when(F.col("grade") == 1, 2.0).when(F.col("grade") == 0, 0.5).otherwise(1.0)
    sized = docs.select("doc_id", "source", F.size(word_array(F.col("text"))).alias("size"))
    return sized.join(graded, "doc_id", "left").select("doc_id", "source", "size", quality.alias("quality"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 5 : 2 : 1 by source takes."""
    mixed = mix_sources(weighted_sizes(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them lie in an earlier document's passages, and a hash of the rest."""
    kept = word_array(F.col("text"))
    return (
        remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
        .select("doc_id", F.size(word_array(F.col("old_text"))).cast("long").alias("n_words"), kept.alias("kept"))
        .select(
            "doc_id",
            "n_words",
            (F.col("n_words") - F.size("kept")).alias("n_removed"),
            F.sha2(F.array_join("kept", " ").cast("binary"), 256).alias("kept_sha256"),
        )
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word shingles of every document and the group of similar documents that it belongs to."""
    return link_overlapping(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = extract_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    return scan_licenses(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, how tight it is and a hash of its centroid."""
    found, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    # One row per cluster, so it fits every task; sums beyond 64 bits become null.
    per_cluster = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return (
        found.join(F.broadcast(per_cluster), "cluster")
        .join(F.broadcast(total))
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.get(F.array(*map(F.lit, hashes)), "cluster").alias("centroid_sha256"))
    )


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of documents with near ones."""
    return link_near_fingerprints(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector.

    The labels of every seventh vector are moved on by one, as wrong labels
    are what hard negatives must cope with.
    """
    vectors = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
