"""Turns raw documents into a training mix, one filter after the other.

Every stage reads the documents that the one before it has kept.  `run` writes
each stage's result to the shared folder and reads it again, so a lost executor
costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.contamination import find_contamination
from orderlake.llm.jobs import CONTAMINATED, weighted_sizes
from orderlake.llm.language import UNDETERMINED, fit_language_model, fold, predict_language
from orderlake.llm.mixing import mix_sources
from orderlake.llm.overlap_join import link_overlapping
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.tables import SENT_IDS, split_by_ids, stored, word_array


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """The documents, each with a `doc_id` of its own, by which later steps can drop it.

    Rows without an id and all but one row of a repeated id get new ids above
    the highest one, so a copy never replaces the document that had its id first.
    Labels stay with the row that keeps the id.
    """
    repeated = F.col("doc_id").isNull() | (F.col("n") > 1)
    if docs.groupBy("doc_id").agg(F.count("*").alias("n")).where(repeated).isEmpty():
        return docs
    rows = stored(docs.withColumn("new_row", F.monotonically_increasing_id()), "pipeline")
    firsts = rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("new_row").alias("first_row"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1").select("doc_id", "first_row"), "pipeline")
    if firsts.count() <= SENT_IDS:
        firsts = F.broadcast(firsts)
    highest = rows.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    is_new = F.col("doc_id").isNull() | F.coalesce(F.col("new_row") > F.col("first_row"), F.lit(False))
    new_id = F.when(is_new, F.col("new_row") + F.lit(highest) + 1).otherwise(F.col("doc_id"))
    return stored(rows.join(firsts, "doc_id", "left").withColumn("doc_id", new_id).select(docs.columns), "pipeline")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters go."""
    docs = with_unique_ids(docs)
    found = predict_language(docs, fit_language_model(docs.where(fold() != 1)))
    rejected = found.where(F.col("lang_pred") == UNDETERMINED)
    return split_by_ids(docs, stored(rejected, "pipeline"))[1]


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of similar ones."""
    grouped = link_overlapping(docs)
    return split_by_ids(docs, stored(grouped.where("doc_id != component_id"), "pipeline"))[1]


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cut = remove_repeats(docs).where(F.size(word_array(F.col("text"))) > 0)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't quote the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return split_by_ids(docs, stored(found.where(CONTAMINATED), "pipeline"))[1]


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(weighted_sizes(docs, spark.read.parquet(f"{folder}/labels.parquet")))


STAGES = [
    ("language identification", keep_identified),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
