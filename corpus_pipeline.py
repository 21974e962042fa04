"""Turn a table of documents into token sequences for training.

Five stages, each over everything the one before kept: drop junk, keep one
document of each group of near duplicates, cut passages that repeat, mix the
sources to their weights, and encode. Every stage's result is written as
Parquet and read again, so a stage can be repeated on its own and a lost
executor never costs more than the stage that runs.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.llm import bpe, mixing, neardup, quality, suffixes


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept together."""
    # Stored first: a filter on computed measures would compute them many times over.
    measured = materialize(quality.with_measures(docs))
    judged = quality.with_verdict(measured, quality.estimate_rules(measured))
    return judged.filter("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates; of
    equal rows, one."""
    first = neardup.near_duplicates(docs).filter("is_first").select(F.col("doc_id").alias("_id"))
    kept = docs.join(first.distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).drop("_text")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 200 bytes and more that also stand
    elsewhere. A character cut in half at an edge goes too."""
    left = suffixes.remove_repeats(docs)
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.size("removed") > 0, F.replace(valid, F.lit("\ufffd"), F.lit("")))
    cut = left.withColumn("text", F.coalesce(text, "text"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order and as often as their sources' targets ask."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "source", "text"), bpe.vocabulary_path())
    same = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return coded.select(
        "doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("round_trip")
    )


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``sf_dir/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
