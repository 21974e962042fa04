"""The training-data operators applied to a folder of tables.

Every function takes the session and the folder and returns one result row
per document, page or neighbour of its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.ordering import materialize
from salesmart.llm import (
    bpe, infilling, langid, licenses, mixing, neardup, neighbours, pages, quality, suffixes, urls,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four documents in five;
    ``held_out`` marks the fifth (by the checksum of the id)."""
    documents = _read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    models = langid.learn_languages(documents.filter(~held_out).select("text", "lang"))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return langid.identify(rows, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "accepted"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(documents, bpe.vocabulary_path())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return urls.filter_urls(_read(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    measured = materialize(quality.with_measures(documents).drop("text"))
    return quality.with_verdict(measured, quality.estimate_rules(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix(documents)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that repeat anywhere."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    left = suffixes.remove_repeats(documents)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_join(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to, and its number of links."""
    return neardup.near_duplicates(_read(spark, folder, "documents").select("doc_id", "text"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector, by inner product."""
    return neighbours.nearest_neighbours(_read(spark, folder, "embeddings"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    articles = pages.extract_articles(_read(spark, folder, "pages").select("page_id", "url", "html"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of
    the result and of the text rebuilt from it."""
    cut = infilling.fill_in_middle(_read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
