"""Corpus jobs: one function ``(spark, folder) -> DataFrame`` per operator.

``folder`` holds ``documents.parquet``, ``pages.parquet`` and the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm import near_duplicates as duplicates
from heatledger.llm import (byte_bpe, centroids, fill_in_middle, host_rules, main_text, packing, passage_classifier,
                            repeated_passages, url_filter, vector_search, web_archive)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, given how their source's documents fare."""
    rows = host_rules.measured(table(spark, folder, "documents").select("doc_id", "text", "source")).drop("text")
    return host_rules.judged(rows).select(
        "doc_id", *host_rules.MEASURES, "base_failed", "kept", "failed_rules", "host_rate")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.digests(documents, vocabulary("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_search.top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, with the rule or score that decided it."""
    pages = table(spark, folder, "pages")
    return url_filter.judged(pages.select("page_id", "url"), url_filter.word_counts(pages, "html")).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never learnt from."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    net = passage_classifier.trained(documents, table(spark, folder, "labels"))
    held_out = F.coalesce(~passage_classifier.learnable("doc_id"), F.lit(False))
    return passage_classifier.scored(documents, net).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archive that was written of them."""
    return web_archive.records(web_archive.archived(table(spark, folder, "pages")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extracted(table(spark, folder, "pages").select("page_id", "url", "html"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in sequences of 4096 tokens."""
    return packing.packed(table(spark, folder, "documents").select("doc_id", "text"),
                          vocabulary("word_bpe_49k.json"), keep_ids=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by shingles of four words."""
    return duplicates.classified(table(spark, folder, "documents").select("doc_id", "text"), size=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already holds, with a digest of the rest."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_in_middle.transformed(table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, among 16 found in three rounds."""
    return centroids.clustered(table(spark, folder, "embeddings").select("vec_id", "embedding"))
