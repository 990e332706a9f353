"""From raw documents to packed training sequences, in four stages.

``run`` applies ``STAGES`` to the ``documents`` table of a folder.  Each stage gets all
that the one before it kept and writes its result before the next one starts.  All
but the last return the columns of ``documents``, whatever those are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm import host_rules, near_duplicates, packing, passage_classifier
from heatledger.llm.jobs import table, vocabulary
from heatledger.llm.shared import saved


def whole_rows(docs: DataFrame, *needed: str | Column) -> DataFrame:
    """The columns a stage works on, with each row kept whole in ``_row``."""
    return docs.select(F.struct("*").alias("_row"), *needed)


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; texts of under 50 words never do."""
    rows = host_rules.measured(whole_rows(docs, "text", "source")).drop("text")
    return host_rules.judged(rows).filter("kept").select("_row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones more likely than not."""
    net = passage_classifier.trained(docs, table(spark, sf_dir, "labels"))
    return passage_classifier.scored(whole_rows(docs, "text"), net).filter("score >= 0.5").select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words: the first in the order of ids."""
    rows = whole_rows(docs, F.col("doc_id").alias("_key"), "text")
    if not docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1 or doc_id is null").isEmpty():
        # ids that repeat or are missing do not tell documents apart, the rows' numbers do
        in_order = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        rows = saved(whole_rows(in_order, F.monotonically_increasing_id().alias("_key")), "numbered-rows").select(
            "_row", "_key", "_row.text")
    return near_duplicates.classified(rows, "_key").filter("kept").select("_row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    return packing.packed(docs.select("doc_id", "text"), vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", passing_rules),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from ``documents`` to packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
