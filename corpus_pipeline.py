"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``docs``; the first adds ``row_key``, a number of
its own for each row, since a doc_id can be missing or repeated.

A null text counts as an empty one in every stage. The classifiers judge each
row by its text alone, so repeated rows share their fate until one of them is
chosen among near duplicates. Without documents every stage returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercash.llm import queries
from ordercash.llm.decontamination import without_leaks
from ordercash.llm.packing import pack_documents
from ordercash.llm.quality import fit_quality, quality_score
from ordercash.llm.simhash import near_duplicates
from ordercash.llm.toxicity import toxicity
from ordercash.session import ROW_KEY, staged, with_row_keys


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    net = fit_quality(docs, queries.table(spark, sf_dir, "labels"))
    good = docs.filter(quality_score(F.col("text"), net) >= queries.QUALITY_THRESHOLD)
    return good if ROW_KEY in docs.columns else good.withColumn(ROW_KEY, F.monotonically_increasing_id())


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not find toxic."""
    chain = queries.fitted_toxicity(docs, queries.table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), chain)["toxic"] < queries.TOXICITY_THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest doc_id, or any if none has a doc_id."""
    keyed = with_row_keys(docs)
    groups = near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW_KEY), "component_id")
    groups = staged(groups.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY), "groups")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)).alias("first")).select(f"first.{ROW_KEY}")
    repeated = staged(groups.join(first, ROW_KEY, "left_anti").select(ROW_KEY), "repeated")
    return keyed.join(repeated, ROW_KEY, "left_anti").select(docs.columns)


def not_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of an evaluation item."""
    return without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents in sequences of 4096 tokens, with their token ids."""
    return pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", not_leaked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder, one after the other."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
