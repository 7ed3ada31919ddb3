"""Each operator applied to the whole of its table in a folder of Parquet tables.

Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercash.llm import (alignment, compression, decontamination, fingerprints, licenses, main_text, packing, quality, simhash,
                           token_files, top_k, toxicity)
from ordercash.session import stage_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents written to seekable token files, as read back from them."""
    files = token_files.write_token_files(table(spark, sf_dir, "documents"), stage_path(spark, "tokens"),
                                          tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files, with_ids=False)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """Junk first, since it reads unlike clean text whether toxic or not, then toxic given junk."""
    junk = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.fit_toxicity(docs, junk, ["junk", "toxic"])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of each toxicity category per document, and whether it counts as toxic."""
    docs = table(spark, sf_dir, "documents")
    chain = fitted_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.select("doc_id", toxicity.toxicity(F.col("text"), chain).alias("p")).select(
        "doc_id", "p.*", (F.col("p.toxic") >= TOXICITY_THRESHOLD).alias("is_toxic"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and texts in documents."""
    return licenses.find_licenses(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth vector, by inner product in steps of 1/256."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", top_k.whole_steps(F.col("embedding")).alias("vector"))
    return top_k.top_k_inner_product(vectors, F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of an evaluation item."""
    return decontamination.find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good; every fifth one is held out of training."""
    docs = table(spark, sf_dir, "documents")
    net = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    return docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                       quality.quality_score(F.col("text"), net).alias("score")) \
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as eight codebook indexes, with the error that this leaves."""
    return compression.compress_vectors(table(spark, sf_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared with each other and with the next document."""
    return fingerprints.fingerprint_documents(table(spark, sf_dir, "documents"))


def tokenizer_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.align_tokenizers(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                      tokenizer_file("piece_bpe_32k.model"))
