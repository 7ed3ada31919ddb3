"""The corpus pipeline from documents to packed sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def odd_docs(spark, sf001):
    """Labelled documents with a null text, an empty one, a repeated row and a row without doc_id."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    first = docs.orderBy("doc_id").limit(1)
    null, empty = (first.withColumn("doc_id", F.lit(i).cast("long")).withColumn("text", F.lit(text).cast("string"))
                   for i, text in ((-1, None), (-2, "")))
    return docs.unionByName(null).unionByName(empty).unionByName(first).unionByName(first.withColumn("doc_id", F.lit(None).cast("long")))


@pytest.mark.parametrize("stage, label, good", [
    (corpus_pipeline.good_quality, "quality", 1), (corpus_pipeline.not_toxic, "toxic", 0)])
def test_classifier_stages_drop_what_the_labels_mark(spark, sf001, odd_docs, stage, label, good):
    kept = stage(spark, odd_docs, sf001)
    assert set(odd_docs.columns) <= set(kept.columns)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    rows = [(r[0] in ids, r[1] == good) for r in labels.select("doc_id", label).collect()]
    stays = [kept for kept, clean in rows if clean]
    goes = [not kept for kept, clean in rows if not clean]
    assert sum(stays) / len(stays) > 0.93 and sum(goes) / len(goes) > 0.9
    assert stage(spark, odd_docs.limit(0), sf001).count() == 0


def test_run_packs_each_remaining_document_once(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001).drop("ids").toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").toPandas().set_index("doc_id")["text"]
    kept = docs[docs.index.isin(pieces["doc_id"])]
    assert 0.3 * len(docs) < len(kept) < len(docs) and kept.is_unique
    whole = pieces.groupby("doc_id").agg(length=("length", "sum"), tokens=("doc_tokens", "first"))
    assert (whole["length"] == whole["tokens"]).all()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].iloc[0] == 0 and ends.max() <= 4096
        assert (ends.to_numpy()[:-1] == sequence["offset"].to_numpy()[1:]).all()
