"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, columns: list[str], limit: int) -> pd.DataFrame:
    """Up to ``limit`` labelled texts with their label columns (0 or 1), in an order fixed by doc_id.

    Rows with a null doc_id, text or label are left out. The ids are chosen
    from the labels alone, so only the chosen texts reach the driver.
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("int") for c in columns])
                    .dropna().dropDuplicates(["doc_id"])
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    # The limit bounds what is broadcast.
    found = texts.join(F.broadcast(chosen), "doc_id").toPandas()
    return found.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
