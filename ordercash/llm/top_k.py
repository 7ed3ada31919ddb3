"""Exact nearest vectors by inner product, in tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

HIT_SCHEMA = "query_id long, shard long, hits array<struct<lost:long,vec_id:long>>"
EXACT = 2**53  # float64 holds every whole number up to here


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Components as whole numbers of 1/``steps``; null if the vector or any component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray,
                 k: int) -> list[list[tuple[int, int]]]:
    """The ``k`` best (-score, vec_id) of each query among the vectors, leaving out the query's own row."""
    order = np.argsort(vec_ids, kind="stable")
    vectors, vec_ids = vectors[order], vec_ids[order]
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    n = len(vec_ids)
    if (bound + 1) * (n + 1) < EXACT:
        scores = queries.astype(np.float64) @ vectors.astype(np.float64).T
        # A smaller id comes first among equal scores; with the rank in the key no two keys are equal.
        keys = scores * n - np.arange(n)
        keys[query_ids[:, None] == vec_ids[None, :]] = -np.inf
        take = min(k + 1, n)
        top = np.argpartition(-keys, take - 1, axis=1)[:, :take]
        scores = scores.astype(np.int64)
    else:
        scores = (queries.astype(object) if bound >= 2**63 else queries) @ vectors.T
        top = np.array([sorted(range(n), key=lambda j, row=row: (-row[j], j))[:k + 1] for row in scores]).reshape(len(queries), -1)
    out = []
    for row, picked, own in zip(scores, top, query_ids.tolist(), strict=True):
        hits = sorted((-int(row[j]), int(vec_ids[j])) for j in picked if vec_ids[j] != own)
        out.append(hits[:k])
    return out


def layers(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """The different rows in groups that have each vec_id once; a single group if no vec_id has several vectors."""
    if rows["vec_id"].is_unique:
        return [rows]
    rows = rows[~pd.DataFrame({"id": rows["vec_id"], "vector": rows["vector"].map(lambda v: v.tobytes())}).duplicated()]
    return [layer for _, layer in rows.groupby(rows.groupby("vec_id").cumcount())]


def once_each(hits: Column) -> Column:
    """Sorted hits with only the first of each vec_id."""
    first = F.filter(hits, lambda h, i: F.array_position(F.transform(hits, lambda g: g["vec_id"]), h["vec_id"]) == i + 1)
    return F.when(F.size(F.array_distinct(F.transform(hits, lambda h: h["vec_id"]))) == F.size(hits), hits).otherwise(first)


def top_k_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192,
                        block_rows: int = 4096) -> DataFrame:
    """For each query its ``k`` vectors with the highest inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` marks the
    rows that are also queries. A query's own row is no candidate; equal
    scores go to the smaller vec_id; a query with fewer candidates gets them
    all. Rows with a null vec_id or vector take no part, and vectors are
    compared with those of their own length only. Scores must fit into a long.
    Repeated rows count once: a vec_id has one list of hits and is in each list
    once. If it has different vectors, the highest score of two ids counts.

    Rows are dealt into shards of about ``shard_rows`` and queries into
    blocks of about ``block_rows``; each pair is one matrix product that
    keeps its ``k`` best, and the short lists are merged 32 shards at a time
    until each query has one, so no task holds more than a tile.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector"), is_query.alias("is_query")) \
        .filter("vec_id is not null and vector is not null")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = total // shard_rows + 1, asked // block_rows + 1
    dealt = rows.select("vec_id", "vector", "is_query", F.size("vector").alias("length"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    candidates = dealt.select("length", "vec_id", "vector", "shard", numbers(blocks).alias("block"), F.lit(False).alias("asks"))
    queries = dealt.filter("is_query").select("length", "vec_id", "vector", numbers(shards).alias("shard"), "block",
                                              F.lit(True).alias("asks"))

    # Tiles compare a stated set of queries with all rows, in bounded blocks.
    def tile(rows: pd.DataFrame) -> pd.DataFrame:
        asked, among = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(asked) or not len(among):
            return pd.DataFrame({"query_id": [], "shard": [], "hits": []}, dtype=object)
        parts, candidates = [], layers(among)
        for own in layers(asked):
            ids, vectors = own["vec_id"].to_numpy(), np.stack(own["vector"])
            for layer in candidates:
                hits = best_in_tile(vectors, ids, np.stack(layer["vector"]), layer["vec_id"].to_numpy(), k)
                parts.append(pd.DataFrame({"query_id": ids, "shard": rows["shard"].iloc[0],
                                           "hits": [[{"lost": s, "vec_id": v} for s, v in row] for row in hits]}))
        return pd.concat(parts)

    best = queries.unionByName(candidates).groupBy("length", "shard", "block").applyInPandas(tile, HIT_SCHEMA)
    while True:
        best = best.groupBy("query_id", F.floor(F.col("shard") / 32).alias("shard")).agg(
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits")).withColumn("hits", F.slice(once_each(F.col("hits")), 1, k))
        shards = (shards + 31) // 32
        if shards == 1:
            break
    return (best.select("query_id", F.posexplode("hits").alias("at", "hit"))
                .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.lost")).alias("score")))
