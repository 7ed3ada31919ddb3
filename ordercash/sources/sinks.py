"""Writing marts: day-partitioned replacement and keyed upserts on Parquet.

Both keep re-runs idempotent without a table format that offers MERGE, by
overwriting whole partitions. Spark switches them when the write commits, so
a job that fails before leaves the old table. A partition that the new rows
leave out is then overwritten by an empty file, so any Parquet reader sees the
table as it should be.

* ``replace_days`` rewrites the days of a window.
* ``upsert`` rewrites the partitions that hold the batch's keys, before or
  after the merge. The merged rows are checkpointed to the shared checkpoint
  folder first, since the write replaces files the merge reads.

Writers are as many as the data needs: a large partition is split over
several tasks and files, small ones share a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from ordercash.session import checkpoint_dir


def _stored(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def _overwrite(df: DataFrame, touched: DataFrame | None, target: str, part: str, records_per_file: int) -> None:
    """Write ``df`` over its partitions and empty those of ``touched`` that it has no rows for."""
    # Names of partitions, at most as many as one write touches.
    before = set() if touched is None else {r[0] for r in touched.select(F.col(part).cast("string")).distinct().collect()}
    written = Observation()
    (df.observe(written, F.collect_set(F.col(part).cast("string")).alias("parts"))
       .hint("rebalance", part)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", records_per_file)
       .partitionBy(part).parquet(target))
    nothing = df.sparkSession.createDataFrame([], df.drop(part).schema)
    for name in before - set(written.get["parts"]) - {None}:
        nothing.write.mode("overwrite").parquet(f"{target}/{part}={quote(name, safe=' ')}")


def replace_days(df: DataFrame, target: str, day_col: str, start=None, end=None, days: Sequence | None = None,
                 records_per_file: int = 5_000_000) -> None:
    """Replace the days from ``start`` to ``end`` (both included; open if None), or just ``days``, of ``target`` by ``df``.

    Days of the window that ``df`` has no rows for become empty; other days
    stay untouched.
    """
    stored = _stored(df.sparkSession, target)
    if stored is not None:
        day = F.col(day_col)
        stored = stored.select(day_col).distinct()
        stored = stored if start is None else stored.filter(day >= F.lit(start).cast("date"))
        stored = stored if end is None else stored.filter(day <= F.lit(end).cast("date"))
        stored = stored if days is None else stored.filter(day.isin(list(days)))
    _overwrite(df, stored, target, day_col, records_per_file)


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def upsert(spark: SparkSession, target: str, batch: DataFrame, keys: Sequence[str], order_col: str,
           ordinal: str | None = None, partition_by: Column | None = None, buckets: int = 64,
           derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge ``batch`` into the Parquet table at ``target`` by ``keys``.

    For each key the row with the greatest ``order_col`` wins; on equal
    values the later arrival wins (incoming over stored, and a higher value
    of the batch column ``ordinal``, e.g. the day of a stacked daily batch).
    The ordinal column is not stored. Applying several ordered batches at
    once therefore equals applying them one after the other, and replaying a
    batch changes nothing.

    The table is partitioned by ``partition_by`` (an expression over the
    rows, such as the month a document was created; it may be NULL, and may
    change for a key), or else by a hash of the key into ``buckets``. A batch
    rewrites only the partitions that its keys were in or fall into, found
    from the key columns alone, so when changes concentrate on recent
    documents little of the table is rewritten. ``derive`` adds columns that
    depend on other rows of the same partition; they are computed anew for
    the partitions that are rewritten.
    """
    keys = list(keys)
    cols = [c for c in batch.columns if c != ordinal]
    part = F.coalesce((partition_by if partition_by is not None else key_bucket(keys, buckets)).cast("string"), F.lit("none"))
    incoming = batch.select(*cols, part.alias("part"),
                            (F.col(ordinal) if ordinal else F.lit(0)).cast("long").alias("_ord"),
                            F.lit(1).alias("_src"))
    stored = _stored(spark, target)
    touched = incoming.select("part").distinct()
    if stored is None:
        rows = incoming
    else:
        stored = stored.withColumn("part", F.col("part").cast("string"))
        were_in = stored.select(*keys, "part").join(incoming.select(*keys).distinct(), keys, "left_semi").select("part")
        touched = touched.union(were_in).distinct()
        old = (stored.join(touched, "part", "left_semi")
                     .select(*cols, "part", F.lit(-1).cast("long").alias("_ord"), F.lit(0).alias("_src")))
        rows = old.unionByName(incoming)
    payload = [c for c in cols if c not in keys] + ["part"]
    pick = F.max(F.struct(F.col(order_col).alias("_o"), F.col("_src"), F.col("_ord"),
                          *[F.col(c) for c in payload]))
    merged = (rows.groupBy(*keys).agg(pick.alias("_w"))
                  .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload]))
    checkpoint_dir(spark)
    merged, touched = merged.checkpoint(), touched.checkpoint()
    rows = merged.select(*cols, "part")
    _overwrite(derive(rows) if derive else rows, touched, target, "part", records_per_file=5_000_000)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of an upserted table, without its partition column."""
    return spark.read.parquet(target).drop("part")
