"""Jobs that write tables: raw ingest, the daily sell-out mart and request upserts.

Output folders are arguments. When none is given, a new folder under the
shared checkpoint location (``spark.checkpoint.dir``) is used, so the job
runs unchanged on a cluster and in a local session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercash.functions.dates import check_window
from ordercash.functions.text import norm_key
from ordercash.plans.sales import sell_out_lines
from ordercash.session import checkpoint_dir
from ordercash.sources import ingest, sinks
from ordercash.sources.tables import Tables

REQUEST_COLUMNS = ["branch_id", "order_nbr", "cust_id", "status", "order_type", "line_amt",
                   "crtd_datetime", "lupd_datetime"]


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def raw_order_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw order-to-cash tables into ``out``; counts of read, written, rejected and repeated rows."""
    return ingest.ingest(spark, root, _out(spark, "raw_order_ingest", out))


def sell_out_daily_mart(spark: SparkSession, root: str, start=None, end=None,
                        target: str | None = None) -> DataFrame:
    """Rebuild the days of a window in the sell-out mart partitioned by ``doc_date``.

    Only the window's days are replaced, emptied days included; other days are untouched, and a
    second run of the same window leaves the same table. Returns the rows
    and gross value per day of the window, read back from the target.
    """
    check_window(start, end)
    target = _out(spark, "sell_out_daily_mart", target)
    t = Tables(spark, root)
    rows = sell_out_lines(t.invoices, t.invoice_lines, t.lots, t.products, start, end)
    sinks.replace_days(rows, target, "doc_date", start, end)
    mart = spark.read.parquet(target)
    if start is not None:
        mart = mart.filter(F.col("doc_date") >= F.lit(start).cast("date"))
    if end is not None:
        mart = mart.filter(F.col("doc_date") <= F.lit(end).cast("date"))
    return (mart.groupBy("doc_date")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum("gross_value").cast("decimal(18,2)").alias("gross_value")))


def request_changes(requests: DataFrame) -> DataFrame:
    """Changed requests as they enter the request table: customer id cleaned, columns fixed.

    A ``_ordinal`` column, when present, is carried along for the merge.
    """
    extra = ["_ordinal"] if "_ordinal" in requests.columns else []
    return requests.select(*[norm_key("cust_id").alias("cust_id") if c == "cust_id" else F.col(c)
                             for c in REQUEST_COLUMNS], *extra)


def merge_request_batch(spark: SparkSession, target: str, batch: DataFrame, ordinal=None) -> None:
    """Merge one batch of changed requests into the table at ``target`` by branch and number.

    A stored row is replaced when the incoming update time is not older;
    within the batch the latest update wins, then the higher ``ordinal``
    (a column expression over the batch, such as the day of a daily batch).
    The table is partitioned by the month the request was created, so a
    batch rewrites only the months its requests come from.
    """
    changes = request_changes(batch.withColumn("_ordinal", ordinal if ordinal is not None else F.lit(0)))
    # Changes concentrate on recent requests.
    sinks.upsert(spark, target, changes, ["branch_id", "order_nbr"], "lupd_datetime", "_ordinal",
                 partition_by=F.trunc(F.to_date("crtd_datetime"), "month"))


def request_table(spark: SparkSession, target: str) -> DataFrame:
    """The request table as merged so far."""
    return sinks.read_upserted(spark, target).select(*REQUEST_COLUMNS)
