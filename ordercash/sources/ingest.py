"""Raw ingest: declared schemas, cleaning, quarantine and clean tables.

Every table is read with its declared schema (a file that differs fails the
job), cleaned column-wise, de-duplicated, and split into accepted rows and
rejected rows with a reason. Accepted rows go to ``<out>/clean/<table>``,
rejected ones to ``<out>/quarantine/<table>``. Both are written in
overwrite mode, so a re-run produces the same tables. Children are checked
against their parent's **written** clean table, which also cuts lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ordercash.sources.tables import read_table

# Identifier columns: trimmed and upper-cased on the way in.
ID_COLUMNS = ("branch_id", "order_nbr", "line_ref", "om_line_ref", "cust_id", "invt_id", "lot_ser_nbr")

# Columns that must be present for a row to be kept.
REQUIRED = {
    "products": ("invt_id",),
    "customers": ("cust_id", "valid_from"),
    "requests": ("branch_id", "order_nbr"),
    "invoices": ("branch_id", "order_nbr"),
    "request_lines": ("branch_id", "order_nbr", "line_ref"),
    "invoice_lines": ("branch_id", "order_nbr", "line_ref"),
    "lots": ("branch_id", "order_nbr", "om_line_ref", "lot_ser_nbr"),
}

# Child table -> (parent table, child columns, parent columns); parents come first in ORDER.
PARENTS = {
    "request_lines": ("requests", ("branch_id", "order_nbr"), ("branch_id", "order_nbr")),
    "invoice_lines": ("invoices", ("branch_id", "order_nbr"), ("branch_id", "order_nbr")),
    "lots": ("invoice_lines", ("branch_id", "order_nbr", "om_line_ref"), ("branch_id", "order_nbr", "line_ref")),
}

ORDER = ("products", "customers", "requests", "invoices", "request_lines", "invoice_lines", "lots")

# Dates the source systems write for "no date".
SENTINEL_DAY = "1900-01-01"


def clean(df: DataFrame) -> DataFrame:
    """Ids trimmed and upper-cased, blank strings NULL, sentinel dates NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            v = F.upper(F.trim(c)) if f.name in ID_COLUMNS else c
            c = F.when(F.trim(v) == "", F.lit(None).cast("string")).otherwise(v)
        elif isinstance(f.dataType, (T.DateType, T.TimestampNTZType, T.TimestampType)):
            c = F.when(F.to_date(c) == F.lit(SENTINEL_DAY).cast("date"), F.lit(None).cast(f.dataType)).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(out)


def split_rows(spark: SparkSession, name: str, rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected rows (with ``reason``) of one cleaned, de-duplicated table."""
    null_key = None
    for k in REQUIRED[name]:
        term = F.col(k).isNull()
        null_key = term if null_key is None else null_key | term
    bad_key = rows.filter(null_key).withColumn("reason", F.lit("null_key"))
    good = rows.filter(~null_key)
    if name not in PARENTS:
        return good, bad_key
    parent, cols, pcols = PARENTS[name]
    keys = (spark.read.parquet(f"{out}/clean/{parent}")
                 .select(*[F.col(p).alias(c) for c, p in zip(cols, pcols)]).distinct())
    orphans = good.join(keys, list(cols), "left_anti").withColumn("reason", F.lit("missing_parent"))
    return good.join(keys, list(cols), "left_semi"), bad_key.unionByName(orphans)


def ingest_table(spark: SparkSession, root: str, name: str, out: str) -> DataFrame:
    """Clean one table, write accepted and rejected rows; return its one-row count summary."""
    raw = read_table(spark, root, name)
    # Cleaned and de-duplicated once, kept for both writes (recomputed from the files if a block is lost).
    rows = clean(raw).dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    good, bad = split_rows(spark, name, rows, out)
    good.write.mode("overwrite").parquet(f"{out}/clean/{name}")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    rows.unpersist()
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    written = spark.read.parquet(f"{out}/clean/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
    rejected = spark.read.parquet(f"{out}/quarantine/{name}").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return (read.crossJoin(written).crossJoin(rejected)
                .select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_rejected",
                        (F.col("rows_read") - F.col("rows_written") - F.col("rows_rejected"))
                        .alias("rows_deduplicated")))


def ingest(spark: SparkSession, root: str, out: str, tables=ORDER) -> DataFrame:
    """Ingest the order-to-cash tables under ``root`` into ``out``; one summary row per table."""
    summary = None
    for name in tables:
        one = ingest_table(spark, root, name, out)
        summary = one if summary is None else summary.unionByName(one)
    return summary
