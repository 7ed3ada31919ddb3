"""Compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["products", "customers", "requests", "request_lines", "invoices", "invoice_lines",
          "lots", "ar_documents", "adjustments", "books", "deliveries", "checkins",
          "invoice_discounts", "payment_details", "order_log", "loyalty_ledger"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return str(v)


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, columns=None, limit=5):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:limit]
        missing = [r for r in want if r not in gs][:limit]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\ncolumns {columns}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")


def frame(spark, table, rows):
    """A DataFrame of the declared schema from dicts; absent columns are NULL."""
    from ordercash.sources.schemas import SCHEMAS
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
