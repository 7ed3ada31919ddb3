"""Jobs that write tables: ingest counts and quarantine, day-window replacement, keyed upserts."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordercash.plans import marts, expected_sql
from ordercash.sources import ingest, sinks
from ordercash.sources.tables import SchemaMismatch
from tests.compare import assert_same, data_dir, duck, frame


def scratch():
    return tempfile.mkdtemp(prefix="marts-test-")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_counts_match_sql_and_rerun(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale) if scale == "odd" else data_dir(scale)
    out = scratch()
    first = marts.raw_order_ingest(spark, root, out)
    assert_same(first, duck(root), expected_sql("raw_order_ingest"))
    counts = sorted(first.collect())
    assert sorted(marts.raw_order_ingest(spark, root, out).collect()) == counts
    for r in counts:
        assert r.rows_read == r.rows_written + r.rows_rejected + r.rows_deduplicated
    reasons = {r.reason for r in spark.read.parquet(f"{out}/quarantine/lots").select("reason").distinct().collect()}
    assert reasons <= {"null_key", "missing_parent"}


def test_ingest_rejects_wrong_schema(spark):
    root = scratch()
    spark.createDataFrame([("A", 1)], "invt_id string, descr int").write.parquet(f"{root}/products.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.ingest(spark, root, scratch(), tables=("products",))


def test_daily_mart_replaces_only_window_days(spark, sf001):
    target = scratch() + "/mart"
    marts.sell_out_daily_mart(spark, sf001, "2021-08-01", "2021-08-10", target)
    before = {r.doc_date: (r.rows, r.gross_value) for r in marts.sell_out_daily_mart(
        spark, sf001, "2021-08-05", "2021-08-20", target).collect()}
    again = {r.doc_date: (r.rows, r.gross_value) for r in marts.sell_out_daily_mart(
        spark, sf001, "2021-08-05", "2021-08-20", target).collect()}
    assert before == again and before
    whole = spark.read.parquet(target)
    days = {r.doc_date for r in whole.select("doc_date").distinct().collect()}
    assert min(days) >= dt.date(2021, 8, 1) and max(days) <= dt.date(2021, 8, 20)
    con = duck(sf001)
    want = {r[0]: (r[1], r[2]) for r in con.sql(
        expected_sql("sell_out_daily_mart")).fetchall() if dt.date(2021, 8, 1) <= r[0] <= dt.date(2021, 8, 20)}
    got = {r.doc_date: (r.rows, r.gross_value) for r in whole.groupBy("doc_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("gross_value").cast("decimal(18,2)").alias("gross_value")).collect()}
    assert got == want


def req(nbr, lupd, status, cust="k1 "):
    return dict(branch_id="B1", order_nbr=nbr, cust_id=cust, status=status, order_type="IN",
                line_amt=Decimal(1), crtd_datetime=dt.datetime(2021, 9, 1), lupd_datetime=lupd)


def test_upsert_order_ties_and_replay(spark):
    d = dt.datetime
    day1 = frame(spark, "requests", [req("R1", d(2021, 9, 1, 8), "H"), req("R2", d(2021, 9, 1, 9), "H")])
    day2 = frame(spark, "requests", [req("R1", d(2021, 9, 2, 8), "C"), req("R1", d(2021, 9, 2, 7), "D"),
                                     req("R2", d(2021, 9, 1, 8), "V"), req("R3", d(2021, 9, 2, 9), "H")])
    day3 = frame(spark, "requests", [req("R3", d(2021, 9, 2, 9), "E")])   # not older: replaces
    target = scratch() + "/requests"
    for b in (day1, day2, day3, day3, day1):
        marts.merge_request_batch(spark, target, b)
    got = {r.order_nbr: (r.status, r.cust_id) for r in marts.request_table(spark, target).collect()}
    assert got == {"R1": ("C", "K1"), "R2": ("H", "K1"), "R3": ("E", "K1")}
    # Stacking the days in one call, with the day as ordinal, gives the same table.
    stacked = (day1.withColumn("_d", F.lit(1)).unionByName(day2.withColumn("_d", F.lit(2)))
               .unionByName(day3.withColumn("_d", F.lit(3))))
    target2 = scratch() + "/requests"
    marts.merge_request_batch(spark, target2, stacked, ordinal=F.col("_d"))
    got2 = {r.order_nbr: (r.status, r.cust_id) for r in marts.request_table(spark, target2).collect()}
    assert got2 == got


def test_emptied_day_disappears_and_other_days_stay(spark):
    target = scratch() + "/mart"
    rows = spark.createDataFrame([(dt.date(2021, 9, d), d) for d in (1, 2, 3)], "day date, v int")
    sinks.replace_days(rows, target, "day")
    sinks.replace_days(rows.filter("v = 3").withColumn("v", F.lit(9)), target, "day", "2021-09-02", "2021-09-03")
    assert {(r.day.day, r.v) for r in spark.read.parquet(target).collect()} == {(1, 1), (3, 9)}


def test_upsert_follows_null_and_changed_creation_months(spark):
    d = dt.datetime
    target = scratch() + "/requests"
    first = [req("R1", d(2021, 9, 1), "H") | {"crtd_datetime": None}, req("R2", d(2021, 9, 1), "H"),
             req("R3", d(2021, 9, 1), "H") | {"crtd_datetime": None}]
    second = [req("R1", d(2021, 9, 2), "C"), req("R2", d(2021, 9, 2), "C") | {"crtd_datetime": d(2021, 10, 1)}]
    for rows in (first, second, second):
        batch = spark.createDataFrame([tuple(r[c] for c in marts.REQUEST_COLUMNS) for r in rows],
                                      "branch_id string, order_nbr string, cust_id string, status string, order_type string, "
                                      "line_amt decimal(18,2), crtd_datetime timestamp_ntz, lupd_datetime timestamp_ntz")
        marts.merge_request_batch(spark, target, batch)
    got = sorted((r.order_nbr, r.status) for r in marts.request_table(spark, target).collect())
    assert got == [("R1", "C"), ("R2", "C"), ("R3", "H")]


def test_emptied_days_and_failed_runs(spark):
    target = scratch() + "/mart"
    rows = spark.sql("select date_add('2021-09-01', int(id % 3)) as day, id as v from range(30)")
    sinks.replace_days(rows, target, "day")
    for _ in range(2):
        sinks.replace_days(rows.filter("day = '2021-09-01'"), target, "day")
        assert spark.read.parquet(target).groupBy("day").count().collect() == [(dt.date(2021, 9, 1), 10)]
    broken = rows.withColumn("v", F.when(F.col("v") == 29, F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        sinks.replace_days(broken, target, "day")
    assert spark.read.parquet(target).count() == 10
