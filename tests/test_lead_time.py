"""Lead-time mart invariants on sf0.01: grain, completeness, lot sums and agreement with order status."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ordercash.plans import fulfilment, lead_time
from ordercash.sources.tables import FrameTables, Tables


def test_mart_invariants(spark, sf001, duck001):
    df = lead_time.lead_time_mart(spark, sf001).cache()
    grain = ["branch_id", "order_nbr", "line_ref", "invoice_nbr", "invoice_line_ref", "lot_ser_nbr"]
    assert df.groupBy(*grain).count().filter("count > 1").count() == 0
    # Every request line appears.
    lines = {tuple(r) for r in duck001.sql("SELECT branch_id, order_nbr, line_ref FROM request_lines").fetchall()}
    got = {tuple(r) for r in df.select("branch_id", "order_nbr", "line_ref").distinct().collect()}
    assert got == lines
    # Lots of an invoice line add up to its quantity wherever the lots are complete.
    per_line = (df.filter(F.col("lot_ser_nbr").isNotNull())
                  .groupBy("branch_id", "invoice_nbr", "invoice_line_ref").agg(F.sum("qty").alias("q")))
    want = {(r[0], r[1], r[2]): float(r[3]) for r in duck001.sql(
        "SELECT branch_id, order_nbr, om_line_ref, sum(qty) FROM lots GROUP BY 1, 2, 3").fetchall()}
    for r in per_line.collect():
        assert float(r.q) == want[(r.branch_id, r.invoice_nbr, r.invoice_line_ref)]
    # The status agrees with the order-status report.
    status = {(r.branch_id, r.order_nbr): r.order_status for r in fulfilment.order_status(spark, sf001).collect()}
    for r in df.select("branch_id", "order_nbr", "order_status").distinct().collect():
        assert status[(r.branch_id, r.order_nbr)] == r.order_status
    df.unpersist()


def test_mart_write_is_partitioned_and_rerunnable(spark, sf001):
    target = tempfile.mkdtemp(prefix="ltm-test-") + "/mart"
    lead_time.write_lead_time_mart(spark, sf001, target, since="2022-03-01")
    n = spark.read.parquet(target).count()
    lead_time.write_lead_time_mart(spark, sf001, target, since="2022-03-01")
    back = spark.read.parquet(target)
    assert back.count() == n
    assert back.filter(F.col("order_day") < F.lit("2022-03-01").cast("date")).count() == 0


def test_one_changed_delivery_rewrites_one_day(spark, sf001):
    target = tempfile.mkdtemp(prefix="ltm-test-") + "/mart"
    t = Tables(spark, sf001)
    names = ("requests", "request_lines", "invoices", "invoice_lines", "lots", "books", "checkins", "order_log", "invoice_discounts")
    clock = max(t[n].agg(F.max(c)).first()[0] for n, c in [
        ("requests", "lupd_datetime"), ("requests", "crtd_datetime"), ("invoices", "crtd_datetime"), ("deliveries", "lupd_datetime"),
        ("books", "lupd_datetime"), ("order_log", "crtd_datetime"), ("checkins", "sync_time")])
    clock = max(clock, t.requests.agg(F.max(F.col("crtd_datetime") + F.expr("interval 7 days"))).first()[0])
    lead_time.write_lead_time_mart(spark, sf001, target, as_of=clock)
    one = t.deliveries.filter("status = 'H'").orderBy("branch_id", "order_nbr").first()
    later = clock + dt.timedelta(seconds=1)
    this = (F.col("branch_id") == one.branch_id) & (F.col("order_nbr") == one.order_nbr) & (F.col("bat_nbr") == one.bat_nbr)
    changed = (t.deliveries.withColumn("status", F.when(this, "C").otherwise(F.col("status")))
               .withColumn("lupd_datetime", F.when(this, F.lit(later).cast("timestamp_ntz")).otherwise(F.col("lupd_datetime"))))
    now = FrameTables(spark, {n: t[n] for n in names} | {"deliveries": changed})
    day = t.requests.filter((F.col("branch_id") == one.branch_id) & (F.col("order_nbr") == one.order_nbr)).first().order_date.date()
    assert lead_time.refresh_lead_time_mart(now, target, clock, later) == [day]
    whole = lead_time.lead_time_mart.build(now, as_of=later)
    stored = spark.read.parquet(target).select(*whole.columns)
    assert stored.exceptAll(whole).count() == 0 and whole.count() == stored.count()
