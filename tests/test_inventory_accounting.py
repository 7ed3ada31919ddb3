"""Stock movements and the invoice register against SQL; reward allocation and the feed by invariants."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordercash.plans import accounting, inventory, expected_sql
from ordercash.sources.tables import FrameTables
from tests.compare import assert_same, frame


def test_stock_movements_match_sql(spark, sf001, duck001):
    assert_same(inventory.stock_movements(spark, sf001), duck001, expected_sql("stock_movements"))


def test_invoice_register_matches_sql(spark, sf001, duck001):
    assert_same(inventory.invoice_register(spark, sf001), duck001, expected_sql("invoice_register"))


def test_rewards_add_up_and_remainder_goes_to_lowest_rate(spark):
    lines = frame(spark, "invoice_lines", [
        dict(branch_id="B1", order_nbr="I1", line_ref=str(i), line_qty=Decimal(1), sls_price=Decimal(p),
             tax_rate=Decimal(r), doc_disc_amt=Decimal(d))
        for i, (p, r, d) in enumerate([(100, 5, 10), (100, 8, 0), (100, 10, 0)])])
    inv = frame(spark, "invoices", [dict(branch_id="B1", order_nbr="I1", order_type="IN", status="C")])
    got = {float(r.tax_rate): float(r.allocated) for r in accounting.reward_allocation.build(
        FrameTables(spark, {"invoice_lines": lines, "invoices": inv})).collect()}
    # 10 over three equal values: 3.33 rounds to 3 each, the lowest rate takes the remaining 1.
    assert got == {5.0: 4.0, 8.0: 3.0, 10.0: 3.0}


def test_reward_allocation_sums_on_data(spark, sf001):
    df = accounting.reward_allocation(spark, sf001)
    bad = (df.groupBy("branch_id", "order_nbr").agg(F.sum("allocated").alias("a"), F.first("reward").alias("r"))
             .filter(F.col("a") != F.col("r")))
    assert df.count() > 0 and bad.count() == 0


def test_feed_rows_and_same_day_cancellations(spark, sf001, duck001):
    feed = accounting.accounting_feed(spark, sf001)
    kinds = {r.row_kind for r in feed.select("row_kind").distinct().collect()}
    assert kinds == {"sold", "gift", "reward"}
    dropped = duck001.sql("""
        SELECT s.branch_id, s.order_nbr FROM invoices s JOIN invoices c
          ON s.branch_id = c.branch_id AND s.invc_nbr = c.invc_nbr AND s.invc_note = c.invc_note
        WHERE s.status = 'C' AND c.status = 'C' AND s.order_type IN ('IN', 'IO', 'EP', 'NP')
          AND c.order_type IN ('CO', 'HK') AND CAST(s.order_date AS DATE) = CAST(c.order_date AS DATE)""").fetchall()
    keys = {(r.branch_id, r.order_nbr) for r in feed.select("branch_id", "order_nbr").distinct().collect()}
    assert dropped and not keys & {tuple(x) for x in dropped}
