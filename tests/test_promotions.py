"""Promotion operators on hand-built discounts: list membership, levels, families and gift fallback."""

from decimal import Decimal

from pyspark.sql import functions as F

from ordercash.operators import promotions as promo
from ordercash.plans import promotions
from tests.compare import assert_same, frame


def discounts(spark, rows):
    return spark.createDataFrame(rows, "branch_id string, order_nbr string, disc_id string, disc_level string, "
                                       "family string, line_refs array<string>, free_item_id string, disc_descr string, "
                                       "programme_pct decimal(18,4)")


def test_attribution_levels_columns_and_mix(spark):
    lines = frame(spark, "invoice_lines", [
        dict(branch_id="B1", order_nbr="I1", line_ref="1", invt_id="A", disc_amt=Decimal(5), disc_pct=Decimal(5),
             group_disc_amt1=Decimal(2), group_disc_pct1=Decimal(2), line_qty=Decimal(2), sls_price=Decimal(50)),
        dict(branch_id="B1", order_nbr="I1", line_ref="2", invt_id="B", disc_amt=Decimal(0), disc_pct=Decimal(0),
             group_disc_amt1=Decimal(3), group_disc_pct1=Decimal(2), doc_disc_amt=None)])
    d = discounts(spark, [
        ("B1", "I1", "P1", "L", "PR", ["1"], None, "line promo", Decimal(5)),
        ("B1", "I1", "S1", "G", "SP", ["1", "2", "2"], "", "policy", Decimal(2)),
        ("B1", "I1", "A1", "D", "AC", ["1"], None, "reward", Decimal(1)),
        ("B1", "I1", "GF", "L", "PR", ["1", "2"], "X", "gift", None)])  # gift programme: not a cash discount
    att = promo.discount_attribution(lines, d)
    got = sorted((r.line_ref, r.disc_id, float(r.amount), None if r.pct is None else float(r.pct)) for r in att.collect())
    assert got == [("1", "A1", 1.0, 1.0), ("1", "P1", 5.0, 5.0), ("1", "S1", 2.0, 2.0), ("2", "S1", 3.0, 2.0)]
    cols = {r.line_ref: r for r in promo.promotion_columns(att).collect()}
    assert cols["1"].pr_codes == "P1" and float(cols["1"].sp_amount) == 2.0 and cols["2"].pr_codes is None
    mix = {r.line_ref: r.mix for r in promo.promotion_mix(att).collect()}
    assert mix == {"1": "AC+PR+SP", "2": "SP"}


def test_gift_attribution_falls_back_to_request(spark):
    gifts = spark.createDataFrame([("B1", "I1", "R1", "9", "X", Decimal(1)), ("B1", "I2", "R2", "9", "Y", Decimal(2)),
                                   ("B1", "I3", "R3", "9", "Z", Decimal(1))],
                                  "branch_id string, order_nbr string, request_nbr string, line_ref string, "
                                  "invt_id string, line_qty decimal(18,4)")
    inv = discounts(spark, [("B1", "I1", "GX", "L", "PR", ["1"], "X", "gift X", None)])
    req = discounts(spark, [("B1", "R2", "GY", "L", "PR", ["1"], "Y", "gift Y", None)])
    got = sorted((r.order_nbr, r.disc_id, r.source) for r in promo.free_item_attribution(gifts, inv, req).collect())
    assert got == [("I1", "GX", "invoice"), ("I2", "GY", "request"), ("I3", None, None)]


def test_reports_match_expected_sql(spark, sf001, duck001):
    assert_same(promotions.discount_attribution(spark, sf001), duck001, promotions.DISCOUNT_ATTRIBUTION_SQL)
    assert_same(promotions.promotion_columns(spark, sf001), duck001, promotions.PROMOTION_COLUMNS_SQL)
    assert_same(promotions.promotion_mix(spark, sf001), duck001, promotions.PROMOTION_MIX_SQL)


def test_line_discounts_add_up_to_the_programmes(spark, sf001):
    rows = promotions.discount_attribution(spark, sf001).groupBy("branch_id", "order_nbr", "disc_id", "disc_level", "pct").agg(
        F.sum("amount").alias("got"))
    given = spark.read.parquet(f"{sf001}/invoice_discounts.parquet").filter("free_item_id is null").groupBy(
        "branch_id", "order_nbr", F.col("programme_id").alias("disc_id"), "disc_level", F.col("disc_pct").alias("pct")).agg(
        F.sum("disc_amt").alias("want"))
    both = rows.join(given, ["branch_id", "order_nbr", "disc_id", "disc_level", "pct"], "full")
    assert both.count() > 0 and both.filter("got is null or want is null or abs(got - want) > 1").count() == 0


def test_returned_lines_carry_negative_discounts_and_every_gift_is_listed(spark, sf001):
    cash = promotions.cash_discount_report(spark, sf001)
    assert cash.filter("qty < 0 and amount < 0").count() > 0 and cash.filter("qty * amount < 0").count() == 0
    gifts = promotions.free_goods_report(spark, sf001)
    assert gifts.count() > 0 and gifts.filter("disc_id is null").count() == 0
