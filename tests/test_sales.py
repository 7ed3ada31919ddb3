"""Sales queries against their expected SQL, plus hand-built edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordercash.plans import sales
from ordercash.sources.tables import FrameTables, Tables
from tests.compare import frame

QUERIES = ["sell_out_report", "signed_revenue", "lot_expansion", "cancellation_matching",
           "io_return_exclusion", "replacement_redating", "reissue_resolution", "return_linking",
           "order_line_reconciliation", "vat_split", "customer_as_of_invoice",
           "document_sequence_numbers", "multi_invoice_requests", "requests_not_invoiced",
           "late_invoicing", "weekly_net_sales", "top_products_by_branch", "monthly_sales_cube",
           "gift_share_by_product", "lot_expiry_exposure", "lot_quantity_validation",
           "sales_hierarchy"]


def inv(branch, nbr, otype, day, status="C", invc=None, note="S1", orig="R1", sot="SO", cust="C1"):
    return dict(branch_id=branch, order_nbr=nbr, order_type=otype, status=status,
                order_date=dt.datetime(2022, *day), invc_nbr=invc, invc_note=note,
                orig_order_nbr=orig, sales_order_type=sot, cust_id=cust,
                crtd_datetime=dt.datetime(2022, *day, 9))


def line(branch, nbr, ref, qty, price, free=False, item="I1"):
    return dict(branch_id=branch, order_nbr=nbr, line_ref=ref, invt_id=item,
                line_qty=Decimal(qty), sls_price=Decimal(price), before_vat_price=Decimal(price),
                after_vat_amount=Decimal(qty) * Decimal(price), free_item=free)


def test_signed_revenue_examples(spark):
    invoices = frame(spark, "invoices", [inv("B1", "S", "IN", (3, 1)), inv("B1", "R", "IR", (3, 2)),
                                         inv("B1", "X", "ZZ", (3, 2))])
    lines = frame(spark, "invoice_lines", [line("B1", "S", "1", 2, 100), line("B1", "S", "2", 2, 100, True),
                                           line("B1", "R", "1", 2, 100), line("B1", "X", "1", 2, 100)])
    t = FrameTables(spark, {"invoices": invoices, "invoice_lines": lines})
    got = {(r.order_nbr, r.line_ref): float(r.signed_value) for r in sales.signed_revenue.build(t).collect()}
    assert got == {("S", "1"): 200.0, ("S", "2"): 0.0, ("R", "1"): -200.0, ("X", "1"): 0.0}


def test_lot_split_and_same_day_cancellation(spark):
    invoices = frame(spark, "invoices", [
        inv("B1", "S1", "IN", (3, 1), invc="9"), inv("B1", "C1", "CO", (3, 1), invc="9"),
        inv("B1", "S2", "IN", (3, 1), invc="8"), inv("B1", "C2", "HK", (3, 3), invc="8"),
        # same invoice number in another branch must not match
        inv("B2", "S3", "IN", (3, 1), invc="9"),
        inv("B1", "P1", "IN", (4, 30), orig="R9"), inv("B1", "RP1", "IN", (5, 2), orig="P1", sot="RP")])
    lines = frame(spark, "invoice_lines", [line("B1", n, "1", 10, 5) for n in ("S1", "C1", "S2", "C2", "P1", "RP1")]
                  + [line("B2", "S3", "1", 10, 5)])
    lots = frame(spark, "lots", [dict(branch_id="B1", order_nbr="S2", om_line_ref="1", lot_ser_nbr="L1", qty=Decimal(6)),
                                 dict(branch_id="B1", order_nbr="S2", om_line_ref="1", lot_ser_nbr="L2", qty=Decimal(4))])
    products = frame(spark, "products", [dict(invt_id="I1", class_id="THUOC", descr="x", stk_unit="BOX", lot_ser_track=True)])
    t = FrameTables(spark, {"invoices": invoices, "invoice_lines": lines, "lots": lots, "products": products})
    out = {(r.branch_id, r.order_nbr, r.lot_ser_nbr): (str(r.doc_date), float(r.gross_value))
           for r in sales.sell_out_report.build(t).collect()}
    assert ("B1", "S1", None) not in out and ("B1", "C1", None) not in out
    assert out[("B1", "S2", "L1")] == ("2022-03-01", 30.0)
    assert out[("B1", "S2", "L2")] == ("2022-03-01", 20.0)
    assert out[("B1", "C2", None)] == ("2022-03-03", -50.0)
    assert out[("B2", "S3", None)] == ("2022-03-01", 50.0)
    assert out[("B1", "RP1", None)][0] == "2022-04-30"
    april = sales.sell_out_report.build(t, start="2022-04-01", end="2022-04-30").collect()
    assert {r.order_nbr for r in april} == {"P1", "RP1"}
    with pytest.raises(ValueError):
        sales.sell_out_report.build(t, start="2022-05-01", end="2022-04-01")


def test_vat_split_rounds_half_away(spark):
    rows = [dict(branch_id="B", order_nbr="O", line_ref=str(i), tax_id=tax, after_vat_amount=Decimal(g),
                 invt_id="I", line_qty=Decimal(1), sls_price=Decimal(g), free_item=False,
                 before_vat_amount=Decimal(g), unit_mult_div="M", unit_rate=Decimal(1))
            for i, (tax, g) in enumerate([("VAT10", "100"), (None, "55.5"), ("VAT05", "-105"), ("VAT10", "5.5")])]
    t = FrameTables(spark, {"request_lines": frame(spark, "request_lines", rows)})
    got = {r.line_ref: (r.rate, float(r.net), float(r.tax)) for r in sales.vat_split.build(t).collect()}
    assert got["0"] == (10, 91.0, 9.0)
    assert got["1"] == (0, 56.0, -0.5)
    assert got["2"] == (5, -100.0, -5.0)
    assert got["3"] == (10, 5.0, 0.5)


def test_not_in_with_null_keeps_nothing_of_that_branch(spark):
    invoices = frame(spark, "invoices", [inv("B1", "I1", "IN", (3, 1), orig="R1"),
                                         inv("B2", "I2", "IN", (3, 1), orig=None)])
    requests = frame(spark, "requests", [
        dict(branch_id=b, order_nbr=n, status="C", order_date=dt.datetime(2022, 3, 1))
        for b, n in [("B1", "R1"), ("B1", "R2"), ("B2", "R3"), ("B3", "R4"), ("B3", None)]])
    t = FrameTables(spark, {"invoices": invoices, "requests": requests})
    got = {(r.branch_id, r.order_nbr) for r in sales.requests_not_invoiced.build(t).collect()}
    assert got == {("B1", "R2"), ("B3", "R4"), ("B3", None)}


def test_global_sequence_shares_numbers_across_branches(spark):
    invoices = frame(spark, "invoices", [inv("B1", "A", "IN", (3, 2)), inv("B2", "A", "IN", (3, 2)),
                                         inv("B1", "B", "IN", (3, 1)), inv("B1", "C", "IN", (3, 2)),
                                         inv("B1", "V", "IN", (3, 1), status="V")])
    t = FrameTables(spark, {"invoices": invoices})
    got = {(r.branch_id, r.order_nbr): r.seq for r in sales.document_sequence_numbers.build(t).collect()}
    assert got == {("B1", "B"): 1, ("B1", "A"): 2, ("B2", "A"): 2, ("B1", "C"): 3}


def test_odd_tables_run(spark):
    """Nulls, repeated rows and repeated keys must not break any query."""
    from tests.compare import data_dir
    for name in QUERIES:
        getattr(sales, name)(spark, data_dir("odd")).agg(F.count(F.lit(1))).collect()


@pytest.mark.parametrize("window", [("2021-08-01", "2021-08-31"), ("2021-05-01", "2021-05-01"),
                                    ("2022-01-15", None), (None, "2021-06-30")])
def test_windowed_sell_out_equals_whole_history_filtered(spark, sf001, window):
    from pyspark.sql import functions as F
    start, end = window
    whole = sales.sell_out_report(spark, sf001)
    if start:
        whole = whole.filter(F.col("doc_date") >= F.lit(start).cast("date"))
    if end:
        whole = whole.filter(F.col("doc_date") <= F.lit(end).cast("date"))
    got = sales.sell_out_report(spark, sf001, start=start, end=end)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_window_keeps_replacements_redated_into_it(spark):
    import datetime as dt
    from decimal import Decimal
    from ordercash.sources.tables import FrameTables, Tables
    from tests.compare import frame
    d = dt.datetime
    inv = frame(spark, "invoices", [
        dict(branch_id="B1", order_nbr="O1", orig_order_nbr="R1", order_type="IN", sales_order_type="SO", status="V",
             order_date=d(2021, 8, 5), invc_nbr="1", invc_note="S"),
        # Replacement keyed in September for an August invoice: counts in August.
        dict(branch_id="B1", order_nbr="P1", orig_order_nbr="O1", order_type="IN", sales_order_type="RP", status="C",
             order_date=d(2021, 9, 2), invc_nbr="2", invc_note="S"),
        # Replacement whose original is unknown keeps its own date.
        dict(branch_id="B1", order_nbr="P2", orig_order_nbr="ZZ", order_type="IN", sales_order_type="RP", status="C",
             order_date=d(2021, 8, 20), invc_nbr="3", invc_note="S"),
        # Replacement cancelled on its own (September) day: dropped with its cancellation.
        dict(branch_id="B1", order_nbr="P3", orig_order_nbr="O1", order_type="IN", sales_order_type="RP", status="C",
             order_date=d(2021, 9, 3), invc_nbr="4", invc_note="S"),
        dict(branch_id="B1", order_nbr="C3", orig_order_nbr="P3", order_type="CO", sales_order_type="SO", status="C",
             order_date=d(2021, 9, 3), invc_nbr="4", invc_note="S")])
    lines = frame(spark, "invoice_lines", [dict(branch_id="B1", order_nbr=n, line_ref="1", invt_id="A",
                                                line_qty=Decimal(1), sls_price=Decimal(10), before_vat_price=Decimal(9),
                                                free_item=False) for n in ("P1", "P2", "P3", "C3")])
    t = FrameTables(spark, {"invoices": inv, "invoice_lines": lines, "lots": frame(spark, "lots", []),
                            "products": frame(spark, "products", [dict(invt_id="A", class_id="THUOC")])})
    got = {(r.order_nbr, r.doc_date) for r in sales.sell_out_report.build(t, start="2021-08-01", end="2021-08-31").collect()}
    assert got == {("P1", dt.date(2021, 8, 5)), ("P2", dt.date(2021, 8, 20))}
    sept = {r.order_nbr for r in sales.sell_out_report.build(t, start="2021-09-01", end="2021-09-30").collect()}
    assert sept == set()


def test_filters_of_a_report_run(spark, sf001):
    t = Tables(spark, sf001)
    whole = sales.sell_out_as_booked(t, "2021-08-01", "2021-08-31").join(
        t.invoice_lines.select("branch_id", "order_nbr", "line_ref", "slsper_id"), ["branch_id", "order_nbr", "line_ref"]).toPandas()
    branch, kind, rep = whole.groupby(["branch_id", "order_type", "slsper_id"]).size().idxmax()
    for filters, want in [(dict(branches=[branch]), whole["branch_id"] == branch), (dict(order_types=[kind]), whole["order_type"] == kind),
                          (dict(reps=[rep]), whole["slsper_id"] == rep),
                          (dict(branches=[branch], order_types=[kind], reps=[rep]),
                           (whole["branch_id"] == branch) & (whole["order_type"] == kind) & (whole["slsper_id"] == rep))]:
        assert sales.sell_out_as_booked(t, "2021-08-01", "2021-08-31", **filters).count() == want.sum() > 0
