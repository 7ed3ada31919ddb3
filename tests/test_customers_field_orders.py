"""Customer, field and order-book queries against their expected SQL, plus hand-built cases."""

import datetime as dt
from decimal import Decimal

import pytest

from ordercash.plans import field, orders, expected_sql
from ordercash.sources.tables import FrameTables
from tests.compare import assert_same, frame

QUERIES = {
    "visit_pairing": field.visit_pairing,
    "repeated_row_audit": field.repeated_row_audit,
    "rep_monthly_performance": field.rep_monthly_performance,
    "order_book": orders.order_book,
    "unprocessed_orders": orders.unprocessed_orders,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf001, duck001, name):
    assert_same(QUERIES[name](spark, sf001), duck001, expected_sql(name))


def test_visit_pairing_window(spark):
    d = dt.datetime
    chk = frame(spark, "checkins", [
        dict(branch_id="B1", slsper_id="S1", cust_id=None, visit_id="V1", check_type="IO", update_time=d(2021, 9, 1, 9)),
        dict(branch_id="B1", slsper_id="S1", cust_id=" k1", visit_id="V1", check_type="OO", update_time=d(2021, 9, 1, 10)),
        dict(branch_id="B1", slsper_id="S1", cust_id=" k1", visit_id="V1", check_type="OO", update_time=d(2021, 9, 1, 10)),
        dict(branch_id="B1", slsper_id="S1", cust_id="K1", visit_id="V2", check_type="OO", update_time=d(2021, 9, 2, 23, 30)),
        dict(branch_id="B1", slsper_id="S1", cust_id="K1", visit_id="V3", check_type="DE", update_time=d(2021, 9, 2, 8))])
    reqs = frame(spark, "requests", [
        dict(branch_id="B1", order_nbr="R2", slsper_id="S1", cust_id="k1 ", crtd_datetime=d(2021, 9, 1, 11)),
        dict(branch_id="B1", order_nbr="R1", slsper_id="S1", cust_id="K1", crtd_datetime=d(2021, 9, 1, 11)),
        dict(branch_id="B1", order_nbr="R0", slsper_id="S1", cust_id="K1", crtd_datetime=d(2021, 9, 1, 11, 1)),
        dict(branch_id="B1", order_nbr="R3", slsper_id="S1", cust_id="K1", crtd_datetime=d(2021, 9, 2, 0, 20)),
        dict(branch_id="B1", order_nbr="R4", slsper_id="S1", cust_id="K1", crtd_datetime=d(2021, 9, 3, 0, 31))])
    got = {r.visit_id: (r.cust_id, r.order_nbr) for r in field.visit_pairing.build(
        FrameTables(spark, {"checkins": chk, "requests": reqs})).collect()}
    # V1 ends at 10:00, +60 min admits 11:00 (R1 before R2 on the number tie); V2 starts the day at 00:00.
    assert got == {"V1": ("K1", "R1"), "V2": ("K1", "R3")}


def test_order_book_rejects_reversed_window(spark, sf001):
    with pytest.raises(ValueError):
        orders.order_book(spark, sf001, start="2021-09-02", end="2021-09-01")


def test_order_book_falls_back_to_request_lines(spark):
    reqs = frame(spark, "requests", [dict(branch_id="B1", order_nbr="R1", status="C", order_date=dt.datetime(2021, 9, 1)),
                                     dict(branch_id="B1", order_nbr="R2", status="H", order_date=dt.datetime(2021, 9, 1)),
                                     dict(branch_id="B2", order_nbr="R1", status="C", order_date=dt.datetime(2021, 9, 1))])
    rl = frame(spark, "request_lines", [
        dict(branch_id="B1", order_nbr="R1", line_ref="1", invt_id="A", line_qty=Decimal(2), sls_price=Decimal(110),
             free_item=False, tax_id="VAT10"),
        dict(branch_id="B1", order_nbr="R2", line_ref="1", invt_id="A", line_qty=Decimal(3), sls_price=Decimal(105),
             free_item=False, tax_id=None),
        dict(branch_id="B2", order_nbr="R1", line_ref="1", invt_id="B", line_qty=Decimal(1), sls_price=Decimal(105),
             free_item=True, tax_id="VAT05")])
    inv = frame(spark, "invoices", [
        dict(branch_id="B1", order_nbr="I1", orig_order_nbr="R1", order_type="IN", status="C"),
        dict(branch_id="B1", order_nbr="I0", orig_order_nbr="R1", order_type="IN", status="V")])
    il = frame(spark, "invoice_lines", [
        dict(branch_id="B1", order_nbr="I1", line_ref="1", invt_id="A", line_qty=Decimal(2), sls_price=Decimal(105),
             free_item=False, tax_rate=Decimal(5)),
        dict(branch_id="B1", order_nbr="I0", line_ref="1", invt_id="A", line_qty=Decimal(2), sls_price=Decimal(105),
             free_item=False, tax_rate=Decimal(5))])
    lots = frame(spark, "lots", [
        dict(branch_id="B1", order_nbr="I1", om_line_ref="1", lot_ser_nbr="L1", qty=Decimal("1.5")),
        dict(branch_id="B1", order_nbr="I1", om_line_ref="1", lot_ser_nbr="L2", qty=Decimal("0.5"))])
    t = FrameTables(spark, {"requests": reqs, "request_lines": rl, "invoices": inv, "invoice_lines": il, "lots": lots})
    got = sorted((r.branch_id, r.request_nbr, r.invoice_nbr, r.lot_ser_nbr, r.source, r.status,
                  float(r.amount_after_vat), float(r.amount_before_vat)) for r in orders.order_book.build(t).collect())
    assert got == [
        ("B1", "R1", "I1", "L1", "invoice", "C", 157.5, 150.0),
        ("B1", "R1", "I1", "L2", "invoice", "C", 52.5, 50.0),
        ("B1", "R2", None, None, "request", "H", 315.0, 315.0),
        ("B2", "R1", None, None, "request", "C", 0.0, 0.0)]


def test_visits_and_their_orders_share_a_row(spark):
    d = dt.datetime
    plans = spark.createDataFrame(
        [("B1", "REP", "K1", "R1", 4, dt.date(2021, 9, 1), None)],   # Wednesdays
        "branch_id string, slsper_id string, cust_id string, route_id string, weekday int, valid_from date, valid_to date")
    checkins = frame(spark, "checkins", [
        dict(branch_id="B1", slsper_id="REP", cust_id=c, visit_id=v, check_type=k, update_time=d(2021, 9, day, hour))
        for c, v, day in [("K1", "V1", 1), ("K2", "V2", 2), ("K3", "V3", 2)] for k, hour in [("IO", 9), ("OO", 10)]])
    requests = frame(spark, "requests", [
        dict(branch_id="B1", order_nbr=n, slsper_id="REP", cust_id=c, status=s, sales_route_id=r, insert_from=f, line_amt=Decimal(a),
             order_date=d(2021, 9, day))
        for n, c, s, r, f, a, day in [("1", "K1", "C", None, "PDA", 5, 1), ("2", "k2 ", "E", "R9", "WEB", 7, 2), ("3", "K3", "H", "R9", "PDA", 9, 2)]])
    t = FrameTables(spark, {"checkins": checkins, "requests": requests})
    got = {(r.cust_id, r.day.day): (r.route_id, r.planned, r.off_route, r.visited, r.ordered, int(r.pda_value), int(r.other_value))
           for r in field.visit_performance(t, plans, "2021-09-01", "2021-09-08").collect()}
    assert got == {("K1", 1): ("R1", 1, 0, 1, 1, 5, 0), ("K1", 8): ("R1", 1, 0, 0, 0, 0, 0),
                   ("K2", 2): ("R9", 0, 1, 1, 1, 0, 7),     # unplanned: the order names the route
                   ("K3", 2): (None, 0, 1, 1, 0, 0, 0)}     # not approved, so no order
    # Plans become days only after everything is grouped, so no group is built from repeated rows.
    plan = field.visit_performance(t, plans, "2021-09-01", "2021-09-08")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Aggregate")
