"""Loyalty rules on hand-built programmes, ledgers and orders."""

import datetime as dt
from decimal import Decimal

from ordercash.operators import loyalty as ops
from ordercash.plans import loyalty
from ordercash.sources.tables import FrameTables
from tests.compare import frame

D = dt.date


def progs(spark):
    return spark.createDataFrame(
        [("PM", "M", 0, "A", D(2021, 1, 1), D(2021, 12, 31)), ("PQ", "Q", 0, "A", D(2021, 1, 1), D(2021, 12, 31)),
         ("PS", "S", 30, "A", D(2021, 1, 1), D(2021, 12, 31)), ("PO", "O", 0, "A", D(2021, 1, 1), D(2021, 12, 31)),
         ("PC", "C", 0, "U", D(2021, 1, 1), D(2021, 8, 15))],
        "prog_id string, cadence string, validity_days int, apply_type string, from_date date, to_date date")


def entry(prog, kind, day, line="00000", redeem="00000", status="C", **more):
    return dict(programme_id=prog, branch_id="B1", cust_id=more.pop("cust", "K1"), entry_type=kind, entry_date=day, line_ref=line,
                redeem_ref=redeem, status=status, amt=Decimal(more.pop("amt", 0)), **more)


def closing(prog, line, start, end, amt=5, reward=0, **more):
    return entry(prog, "CL", end + dt.timedelta(days=1), line, from_date=start, to_date=end, amt=amt, reward=Decimal(reward), **more)


def test_period_start_and_end(spark):
    ledger = frame(spark, "loyalty_ledger", [
        *[entry(p, "EN", D(2021, 2, 10)) for p in ("PM", "PQ", "PS", "PO", "PC")],
        entry("PM", "EN", D(2021, 2, 10), status="H", cust="K2"), entry("PM", "EN", D(2021, 2, 10), status="V", cust="K3"),
        closing("PM", "00001", D(2021, 5, 1), D(2021, 5, 31)), closing("PQ", "00001", D(2021, 4, 1), D(2021, 6, 30)),
        closing("PO", "00001", D(2021, 2, 10), D(2021, 3, 10))])
    firsts = spark.createDataFrame([("PS", "B1", "K1", D(2021, 7, 20), "X")],
                                   "prog_id string, branch_id string, cust_id string, first_order_date date, first_order_nbr string")
    starts = ops.period_start(ops.enrolments(ledger), ops.closings(ledger), progs(spark), firsts, "2021-08-01")
    overrides = spark.createDataFrame([("PQ", "B1", "K1", D(2021, 8, 20))],
                                      "prog_id string, branch_id string, cust_id string, period_end date")
    got = {r.prog_id: (r.period_from, r.period_to) for r in ops.period_end(starts, overrides, "2021-08-01").collect()}
    assert got == {
        "PM": (D(2021, 6, 1), D(2021, 6, 30)),        # next calendar month after the last closing
        "PQ": (D(2021, 7, 1), D(2021, 8, 20)),        # next quarter; the manual end wins
        "PS": (D(2021, 7, 20), D(2021, 8, 1)),        # first order; least of today and first order + 30
        "PC": (D(2021, 2, 10), D(2021, 8, 15)),       # year capped by the programme end
    }                                                  # PO closed once: no further period; K2 and K3 not approved


def test_closings_and_what_is_left_of_their_rewards(spark):
    d = D(2021, 6, 1)
    rows = [entry("PM", "EN", D(2021, 1, 5), level_id="M1"),
            closing("PM", "00001", D(2021, 1, 1), D(2021, 1, 31), 12345678, 100, level_type="P", bonus=Decimal(2)),
            closing("PM", "00002", D(2021, 2, 1), D(2021, 2, 28), 10, 50, level_type="M", bonus=Decimal(50), reward_back=Decimal(10)),
            closing("PM", "00003", D(2021, 3, 1), D(2021, 3, 31), 10, 70),
            # 130 spent on a reward of 100: the 30 too many are taken from the second closing.
            entry("PM", "RD", d, "00001", "00001", amt=80), entry("PM", "RD", d, "00001", "00002", amt=50),
            entry("PM", "RD", d, "00003", "00001", amt=5),
            entry("PM", "EN", d, cust="K2"), closing("PM", "00001", d, d, 1, 20, cust="K2"),
            entry("PM", "RD", d, "00001", "00001", cust="K2", amt=25),
            entry("PM", "EN", d, cust="K3", status="V"), closing("PM", "00001", d, d, 1, 20, cust="K3")]
    ledger = frame(spark, "loyalty_ledger", rows + rows[:5])  # copies count once
    got = {(r.cust_id, r.line_ref): tuple(map(int, (r.by_level, r.used, r.available, r.open, r.overspent)))
           for r in ops.closings(ledger).collect()}
    assert got == {("K1", "00001"): (246914, 130, 0, 0, 0), ("K1", "00002"): (50, 0, 60, 25, 0), ("K1", "00003"): (0, 5, 65, 70, 0),
                   ("K2", "00001"): (0, 25, 0, 0, 5)}


def shop(spark):
    """One programme, one customer enrolled on 10 February with January to March closed, and sales around that."""
    sales = [("S1", D(2021, 2, 1), "C", 1),    # before enrolment
             ("S2", D(2021, 3, 5), "C", 2),    # settled, returned later
             ("S3", D(2021, 4, 5), "C", 4),    # open
             ("S4", D(2021, 4, 6), "C", 8),    # cancelled the same day
             ("S5", D(2021, 4, 2), "V", 16),   # void
             ("S6", D(2021, 4, 8), "C", 32)]   # open, one of two pieces returned
    inv, lines, reqs, req_lines = [], [], [], []
    for nbr, day, status, price in sales:
        when = dt.datetime(day.year, day.month, day.day)
        inv.append(dict(branch_id="B1", order_nbr=nbr, orig_order_nbr="R" + nbr, cust_id=" k1", order_type="IN", status=status,
                        order_date=when, invc_nbr=nbr, invc_note="A"))
        lines.append(dict(branch_id="B1", order_nbr=nbr, line_ref="1", original_line_ref="1", invt_id="X", free_item=False,
                          line_qty=Decimal(2), sls_price=Decimal(price), disc_amt=Decimal(1)))
        reqs.append(dict(branch_id="B1", order_nbr="R" + nbr, approve_datetime=when))
        req_lines.append(dict(branch_id="B1", order_nbr="R" + nbr, line_ref="1", unit_mult_div="M", unit_rate=Decimal(10)))
    for nbr, sale, day, kind, qty in [("C4", "S4", 6, "CO", 2), ("T2", "S2", 20, "IR", 2), ("T6", "S6", 21, "IR", 1)]:
        inv.append(dict(branch_id="B1", order_nbr=nbr, orig_order_nbr=sale, cust_id="K1", order_type=kind, status="C",
                        order_date=dt.datetime(2021, 4, day), invc_nbr=sale if kind == "CO" else nbr, invc_note="A"))
        lines.append(dict(branch_id="B1", order_nbr=nbr, line_ref="1", invt_id="X", free_item=False, line_qty=Decimal(qty)))
    ledger = [entry("PM", "EN", D(2021, 2, 10)), closing("PM", "00001", D(2021, 1, 1), D(2021, 3, 31), 4, 10)]
    customers = [dict(cust_id="K1", branch_id="B1", cust_name="Nhà thuốc Ánh", state="HN", valid_from=dt.datetime(2021, 1, 1))]
    frames = {"invoices": inv, "invoice_lines": lines, "requests": reqs, "request_lines": req_lines, "loyalty_ledger": ledger,
              "customers": customers}
    return (FrameTables(spark, {name: frame(spark, name, rows) for name, rows in frames.items()}),
            loyalty.Programmes(progs(spark).filter("prog_id = 'PM'"), spark.createDataFrame([("PM", "X")], "prog_id string, invt_id string")))


def test_accumulated_value_first_order_and_open_period(spark):
    t, p = shop(spark)
    assert [(int(r.value), r.orders) for r in loyalty.accumulation_value(t, p).collect()] == [(72, 2)]  # S3 and S6
    assert [r.first_order_nbr for r in loyalty.first_qualifying_order(t, p).collect()] == ["S2"]
    assert [(r.period_from, r.period_to) for r in loyalty.loyalty_open_periods(t, p, "2021-04-30").collect()] == [
        (D(2021, 4, 1), D(2021, 4, 30))]


def test_progress_and_order_detail(spark):
    t, p = shop(spark)
    got = {r.order_nbr: (r.kind, int(r.value)) for r in loyalty.loyalty_progress(t, p).collect()}
    assert got == {"S3": ("sale", 8), "S6": ("sale", 64), "T2": ("return", -4), "T6": ("return", -32)}
    got = {(r.order_nbr, r.mode, r.kind, int(r.value)) for r in loyalty.loyalty_order_detail(t, p, "2021-04-30").collect()}
    assert got == {("S2", "closed", "sale", 4), ("S3", "open", "sale", 8), ("S6", "open", "sale", 64),
                   ("T2", "open", "return", 4), ("T6", "open", "return", 32)}


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_items_join_only_programmes_of_the_customer(spark):
    t, p = shop(spark)
    by_item = [line for line in optimized(loyalty.enrolled_orders(t, p)).splitlines() if "Join" in line and "(invt_id#" in line]
    assert by_item and all("(prog_id#" in line for line in by_item)


def test_progress_works_out_qualifying_lines_once(spark):
    t, p = shop(spark)
    assert "approve_datetime" in optimized(loyalty.enrolled_orders(t, p))
    assert "approve_datetime" not in optimized(loyalty.loyalty_progress(t, p))


def test_closed_results_under_filters(spark):
    t, _ = shop(spark)
    closed = loyalty.loyalty_closed_results.build
    assert [(r.cust_name, int(r.lifetime_value), int(r.available)) for r in closed(t, text="anh").collect()] == [("Nhà thuốc Ánh", 4, 10)]
    assert closed(t, branches=["B1"], province="HN", closed_from="2021-04-01", closed_to="2021-04-01").count() == 1
    for other in (dict(branches=["B2"]), dict(province="SG"), dict(text="zz"), dict(closed_from="2021-04-02")):
        assert closed(t, **other).count() == 0
