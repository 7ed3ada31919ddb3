"""Debt events and tracking on a hand-built ledger, and payment application against SQL."""

import datetime as dt
from decimal import Decimal

from ordercash.plans import debt, expected_sql
from ordercash.sources.tables import FrameTables
from tests.compare import assert_same, frame

D = dt.datetime


def test_payment_application_matches_sql(spark, sf001, duck001):
    assert_same(debt.payment_application(spark, sf001), duck001, expected_sql("payment_application"))


def ledger(spark):
    inv = frame(spark, "invoices", [
        dict(branch_id="B1", order_nbr="I1", orig_order_nbr="R1", cust_id="K1", order_type="IN", status="C",
             order_date=D(2021, 9, 1), invc_nbr="1", invc_note="S", ar_bat_nbr="A", ar_ref_nbr="1",
             payments_form="C", terms="01", crtd_datetime=D(2021, 9, 1, 9)),
        dict(branch_id="B1", order_nbr="I2", orig_order_nbr="R2", cust_id="K1", order_type="IN", status="C",
             order_date=D(2021, 9, 1), invc_nbr="2", invc_note="S", ar_bat_nbr="A", ar_ref_nbr="2",
             payments_form="C", terms="01", crtd_datetime=D(2021, 9, 1, 9)),
        # I2 is cancelled two days later: a return.
        dict(branch_id="B1", order_nbr="C2", orig_order_nbr="I2", cust_id="K1", order_type="CO", status="C",
             order_date=D(2021, 9, 3), invc_nbr="2", invc_note="S", ar_bat_nbr="A", ar_ref_nbr="9",
             payments_form="C", terms="01", crtd_datetime=D(2021, 9, 3, 9))])
    docs = frame(spark, "ar_documents", [
        dict(branch_id="B1", bat_nbr="A", ref_nbr=r, cust_id="K1", slsper_id="REP", doc_type=k,
             doc_date=dt.date(2021, 9, d), orig_doc_amt=Decimal(a), doc_bal=Decimal(0), terms="01", rlsed=True,
             crtd_datetime=D(2021, 9, d, 10))
        for r, k, a, d in [("1", "IN", 100, 1), ("2", "IN", 50, 1), ("P", "PP", 100, 4)]])
    adjs = frame(spark, "adjustments", [
        dict(branch_id="B1", bat_nbr="X", adjd_bat_nbr="A", adjd_ref_nbr="1", adjg_bat_nbr="A", adjg_ref_nbr="P",
             adj_amt=Decimal(100), adjg_doc_date=dt.date(2021, 9, 5), crtd_datetime=D(2021, 9, 4, 12))])
    details = frame(spark, "payment_details", [])
    books = frame(spark, "books", [dict(branch_id="B1", bat_nbr="K", slsper_id="DRV", delivery_unit="PN", status="C",
                                        issue_date=D(2021, 9, 2, 6), crtd_datetime=D(2021, 9, 2, 5))])
    dels = frame(spark, "deliveries", [
        dict(branch_id="B1", bat_nbr="K", order_nbr="R1", sequence=1, status="C", lupd_datetime=D(2021, 9, 2, 15)),
        dict(branch_id="B1", bat_nbr="K", order_nbr="R2", sequence=1, status="C", lupd_datetime=D(2021, 9, 2, 16))])
    custs = frame(spark, "customers", [dict(cust_id="K1", valid_from=D(2020, 1, 1), shop_type="NT",
                                            payments_form="C", terms="01", branch_id="B1")])
    lines = frame(spark, "invoice_lines", [dict(branch_id="B1", order_nbr="I1", line_ref="1", slsper_id="REP",
                                                sup_id="SUP", asm="AM", rsm="RM")])
    return FrameTables(spark, {"invoices": inv, "ar_documents": docs, "adjustments": adjs, "books": books,
                               "deliveries": dels, "customers": custs, "payment_details": details, "invoice_lines": lines})


def test_events_and_returns(spark):
    t = ledger(spark)
    got = sorted((r.invoice_nbr, r.event, r.event_date.day, float(r.amount), r.collector)
                 for r in debt.debt_events.build(t, cutover="2021-01-01").collect())
    assert got == [
        ("I1", "collected", 4, 100.0, "REP"), ("I1", "confirmed", 5, 100.0, "REP"),
        ("I1", "delivered", 2, 100.0, "DRV"), ("I1", "dispatched", 2, 100.0, "DRV"),
        ("I1", "listed", 4, 100.0, "REP"),
        ("I2", "dispatched", 2, 50.0, "DRV"), ("I2", "returned", 3, 50.0, "REP")]


def test_partial_return_leaves_the_rest_and_opening_replaces_dispatch(spark):
    t = ledger(spark)
    back = frame(spark, "invoices", [
        dict(branch_id="B1", order_nbr="X1", orig_order_nbr="I1", cust_id="K1", order_type="IR", status="C",
             order_date=D(2021, 9, 4), ar_bat_nbr="A", ar_ref_nbr="8", crtd_datetime=D(2021, 9, 4, 9))])
    credit = frame(spark, "ar_documents", [
        dict(branch_id="B1", bat_nbr="A", ref_nbr="8", cust_id="K1", slsper_id="REP", doc_type="CM",
             doc_date=dt.date(2021, 9, 4), orig_doc_amt=Decimal(30), doc_bal=Decimal(0), rlsed=True)])
    tables = FrameTables(spark, {n: getattr(t, n) for n in ("adjustments", "payment_details", "books", "deliveries", "customers", "invoice_lines")}
                         | {"invoices": t.invoices.unionByName(back), "ar_documents": t.ar_documents.unionByName(credit)})
    for cutover, added in (("2021-01-01", "dispatched"), ("2022-01-01", "opening")):
        got = sorted((r.event, float(r.amount)) for r in debt.debt_events.build(tables, cutover=cutover).collect()
                     if r.invoice_nbr == "I1")
        assert got == sorted([("collected", 100.0), ("confirmed", 100.0), ("delivered", 100.0), (added, 100.0),
                              ("listed", 100.0), ("returned", 30.0)])


def test_tracking_closing_and_exclusion(spark):
    t = ledger(spark)
    rows = debt.debt_tracking_report.build(t, cutover="2021-01-01").collect()
    by = {(r.request_nbr, r.collector, r.event_date.day): r for r in rows}
    assert float(by[("R1", "REP", 5)].closing) == -100.0 and by[("R1", "REP", 5)].confirmed_flag == 1
    assert float(by[("R2", "DRV", 2)].closing) == 50.0
    assert float(by[("R2", "REP", 3)].closing) == -50.0
    assert debt.debt_tracking_report.build(t, cutover="2021-01-01", excluded_pairs=("NT_TM",)).count() == 0
    owners = {r.owner for r in debt.debt_tracking_by_owner.build(t, cutover="2021-01-01").collect()}
    assert owners == {"MDS"}


def applied(ref, amount, payer, lines, day=6):
    """An application to document ``ref`` with account lines of (batch status, account, amount)."""
    key = dict(branch_id="B1", bat_nbr=f"X{payer}", adjd_bat_nbr="A", adjd_ref_nbr=ref, adjg_bat_nbr="A", adjg_ref_nbr=payer)
    return (dict(key, adj_amt=Decimal(amount), adjg_doc_date=dt.date(2021, 9, day), crtd_datetime=D(2021, 9, day)),
            [dict(key, line_ref=str(i), batch_status=s, account_id=a, amt=Decimal(x), crtd_datetime=D(2021, 9, day - 1))
             for i, (s, a, x) in enumerate(lines)])


def test_only_what_was_really_paid_counts(spark):
    t = ledger(spark)
    made = [applied("1", 60, "P1", [("C", "1111", 50), ("C", "711", 10)]),   # 10 are other income
            applied("1", 20, "P2", [("H", None, 20)]),                         # listed, not yet confirmed
            applied("1", 15, "P3", [("V", "1111", 15)]),                       # void
            applied("1", 30, "8", [("C", None, 30)])]                          # the credit for returned goods
    back = frame(spark, "invoices", [dict(branch_id="B1", order_nbr="X1", orig_order_nbr="I1", order_type="IR", status="C",
                                          order_date=D(2021, 9, 4), ar_bat_nbr="A", ar_ref_nbr="8")])
    docs = frame(spark, "ar_documents", [
        dict(branch_id="B1", bat_nbr="A", ref_nbr=r, doc_type=k, orig_doc_amt=Decimal(30), doc_date=dt.date(2021, 9, 4),
             crtd_datetime=D(2021, 9, 4)) for r, k in [("8", "CM"), ("P1", "PP"), ("P2", "PP"), ("P3", "PP")]])
    # A sale that is in no closed book yet owes nothing here, whatever was paid on it.
    early = frame(spark, "invoices", [dict(branch_id="B1", order_nbr="I3", orig_order_nbr="R3", order_type="IN", status="C",
                                           order_date=D(2021, 9, 1), invc_nbr="3", invc_note="S", ar_bat_nbr="A", ar_ref_nbr="2")])
    tables = FrameTables(spark, {n: getattr(t, n) for n in ("books", "deliveries", "customers", "invoice_lines")} | {
        "invoices": t.invoices.unionByName(back).unionByName(early), "ar_documents": t.ar_documents.unionByName(docs),
        "adjustments": frame(spark, "adjustments", [a for a, _ in made]),
        "payment_details": frame(spark, "payment_details", [x for _, lines in made for x in lines])})
    events = debt.debt_events.build(tables, cutover="2021-01-01").collect()
    got = sorted((r.event, int(r.amount), r.event_date.day) for r in events if r.invoice_nbr == "I1")
    assert got == [("collected", 20, 4), ("collected", 50, 4), ("confirmed", 50, 6), ("delivered", 100, 2), ("dispatched", 100, 2),
                   ("listed", 20, 5), ("listed", 50, 5), ("returned", 30, 4)]
    assert not [r for r in events if r.invoice_nbr == "I3"]


def test_a_window_gives_the_events_of_its_days(spark, sf001):
    whole = debt.debt_events(spark, sf001).toPandas()
    for start, end in [("2021-09-14", "2021-09-14"), ("2022-04-20", None), (None, "2021-05-20")]:
        part = debt.debt_events(spark, sf001, start=start, end=end).toPandas()
        day = whole["event_date"].astype(str)
        want = whole[(day >= (start or "")) & (day <= (end or "9"))]
        assert len(part) and sorted(map(str, part.values.tolist())) == sorted(map(str, want.values.tolist()))
