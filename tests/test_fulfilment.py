"""Fulfilment queries against their expected SQL, plus hand-built cases."""

import datetime as dt

import pytest

from ordercash.plans import fulfilment, expected_sql
from ordercash.sources.tables import FrameTables
from tests.compare import assert_same, frame

QUERIES = {
    "latest_delivery": fulfilment.latest_delivery,
    "order_status": fulfilment.order_status,
    "sla_deadline": fulfilment.sla_deadline_report,
    "on_time_status": fulfilment.on_time_status,
    "delivery_lead_time": fulfilment.delivery_lead_time,
    "order_milestones": fulfilment.order_milestones,
    "fulfilment_backlog": fulfilment.fulfilment_backlog,
    "first_attempt_delivery_rate": fulfilment.first_attempt_delivery_rate,
    "latest_and_previous_attempt": fulfilment.latest_and_previous_attempt,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf001, duck001, name):
    assert_same(QUERIES[name](spark, sf001), duck001, expected_sql(name))


def test_sla_examples(spark):
    # Thursday 11:59 -> Friday 23:59; Thursday 12:00 -> Sunday 12:00; Saturday 15:00 -> Tuesday 12:00;
    # Sunday 09:00 -> Tuesday 12:00; Monday 08:00 -> Tuesday 20:00.
    cases = {
        "A": (dt.datetime(2021, 9, 2, 11, 59), dt.datetime(2021, 9, 3, 23, 59)),
        "B": (dt.datetime(2021, 9, 2, 12, 0), dt.datetime(2021, 9, 5, 12, 0)),
        "C": (dt.datetime(2021, 9, 4, 15, 0), dt.datetime(2021, 9, 7, 12, 0)),
        "D": (dt.datetime(2021, 9, 5, 9, 0), dt.datetime(2021, 9, 7, 12, 0)),
        "E": (dt.datetime(2021, 9, 6, 8, 0), dt.datetime(2021, 9, 7, 20, 0)),
        "F": (dt.datetime(2021, 9, 3, 12, 0), dt.datetime(2021, 9, 7, 0, 0)),
    }
    reqs = frame(spark, "requests", [dict(branch_id="B1", order_nbr=k, crtd_datetime=v[0]) for k, v in cases.items()])
    got = {r.order_nbr: r.deadline for r in fulfilment.sla_deadline_report.build(
        FrameTables(spark, {"requests": reqs})).collect()}
    assert got == {k: v[1] for k, v in cases.items()}


def test_status_rules(spark):
    t0 = dt.datetime(2021, 9, 1, 8)
    reqs = frame(spark, "requests", [dict(branch_id="B1", order_nbr=n, status=s) for n, s in [
        ("R1", "E"), ("R2", "C"), ("R3", "C"), ("R4", "C"), ("R5", "C"), ("R6", "H"), ("R7", "C"), ("R8", "C")]])
    inv = frame(spark, "invoices", [
        dict(branch_id="B1", order_nbr="I2", orig_order_nbr="R2", order_type="IN", status="V"),
        dict(branch_id="B1", order_nbr="I3", orig_order_nbr="R3", order_type="IN", status="C", invc_nbr="9", invc_note="S"),
        dict(branch_id="B1", order_nbr="C3", orig_order_nbr="I3", order_type="CO", status="C", invc_nbr="9", invc_note="S"),
        dict(branch_id="B1", order_nbr="I4", orig_order_nbr="R4", order_type="IN", status="C"),
        dict(branch_id="B1", order_nbr="I5", orig_order_nbr="R5", order_type="IN", status="C"),
        dict(branch_id="B1", order_nbr="I7", orig_order_nbr="R7", order_type="IN", status="C"),
        dict(branch_id="B2", order_nbr="I8", orig_order_nbr="R8", order_type="IN", status="C"),  # other branch
    ])
    books = frame(spark, "books", [
        dict(branch_id="B1", bat_nbr="K1", status="C", delivery_unit="PN", crtd_datetime=t0),
        dict(branch_id="B1", bat_nbr="K2", status="C", delivery_unit="TP", crtd_datetime=t0),
        dict(branch_id="B1", bat_nbr="K0", status="H", delivery_unit="PN", crtd_datetime=t0 - dt.timedelta(days=1))])
    dels = frame(spark, "deliveries", [
        dict(branch_id="B1", bat_nbr="K1", order_nbr="R4", sequence=1, status="D"),
        dict(branch_id="B1", bat_nbr="K1", order_nbr="R4", sequence=2, status="C"),
        dict(branch_id="B1", bat_nbr="K0", order_nbr="R4", sequence=3, status="E"),  # older book loses
        dict(branch_id="B1", bat_nbr="K2", order_nbr="R5", sequence=1, status="H"),
        dict(branch_id="B1", bat_nbr="K1", order_nbr="R7", sequence=1, status="A")])
    t = FrameTables(spark, {"requests": reqs, "invoices": inv, "books": books, "deliveries": dels})
    got = {r.order_nbr: r.order_status for r in fulfilment.order_status.build(t).collect()}
    assert got == {"R1": "closed", "R2": "cancelled", "R3": "cancelled", "R4": "delivered", "R5": "delivered",
                   "R6": "new", "R7": "picked_up", "R8": "approved"}


def test_approx_percentiles_within_rank_error(spark, sf001, duck001):
    got = {(r.branch_id, r.month): r for r in fulfilment.approx_lead_time_percentiles(spark, sf001).collect()}
    rows = duck001.sql("""
        SELECT d.branch_id, CAST(date_trunc('month', r.crtd_datetime) AS DATE) AS month,
               list(date_diff('minute', r.crtd_datetime, d.lupd_datetime) ORDER BY 1) AS mins
        FROM deliveries d JOIN requests r ON r.branch_id = d.branch_id AND r.order_nbr = d.order_nbr
        WHERE d.status = 'C' GROUP BY 1, 2""").fetchall()
    assert len(rows) == len(got) and rows
    for branch, month, mins in rows:
        mins = sorted(mins)
        r = got[(branch, month)]
        n = len(mins)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = q * n
            ranks = [i + 1 for i, m in enumerate(mins) if m == v]
            assert ranks, (branch, month, v)
            assert min(abs(k - exact_rank) for k in ranks) <= max(1.0, 0.01 * n)
