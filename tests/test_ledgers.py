"""Statements, reconciliation, recalls, retention and customer history."""

import datetime as dt
from decimal import Decimal

import pytest

from ordercash.plans import expected_sql, inventory
from tests.compare import assert_same

QUERIES = {
    "lot_recall_trace": inventory.lot_recall_trace,
}
DAY = dt.date(2022, 1, 5)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, sf001, duck001, name):
    assert_same(QUERIES[name](spark, sf001), duck001, expected_sql(name))


def document(ref, kind, amount, day=DAY, **more):
    return {"branch_id": "B", "bat_nbr": "1", "ref_nbr": ref, "doc_type": kind, "doc_date": day, "cust_id": " kh1",
            "orig_doc_amt": Decimal(amount), "doc_bal": Decimal(0), "rlsed": True, **more}
