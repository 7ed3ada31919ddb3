"""Totals of report runs against a direct sum."""

import datetime as dt
import random
from decimal import Decimal

from ordercash.plans import reporting

FACTS = "branch_id string, order_type string, slsper_id string, at timestamp, amt decimal(18,2)"
RUNS = "run_id int, from_date date, to_date date, branches array<string>, order_types array<string>, reps array<string>"


def test_run_totals_equal_a_direct_sum(spark):
    rng = random.Random(8)
    start = dt.datetime(2022, 1, 1, 9)
    facts = [(rng.choice(["B1", "B2", "all", None]), rng.choice(["IN", "CO", None]), rng.choice(["R1", "R2", "R3", None]),
              rng.choice([None, *(start + dt.timedelta(days=d) for d in range(80))]), rng.choice([None, 1, 5, 7])) for _ in range(600)]
    some = lambda values: rng.choice([None, rng.choices(values, k=rng.randrange(1, 4))])
    day = lambda: rng.choice([None, *(start.date() + dt.timedelta(days=d) for d in range(-5, 90))])
    runs = [(i, day(), day(), some(["B1", "B2", "all", "B9"]), some(["IN", "CO"]), some(["R1", "R2", "R3"])) for i in range(150)]
    runs.append((150, start.date(), start.date() + dt.timedelta(days=80), None, None, None))
    want = {}
    for run, first, last, *filters in runs:
        hits = [f[4] or 0 for f in facts if f[3] and first and last and first <= f[3].date() <= last
                and all(values is None or value in values for value, values in zip(f, filters))]
        if hits:
            want[run] = (len(hits), sum(hits))
    decimals = [(*f[:4], None if f[4] is None else Decimal(f[4])) for f in facts]
    got = reporting.run_totals(spark.createDataFrame(decimals, FACTS), spark.createDataFrame(runs, RUNS), "at", "amt")
    assert {r.run_id: (r.facts, r.amount) for r in got.collect()} == want
    assert len(want) > 30 and 150 in want
