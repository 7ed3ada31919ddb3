"""Delivery calendar from a hand-built schedule: weekly, odd and even weeks, start week and cut-off."""

import datetime as dt

from ordercash.plans.calendar import delivery_calendar


def test_calendar_parity_and_start(spark):
    s = spark.createDataFrame(
        [("S1", "D1", "W1", "W", None, "O", "", "E", None, 5)],
        "state string, district string, ward string, mon string, tue string, wed string, thu string, "
        "fri string, sat string, lead_hours int")
    # 2021-09-02 is a Thursday: +2 days is Saturday, so the first week is Monday 2021-08-30.
    rows = delivery_calendar(s, "2021-09-02").collect()
    got = sorted((r.delivery_date, r.code) for r in rows)
    mondays = [dt.date(2021, 8, 30) + dt.timedelta(days=7 * i) for i in range(4)]
    want = [(m, "W") for m in mondays]
    want += [(m + dt.timedelta(days=2), "O") for m in mondays if (m + dt.timedelta(days=2)).isocalendar()[1] % 2 == 1]
    want += [(m + dt.timedelta(days=4), "E") for m in mondays if (m + dt.timedelta(days=4)).isocalendar()[1] % 2 == 0]
    assert got == sorted(want)
    first = [r for r in rows if r.delivery_date == mondays[0]][0]
    assert first.order_cutoff == dt.datetime(2021, 8, 29, 19, 0)
