"""Delivery calendar: ward schedules expanded to dates over the coming weeks.

A schedule row holds, per ward, a code for each weekday Monday to Saturday:
'W' every week, 'O' odd ISO weeks, 'E' even ISO weeks, NULL or '' never,
and ``lead_hours``, the hours added to an order's time before it counts
for a delivery day.

Schedule columns: state, district, ward, mon, tue, wed, thu, fri, sat, lead_hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

DAYS = ["mon", "tue", "wed", "thu", "fri", "sat"]


def delivery_calendar(schedules: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Delivery dates of each ward over ``weeks`` weeks from the week of ``as_of`` + 2 days.

    Weekday columns are unpivoted (blank codes dropped), then each ward and
    weekday is expanded to its dates with one ``sequence`` per row; odd and
    even codes keep dates of matching ISO week parity. Work is per ward and
    weekday, bounded by ``weeks``.
    """
    start = dt.date.fromisoformat(str(as_of)[:10]) + dt.timedelta(days=2)
    monday = start - dt.timedelta(days=start.weekday())
    rows = (schedules.unpivot(["state", "district", "ward", "lead_hours"], DAYS, "weekday", "code")
                     .filter(F.trim(F.coalesce("code", F.lit(""))) != ""))
    offset = F.array_position(F.array(*[F.lit(d) for d in DAYS]), F.col("weekday")).cast("int") - 1
    first = F.date_add(F.lit(monday), offset)
    dates = F.sequence(first, F.date_add(first, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS"))
    out = rows.select("state", "district", "ward", "lead_hours", "weekday", F.upper(F.trim("code")).alias("code"),
                      F.explode(dates).alias("delivery_date"))
    odd = F.weekofyear("delivery_date") % 2 == 1
    keep = (F.col("code") == "W") | ((F.col("code") == "O") & odd) | ((F.col("code") == "E") & ~odd)
    return (out.filter(keep)
               .withColumn("order_cutoff", F.timestamp_add("HOUR", -F.coalesce("lead_hours", F.lit(0)),
                                                           F.col("delivery_date").cast("timestamp_ntz")))
               .select("state", "district", "ward", "delivery_date", "weekday", "code", "order_cutoff"))
