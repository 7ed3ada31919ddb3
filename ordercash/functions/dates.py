"""Calendar arithmetic with the semantics reports depend on."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ordercash.functions.text import col


def trunc_ntz(unit: str, c: str | Column) -> Column:
    """``date_trunc`` that keeps a zone-less timestamp zone-less."""
    return F.date_trunc(unit, col(c)).cast("timestamp_ntz")


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end: 10:00:59 -> 10:01:00 is 1."""
    return F.timestamp_diff("MINUTE", trunc_ntz("minute", start), trunc_ntz("minute", end))


def day_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-date boundaries crossed from start to end."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_start(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def sunday_week(c: str | Column) -> Column:
    """Week of the year starting on Sunday; days before the first Sunday are week 0."""
    d = F.to_date(col(c))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def hhmm(minutes: str | Column) -> Column:
    """Minutes as H:MM with unbounded hours: 6005 -> '100:05'."""
    m = col(minutes)
    return F.format_string("%d:%02d", F.floor(m / 60).cast("long"), F.pmod(m, F.lit(60)).cast("long"))


def add_hours(c: str | Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), col(c))


def sla_deadline(created: str | Column) -> Column:
    """Promised delivery time of an order created at ``created``.

    Monday to Thursday before noon: +36 h. Thursday noon to Friday noon: +72 h.
    Friday noon to Saturday noon: +84 h. Saturday from noon and Sunday: the
    next Tuesday at 12:00. Noon belongs to the later band.
    """
    c = col(created)
    dow = F.dayofweek(c)  # Sunday = 1 ... Saturday = 7
    pm = F.hour(c) >= 12
    tuesday_noon = F.timestamp_add(
        "HOUR", F.lit(12),
        F.date_add(F.to_date(c), F.when(dow == 1, 2).otherwise(3)).cast("timestamp_ntz"))
    return (F.when(dow.isin(2, 3, 4) | ((dow == 5) & ~pm), add_hours(c, 36))
             .when(((dow == 5) & pm) | ((dow == 6) & ~pm), add_hours(c, 72))
             .when(((dow == 6) & pm) | ((dow == 7) & ~pm), add_hours(c, 84))
             .otherwise(tuesday_noon))


def in_days(c: str | Column, start=None, end=None) -> Column:
    """Inclusive calendar-day window on a date or timestamp column.

    Written as a half-open range on the raw column so the bounds reach the
    Parquet scan as pushed filters. A missing bound is open.
    """
    c = col(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (c < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz"))
    return cond


def check_window(start, end) -> None:
    """Reject a window whose start lies after its end."""
    import datetime as _dt
    if start is None or end is None:
        return
    s = _dt.date.fromisoformat(str(start)[:10])
    e = _dt.date.fromisoformat(str(end)[:10])
    if s > e:
        raise ValueError(f"window start {s} is after its end {e}")
