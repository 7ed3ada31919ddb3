"""Fulfilment reports: delivery attempts, order status, deadlines and lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import DELIVERED
from ordercash.functions.dates import hhmm, in_days, minute_boundaries, month_start, sla_deadline
from ordercash.operators import fulfilment as ops
from ordercash.plans import job


@job
def latest_delivery(t) -> DataFrame:
    """Latest attempt of every request in every book, with status, ship time and attempt count."""
    return ops.latest_attempts(t.deliveries)


@job
def order_status(t) -> DataFrame:
    """One fulfilment status per request from request, invoice, book and delivery codes."""
    return ops.order_status(t.requests, t.invoices, t.deliveries, t.books)


@job
def sla_deadline_report(t) -> DataFrame:
    """Promised delivery deadline of each request from the weekday and hour it was created."""
    return t.requests.select("branch_id", "order_nbr", F.col("crtd_datetime").alias("created"),
                             sla_deadline("crtd_datetime").alias("deadline"))


def _freshness(t):
    """The latest update time in the delivery attempts, as a one-row frame."""
    return t.deliveries.agg(F.max("lupd_datetime").alias("_as_of"))


@job
def on_time_status(t, as_of=None) -> DataFrame:
    """Whether each request was delivered by its promised deadline, as of a time.

    ``as_of`` defaults to the latest delivery update in the data; it is
    attached as a one-row broadcast, so its size is fixed.
    """
    reqs = t.requests.select("branch_id", "order_nbr", sla_deadline("crtd_datetime").alias("deadline"))
    done = ops.completion_times(t.deliveries, t.books)
    rows = reqs.join(done, ops.REQUEST_KEY, "left")
    if as_of is not None:
        clock = F.lit(as_of).cast("timestamp_ntz")
    else:
        rows = rows.crossJoin(F.broadcast(_freshness(t)))
        clock = F.col("_as_of")
    return rows.select("branch_id", "order_nbr", "deadline", "done",
                       ops.on_time(F.col("deadline"), F.col("done"), clock).alias("on_time"))


@job
def delivery_lead_time(t, since=None) -> DataFrame:
    """Minutes from request creation to the last update of each completed attempt.

    ``since`` limits requests by order date (inclusive); None takes all.
    """
    reqs = t.requests.filter(in_days("order_date", since, None)).select(
        "branch_id", "order_nbr", F.col("crtd_datetime").alias("_created"))
    done = t.deliveries.filter(F.col("status") == DELIVERED).select(
        "branch_id", "bat_nbr", "order_nbr", "sequence", "lupd_datetime")
    books = t.books.select("branch_id", "bat_nbr", F.col("slsper_id").alias("driver"), "delivery_unit")
    return (done.join(reqs, ops.REQUEST_KEY).join(books, ["branch_id", "bat_nbr"], "left")
                .select("branch_id", "order_nbr", "bat_nbr", "sequence", "driver", "delivery_unit",
                        minute_boundaries("_created", "lupd_datetime").alias("minutes")))


@job
def order_milestones(t, since=None) -> DataFrame:
    """Time and minutes per stage for finished deliveries or outside-carrier handovers."""
    reqs = t.requests.filter(in_days("order_date", since, None))
    rows = ops.stage_minutes(ops.request_milestones(reqs, t.invoices, t.deliveries, t.books))
    return rows.select("branch_id", "order_nbr", "created", "approved", "invoiced", "booked", "closed",
                       "delivered", "approve_min", "invoice_min", "book_min", "close_min", "deliver_min",
                       "total_min", hhmm("total_min").alias("total_hhmm"))


@job
def fulfilment_backlog(t, since=None) -> DataFrame:
    """Request lines in each open fulfilment stage, for requests ordered on or after ``since``."""
    reqs = t.requests.filter(in_days("order_date", since, None))
    stages = ops.backlog_stages(reqs, t.deliveries, t.books)
    lines = t.request_lines.select("branch_id", "order_nbr", "line_ref", "invt_id",
                                   F.col("line_qty").alias("qty"))
    return stages.join(lines, ops.REQUEST_KEY).select(
        "branch_id", "order_nbr", "line_ref", "stage", "invt_id", "qty")


@job
def first_attempt_delivery_rate(t) -> DataFrame:
    """Share of delivered requests per branch and month that succeeded on the first attempt."""
    per = (t.deliveries.groupBy(*ops.ATTEMPT_KEY)
           .agg(F.max(F.col("status") == DELIVERED).alias("delivered"),
                F.max((F.col("sequence") == 1) & (F.col("status") == DELIVERED)).alias("first_ok")))
    books = t.books.select("branch_id", "bat_nbr", month_start("issue_date").alias("month"))
    out = (per.join(books, ["branch_id", "bat_nbr"])
              .groupBy("branch_id", "month")
              .agg(F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
                   F.count(F.when(F.col("first_ok"), 1)).alias("first_ok"))
              .filter(F.col("delivered") > 0))
    return out.withColumn("rate", F.col("first_ok").cast("double") / F.col("delivered").cast("double"))


@job
def approx_lead_time_percentiles(t, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of creation-to-delivery minutes per branch and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), merged partially before the shuffle.
    """
    reqs = t.requests.select("branch_id", "order_nbr", "crtd_datetime")
    done = t.deliveries.filter(F.col("status") == DELIVERED).select("branch_id", "order_nbr", "lupd_datetime")
    rows = done.join(reqs, ops.REQUEST_KEY).select(
        "branch_id", month_start("crtd_datetime").alias("month"),
        minute_boundaries("crtd_datetime", "lupd_datetime").alias("minutes"))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (rows.groupBy("branch_id", "month")
                .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                .select("branch_id", "month", "n", F.col("_q")[0].cast("double").alias("p50"),
                        F.col("_q")[1].cast("double").alias("p90")))


@job
def latest_and_previous_attempt(t) -> DataFrame:
    """Each request's newest and second-newest delivery attempt side by side."""
    return ops.latest_two_attempts(t.deliveries)
