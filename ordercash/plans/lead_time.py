"""The lead-time mart: request x line x lot with status, stage times, SLA and context.

Everything per request (status, milestones, SLA, last delivery problem, the
visit the request was taken in) is computed at request grain first and
joined to the lines last, so no per-request work is repeated per line or
lot. The result is written partitioned by order day. ``refresh_lead_time_mart``
keeps it up to date: it traces what changed to the order days it affects and
rewrites only those.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercash.functions.codes import BOOK_CLOSED, ISSUED, OUTSIDE_CARRIER, SALE_TYPES
from ordercash.functions.dates import in_days, minute_boundaries, sla_deadline
from ordercash.operators import field as field_ops
from ordercash.operators import fulfilment as ops
from ordercash.operators.promotions import programmes_per_line
from ordercash.plans import job
from ordercash.session import stage_path
from ordercash.sources import sinks
from ordercash.sources.tables import FrameTables, Tables

KEY = ["branch_id", "order_nbr"]


def _hours(minutes: str):
    return F.round(F.col(minutes) / 60.0, 2)


def request_facts(t, reqs: DataFrame, as_of) -> DataFrame:
    """Per request: status, milestones so far with stage hours, SLA deadline and result, last error, visit.

    The attempts and books are reduced once per request (``delivery_summary``)
    and that one result feeds the status, the milestones and the completion
    time. Milestones are filled as far as the order has got:
    booked and closed from its current book, delivered at the first completed
    attempt; outside-carrier orders end at book closing.
    """
    summary = ops.delivery_summary(t.deliveries, t.books)
    status = ops.order_status(reqs, t.invoices, t.deliveries, t.books, summary)
    base = reqs.select(*KEY, "cust_id", "slsper_id", "order_type", F.col("crtd_datetime").alias("created"),
                       F.col("approve_datetime").alias("approved"), F.to_date("order_date").alias("order_day"),
                       sla_deadline("crtd_datetime").alias("deadline"))
    invoiced = ops.first_invoice_after_approval(base.filter(F.col("approved").isNotNull()), t.invoices)
    errors = (t.order_log.filter((F.col("log_type") == "ER") & (F.trim("note") != ""))
              .groupBy(*KEY).agg(F.max(F.struct("crtd_datetime", "note")).alias("_error")))
    visits = (field_ops.visit_summary(t.checkins).filter(F.col("kind") == "visit")
              .withColumn("visit_date", F.to_date(F.coalesce("check_in", "check_out"))))
    paired = field_ops.pair_requests(visits, t.requests).filter(F.col("order_nbr").isNotNull())
    notes = (t.checkins.filter(F.trim("note") != "")
             .groupBy("visit_id").agg(F.min(F.struct("update_time", "note")).alias("_n")))
    # A request can be taken in one visit at most; the earliest wins if two claim it.
    visit_of = (paired.join(notes, "visit_id", "left")
                      .groupBy("branch_id", "order_nbr")
                      .agg(F.min(F.struct("check_in", "visit_id", F.col("_n.note").alias("note"))).alias("_v")))
    out = (base.join(status, KEY, "left").join(invoiced, KEY, "left").join(summary, KEY, "left")
               .join(visit_of, KEY, "left").join(errors, KEY, "left")
               .withColumn("booked", F.col("last.book_issued"))
               .withColumn("closed", F.when(F.col("last.book_status") == BOOK_CLOSED, F.col("last.book_closed_at")))
               .withColumn("delivered", F.col("delivered_at"))
               .withColumn("delivery_unit", F.col("last.book_unit"))
               .withColumn("done", F.coalesce("delivered_at", "handed_at")))
    end = F.when(F.col("delivery_unit") == OUTSIDE_CARRIER, F.col("closed")).otherwise(F.col("delivered"))
    out = ops.stage_minutes(out).withColumn("total_min", minute_boundaries(F.col("created"), end))
    clock = F.lit(as_of).cast("timestamp_ntz")
    return out.select(*base.columns, "order_status", "invoiced", "booked", "closed", "delivered", "delivery_unit",
                      _hours("approve_min").alias("approve_hours"), _hours("invoice_min").alias("invoice_hours"),
                      _hours("book_min").alias("book_hours"), _hours("close_min").alias("close_hours"),
                      _hours("deliver_min").alias("deliver_hours"), _hours("total_min").alias("total_hours"),
                      "done", ops.on_time(F.col("deadline"), F.col("done"), clock).alias("on_time"),
                      F.col("_error.note").alias("last_error"), F.col("_error.crtd_datetime").alias("last_error_at"), F.col("_v.visit_id").alias("visit_id"),
                      F.col("_v.note").alias("visit_note"))


def line_lots(t, reqs: DataFrame) -> DataFrame:
    """Request lines with the issued sale invoice lines that fill them, split by lot.

    A line without an invoice line keeps one row with its requested quantity;
    an invoice line without lots keeps one row with its own quantity.
    ``promotions`` names the families of the programmes that list the invoice
    line ('AC+PR'), and ``programmes`` the programmes.
    """
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
             .select("branch_id", "order_nbr"))
    il = (t.invoice_lines.join(heads, ["branch_id", "order_nbr"], "left_semi")
          .select("branch_id", F.col("orig_order_nbr").alias("request_nbr"), "invt_id",
                  F.col("original_line_ref").alias("line_ref"), F.col("order_nbr").alias("invoice_nbr"),
                  F.col("line_ref").alias("invoice_line_ref"), F.col("line_qty").alias("invoiced_qty")))
    lines = (t.request_lines.join(reqs.select(*KEY), KEY, "left_semi")
             .select("branch_id", F.col("order_nbr").alias("request_nbr"), "line_ref", "invt_id",
                     F.col("line_qty").alias("requested_qty"), "free_item"))
    matched = lines.join(il, ["branch_id", "request_nbr", "invt_id", "line_ref"], "left")
    lots = t.lots.select("branch_id", F.col("order_nbr").alias("invoice_nbr"),
                         F.col("om_line_ref").alias("invoice_line_ref"), "lot_ser_nbr", "exp_date",
                         F.col("qty").alias("lot_qty"))
    listed = programmes_per_line(t.invoice_discounts).withColumnsRenamed({"order_nbr": "invoice_nbr", "line_ref": "invoice_line_ref"})
    invoice_line = ["branch_id", "invoice_nbr", "invoice_line_ref"]
    rows = matched.join(listed, invoice_line, "left").join(lots, invoice_line, "left")
    qty = F.coalesce("lot_qty", "invoiced_qty", "requested_qty").cast("decimal(18,4)")
    return rows.select("branch_id", F.col("request_nbr").alias("order_nbr"), "line_ref", "invt_id", "free_item",
                       "requested_qty", "invoice_nbr", "invoice_line_ref", "lot_ser_nbr", "exp_date",
                       qty.alias("qty"), "promotions", "programmes")


def _of_requests(t, reqs: DataFrame) -> Tables:
    """The tables with only those deliveries, sales and errors that belong to the given requests."""
    keys = reqs.select(*KEY)
    sale = F.col("order_type").isin(*SALE_TYPES)
    sales = t.invoices.filter(sale).join(keys.withColumnRenamed("order_nbr", "orig_order_nbr"), ["branch_id", "orig_order_nbr"],
                                         "left_semi").select(*t.invoices.columns)
    frames = {name: t[name] for name in ("books", "checkins", "lots", "invoice_lines", "request_lines", "invoice_discounts")}
    return FrameTables(t.spark, frames | {
        "requests": reqs, "invoices": sales.unionByName(t.invoices.filter(~sale)),
        "deliveries": t.deliveries.join(keys, KEY, "left_semi").select(*t.deliveries.columns),
        "order_log": t.order_log.join(keys, KEY, "left_semi").select(*t.order_log.columns)})


@job
def lead_time_mart(t, since=None, as_of=None, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Request x line x lot rows with request facts, for requests ordered on or after ``since``, or on ``days``.

    ``as_of`` is the time at which open orders are judged late; it defaults to
    the latest delivery update.
    """
    as_of = as_of or t.deliveries.agg(F.max("lupd_datetime")).first()[0]
    reqs = t.requests.filter(in_days("order_date", since, None))
    if days is not None:
        reqs = reqs.filter(F.to_date("order_date").isin(list(days)))
        if days:
            reqs = reqs.filter(in_days("order_date", min(days), max(days)))  # this part reaches the scan
    of_these = t if since is None and days is None else _of_requests(t, reqs)
    return line_lots(of_these, reqs).join(request_facts(of_these, reqs, as_of), KEY)


def write_lead_time_mart(spark: SparkSession, root: str, target: str | None = None, since=None, as_of=None) -> DataFrame:
    """Write the mart partitioned by order day, replacing the days from ``since`` on, and read it back.

    Without ``target`` it goes to a new folder beside the checkpoints.
    """
    target = target or stage_path(spark, "lead_time_mart")
    sinks.replace_days(lead_time_mart.build(Tables(spark, root), since=since, as_of=as_of), target, "order_day", start=since)
    return spark.read.parquet(target)


def changed_days(t, target: str, since, as_of) -> list[dt.date]:
    """Order days whose rows in the mart may differ for anything stored or updated after ``since``, up to ``as_of``.

    Changes are traced to requests through their keys: of the request itself,
    its invoices and their cancellations, delivery attempts, books, errors and
    the visits on the day it was taken. Requests that ran past their deadline in between
    turned late. A request that moved to another day affects both.
    """
    def new(column: str):
        return F.col(column) > F.lit(since).cast("timestamp_ntz")

    sales = t.invoices.filter(F.col("order_type").isin(*SALE_TYPES))
    changed = t.invoices.filter(new("crtd_datetime"))
    books = t.books.filter(new("lupd_datetime")).select("branch_id", "bat_nbr")
    visits = t.checkins.filter(new("sync_time")).select("branch_id", "slsper_id", F.to_date("update_time").alias("_day"))
    taken = t.requests.withColumn("_day", F.explode(F.array(*[F.date_add(F.to_date("crtd_datetime"), n) for n in (-1, 0, 1)])))
    overdue = t.requests.filter((sla_deadline("crtd_datetime") > F.lit(since).cast("timestamp_ntz"))
                                & (sla_deadline("crtd_datetime") <= F.lit(as_of).cast("timestamp_ntz")))
    keys = (t.requests.filter(new("lupd_datetime") | new("crtd_datetime")).select(*KEY)
            .union(overdue.select(*KEY))
            .union(changed.select("branch_id", "orig_order_nbr"))
            .union(sales.join(changed, ["branch_id", "invc_nbr", "invc_note"], "left_semi").select("branch_id", "orig_order_nbr"))
            .union(t.deliveries.filter(new("lupd_datetime") | new("crtd_datetime")).select(*KEY))
            .union(t.deliveries.join(books, ["branch_id", "bat_nbr"], "left_semi").select(*KEY))
            .union(t.order_log.filter(new("crtd_datetime")).select(*KEY))
            .union(taken.join(visits, visits.columns, "left_semi").select(*KEY)).distinct())
    stored = t.spark.read.parquet(target).select(*KEY, "order_day")
    days = (t.requests.select(*KEY, F.to_date("order_date").alias("order_day")).union(stored)
            .join(keys, KEY, "left_semi").select("order_day").distinct())
    return sorted(r["order_day"] for r in days.collect())  # at most one per day of the history


def refresh_lead_time_mart(t, target: str, since, as_of) -> list[dt.date]:
    """Bring a written mart up to date with what changed after ``since``; returns the order days it rewrote."""
    days = changed_days(t, target, since, as_of)
    if days:
        sinks.replace_days(lead_time_mart.build(t, as_of=as_of, days=days), target, "order_day", days=days)
    return days
