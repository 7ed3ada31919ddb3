"""Fulfilment: delivery attempts, dispatch books, order status and lead times.

Dispatch books and delivery attempts use the **request** number, so every
join from a request to its book goes through ``deliveries`` on branch and
order number. A request holds a handful of attempts at most, but a book can
hold thousands of requests; per-request picks are therefore written as
aggregations of a struct (partial aggregation before the shuffle) rather
than windows over a book.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordercash.functions.codes import (
    BOOK_CLOSED, BOOK_OPEN, CANCEL_TYPES, DELIVERED, ISSUED, OUTSIDE_CARRIER, REQUEST_APPROVED,
    REQUEST_CLOSED, SALE_TYPES, VOID)
from ordercash.functions.dates import minute_boundaries

REQUEST_KEY = ["branch_id", "order_nbr"]
ATTEMPT_KEY = ["branch_id", "bat_nbr", "order_nbr"]


def latest_attempts(deliveries: DataFrame) -> DataFrame:
    """The highest-sequence attempt of each request in each book.

    Adds ``ship_time`` (last update, else creation) and ``attempts`` (rows
    of the key). One aggregation with a struct maximum: it combines
    partially before the shuffle.
    """
    last = F.max(F.struct("sequence", "status", F.coalesce("lupd_datetime", "crtd_datetime").alias("ship_time")))
    return (deliveries.groupBy(*ATTEMPT_KEY)
                      .agg(last.alias("_l"), F.count(F.lit(1)).alias("attempts"))
                      .select(*ATTEMPT_KEY, "_l.sequence", "_l.status", "_l.ship_time", "attempts"))


def with_books(deliveries: DataFrame, books: DataFrame) -> DataFrame:
    """Delivery rows with their book's status, unit, driver and times (prefixed ``book_``)."""
    b = books.select("branch_id", "bat_nbr", F.col("status").alias("book_status"),
                     F.col("delivery_unit").alias("book_unit"), F.col("slsper_id").alias("book_driver"),
                     F.col("issue_date").alias("book_issued"), F.col("approve_date").alias("book_closed_at"),
                     F.col("crtd_datetime").alias("book_created"))
    return deliveries.join(b, ["branch_id", "bat_nbr"], "left")


def delivery_summary(deliveries: DataFrame, books: DataFrame) -> DataFrame:
    """Everything per request that status, completion and milestones need, in one pass.

    One aggregation over the attempts joined to their books, by request:

    * ``last``: the current attempt (latest book by creation, then highest
      sequence) with its status and book;
    * ``delivered_at``: the first completed attempt's last update;
    * ``handed_at``: the earliest closing of a closed outside-carrier book;
    * ``finished``: the attempt a finished order ends with (a completed one,
      else one in a closed outside-carrier book).
    """
    rows = with_books(deliveries, books)
    done = F.col("status") == DELIVERED
    carrier = (F.col("book_status") == BOOK_CLOSED) & (F.col("book_unit") == OUTSIDE_CARRIER)
    return rows.groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("book_created", "sequence", "bat_nbr", "status", "book_status", "book_unit",
                       "book_issued", "book_closed_at", "lupd_datetime")).alias("last"),
        F.min(F.when(done, F.col("lupd_datetime"))).alias("delivered_at"),
        F.min(F.when(carrier, F.col("book_closed_at"))).alias("handed_at"),
        F.max(F.when(done | carrier, F.struct(done.alias("done"), carrier.alias("carrier"), F.col("book_created"),
                                             F.col("sequence"), F.col("bat_nbr"), F.col("lupd_datetime"),
                                             F.col("book_issued"), F.col("book_closed_at"),
                                             F.col("book_unit")))).alias("finished"))


def last_delivery_per_request(deliveries: DataFrame, books: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """The request's current attempt: latest book by creation, then highest sequence.

    Columns: branch_id, order_nbr, bat_nbr, delivery_status, book_status,
    book_unit.
    """
    summary = summary if summary is not None else delivery_summary(deliveries, books)
    return summary.select(*REQUEST_KEY, "last.bat_nbr", F.col("last.status").alias("delivery_status"),
                          "last.book_status", "last.book_unit")


def sale_invoice_flags(invoices: DataFrame) -> DataFrame:
    """Per request: any void sale invoice, any issued one, any issued one later cancelled.

    A cancellation is an issued CO / HK sharing branch, invoice number and
    series with the sale.
    """
    sales = invoices.filter(F.col("order_type").isin(*SALE_TYPES)).select(
        "branch_id", F.col("orig_order_nbr").alias("order_nbr"), "status", "invc_nbr", "invc_note")
    cancels = (invoices.filter(F.col("order_type").isin(*CANCEL_TYPES) & (F.col("status") == ISSUED))
               .select("branch_id", "invc_nbr", "invc_note", F.lit(True).alias("_cancelled")).distinct())
    j = sales.join(cancels, ["branch_id", "invc_nbr", "invc_note"], "left")
    issued = F.col("status") == ISSUED
    return (j.groupBy(*REQUEST_KEY)
             .agg(F.max(F.col("status") == VOID).alias("any_void"),
                  F.max(issued).alias("any_issued"),
                  F.max(issued & F.coalesce(F.col("_cancelled"), F.lit(False))).alias("any_cancelled")))


def order_status(requests: DataFrame, invoices: DataFrame, deliveries: DataFrame,
                 books: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """One fulfilment status per request, by the first matching rule.

    closed (request E / X); cancelled (a void sale invoice, or an issued one
    cancelled with no delivery); with an issued invoice and a closed book:
    delivered (delivery C, or outside carrier on an approved request),
    abandoned (E), picked_up (A, D, R) or book_closed; then invoiced,
    approved, new.
    """
    flags = sale_invoice_flags(invoices)
    last = last_delivery_per_request(deliveries, books, summary)
    r = requests.select(*REQUEST_KEY, "status").join(flags, REQUEST_KEY, "left").join(last, REQUEST_KEY, "left")
    ds = F.col("delivery_status")
    issued = F.coalesce(F.col("any_issued"), F.lit(False))
    cancelled = F.coalesce(F.col("any_void"), F.lit(False)) | (
        F.coalesce(F.col("any_cancelled"), F.lit(False)) & ds.isNull())
    status = (F.when(F.col("status").isin(*REQUEST_CLOSED), "closed")
               .when(cancelled, "cancelled")
               .when(issued & (F.col("book_status") == BOOK_CLOSED),
                     F.when((ds == DELIVERED) | ((F.col("book_unit") == OUTSIDE_CARRIER)
                                                 & (F.col("status") == REQUEST_APPROVED)), "delivered")
                      .when(ds == "E", "abandoned")
                      .when(ds.isin("A", "D", "R"), "picked_up")
                      .otherwise("book_closed"))
               .when(issued, "invoiced")
               .when(F.col("status") == REQUEST_APPROVED, "approved")
               .otherwise("new"))
    return r.select(*REQUEST_KEY, status.alias("order_status"))


def completion_times(deliveries: DataFrame, books: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """When each request was done: first completed delivery, else closing of an outside-carrier book.

    Columns: branch_id, order_nbr, done.
    """
    summary = summary if summary is not None else delivery_summary(deliveries, books)
    return summary.select(*REQUEST_KEY, F.coalesce("delivered_at", "handed_at").alias("done"))


def on_time(deadline: Column, done: Column, as_of: Column) -> Column:
    """'on_time' when done by the deadline; 'late' when done after it or still open past it."""
    return (F.when(done <= deadline, "on_time")
             .when(done > deadline, "late")
             .when(done.isNull() & (as_of > deadline), "late"))


def request_milestones(requests: DataFrame, invoices: DataFrame, deliveries: DataFrame,
                       books: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Milestone times of approved requests with a finished delivery or carrier handover.

    The invoice is the earliest issued sale invoice created no earlier than
    approval. The book is the one of a completed attempt, else a closed
    outside-carrier book; ``delivered`` is that attempt's last update.
    """
    reqs = requests.filter(F.col("approve_datetime").isNotNull()).select(
        *REQUEST_KEY, F.col("crtd_datetime").alias("created"), F.col("approve_datetime").alias("approved"))
    summary = summary if summary is not None else delivery_summary(deliveries, books)
    finished = (summary.filter(F.col("finished").isNotNull())
                       .select(*REQUEST_KEY, F.col("finished.book_issued").alias("booked"),
                               F.col("finished.book_closed_at").alias("closed"),
                               F.when(F.col("finished.done"), F.col("finished.lupd_datetime")).alias("delivered"),
                               F.col("finished.book_unit").alias("delivery_unit")))
    return reqs.join(first_invoice_after_approval(reqs, invoices), REQUEST_KEY).join(finished, REQUEST_KEY)


def first_invoice_after_approval(reqs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Earliest issued sale invoice of each approved request created no earlier than its approval.

    ``reqs`` carries branch_id, order_nbr and ``approved``.
    """
    inv = (invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
           .select("branch_id", F.col("orig_order_nbr").alias("order_nbr"), F.col("crtd_datetime").alias("_inv")))
    return (reqs.select(*REQUEST_KEY, "approved").join(inv, REQUEST_KEY)
                .filter(F.col("_inv") >= F.col("approved"))
                .groupBy(*REQUEST_KEY).agg(F.min("_inv").alias("invoiced")))


def stage_minutes(df: DataFrame) -> DataFrame:
    """Minute boundaries between consecutive milestones and end to end.

    Outside-carrier orders end at book closing, others at delivery.
    """
    end = F.when(F.col("delivery_unit") == OUTSIDE_CARRIER, F.col("closed")).otherwise(F.col("delivered"))
    return (df.withColumn("approve_min", minute_boundaries("created", "approved"))
              .withColumn("invoice_min", minute_boundaries("approved", "invoiced"))
              .withColumn("book_min", minute_boundaries("invoiced", "booked"))
              .withColumn("close_min", minute_boundaries("booked", "closed"))
              .withColumn("deliver_min", minute_boundaries("closed", "delivered"))
              .withColumn("total_min", minute_boundaries(F.col("created"), end)))


def latest_two_attempts(deliveries: DataFrame) -> DataFrame:
    """Newest and second-newest attempt of each request across books.

    Order: creation time, then sequence, then book number, all descending.
    A request has few attempts, so the window partitions stay small.
    """
    w = Window.partitionBy(*REQUEST_KEY).orderBy(
        F.col("crtd_datetime").desc(), F.col("sequence").desc(), F.col("bat_nbr").desc())
    ranked = (deliveries.select(*REQUEST_KEY, "bat_nbr", "sequence", "status", "crtd_datetime")
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("previous_status", F.lead("status").over(w))
              .withColumn("previous_time", F.lead("crtd_datetime").over(w)))
    return ranked.filter(F.col("_rn") == 1).select(
        *REQUEST_KEY, F.col("status").alias("latest_status"), F.col("crtd_datetime").alias("latest_time"),
        "previous_status", "previous_time")


def backlog_stages(requests: DataFrame, deliveries: DataFrame, books: DataFrame) -> DataFrame:
    """Open fulfilment stages of each request (one row per request and stage).

    pending (H); not_approved (not C, E or X); no_book (approved, no
    delivery row); open_book (approved, in an open book); carrier_closed
    (in a closed outside-carrier book). Closed requests (E, X) have none.
    """
    rows = with_books(deliveries, books)
    per_req = rows.groupBy(*REQUEST_KEY).agg(
        F.max(F.col("book_status") == BOOK_OPEN).alias("_open"),
        F.max((F.col("book_status") == BOOK_CLOSED) & (F.col("book_unit") == OUTSIDE_CARRIER)).alias("_carrier"),
        F.max(F.lit(True)).alias("_has_rows"))
    r = requests.select(*REQUEST_KEY, "status").join(per_req, REQUEST_KEY, "left")
    st = F.col("status")
    active = ~st.isin(*REQUEST_CLOSED)
    approved = st == REQUEST_APPROVED
    has_rows = F.col("_has_rows").isNotNull()
    stages = F.array(
        F.when(st == "H", F.lit("pending")),
        F.when(active & ~approved, F.lit("not_approved")),
        F.when(approved & ~has_rows, F.lit("no_book")),
        F.when(approved & F.coalesce(F.col("_open"), F.lit(False)), F.lit("open_book")),
        F.when(active & F.coalesce(F.col("_carrier"), F.lit(False)), F.lit("carrier_closed")))
    return (r.select(*REQUEST_KEY, F.explode(F.filter(stages, lambda s: s.isNotNull())).alias("stage")))
