"""Debt tracking: dated events in the life of each invoice's receivable.

One spine row per issued sale invoice (with its receivable document, its
closed books and its payment applications) emits its events, of seven
kinds, through a single ``explode``:

==============  =================================================  ==========================
event           when                                               collector
==============  =================================================  ==========================
opening         sale ordered before the cut-over date               rep on the receivable
dispatched      later sale, first closed book: later of its issue    book driver
                and the sale date
delivered       completed delivery attempt                         book driver
collected       the settling payment document is created           rep on the receivable
returned        later cancellation of the sale, in full; or each     rep on the receivable
                return of goods, at its own credit
listed          the payment is put on a list (batch)                rep on the receivable
confirmed       payment date, once that list is confirmed           rep on the receivable
==============  =================================================  ==========================

A sale enters with its amount once, as opening or when dispatched; one that is
neither (no closed book yet) has no events at all. Cancelled sales get no
delivered, collected, listed or confirmed events. Credits for returned goods
count as returned only, not as payments too, and of a payment only what its
account lines carry outside void lists and other income (see ``applications``).
Every join uses the full composite key; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import BOOK_CLOSED, DELIVERED, ISSUED, ROLLING_TERMS, SALE_TYPES
from ordercash.functions.dates import in_days
from ordercash.functions.text import norm_key
from ordercash.operators import sales as sales_ops
from ordercash.operators.receivables import counted_adjustments

EVENTS = ("opening", "dispatched", "delivered", "collected", "returned", "listed", "confirmed")

EVENT_COLUMNS = ["branch_id", "request_nbr", "invoice_nbr", "bat_nbr", "ref_nbr", "cust_id", "rep",
                 "collector", "delivery_unit", "event", "event_date", "amount", "due_date", "terms",
                 "payments_form", "invoice_created"]


def debt_spine(invoices: DataFrame, docs: DataFrame) -> DataFrame:
    """Issued sale invoices with their receivable: amount, due date, rep and terms.

    Sales annulled by a same-day cancellation carry no debt and are left out.
    Rolling terms (O1) fall due 30 days after the document date.
    """
    inv = (invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
           .join(sales_ops.same_day_cancelled(invoices), sales_ops.INVOICE_KEY, "left_anti")
           .select("branch_id", F.col("order_nbr").alias("invoice_nbr"),
                   F.col("orig_order_nbr").alias("request_nbr"), norm_key("cust_id").alias("cust_id"),
                   F.col("ar_bat_nbr").alias("bat_nbr"), F.col("ar_ref_nbr").alias("ref_nbr"),
                   F.to_date("order_date").alias("sale_date"), "payments_form",
                   F.col("crtd_datetime").alias("invoice_created")))
    d = docs.select("branch_id", "bat_nbr", "ref_nbr", F.col("slsper_id").alias("rep"), "doc_date", "due_date",
                    F.col("orig_doc_amt").alias("amount"), F.upper(F.trim("terms")).alias("terms"))
    due = F.when(F.col("terms") == ROLLING_TERMS, F.date_add("doc_date", 30)).otherwise(F.col("due_date"))
    return inv.join(d, ["branch_id", "bat_nbr", "ref_nbr"]).withColumn("due_date", due)


def cancelled_sales(invoices: DataFrame) -> DataFrame:
    """Sale invoices cancelled on a later day, with the first such day."""
    return (sales_ops.cancellation_pairs(invoices).filter(F.col("kind") == "return")
            .groupBy("branch_id", F.col("sale_nbr").alias("invoice_nbr"))
            .agg(F.min("return_date").alias("return_date")))


def credits_per_sale(invoices: DataFrame, docs: DataFrame) -> DataFrame:
    """Returns of goods per sale invoice: day and credited amount of each, a short list."""
    returns = invoices.filter((F.col("status") == ISSUED) & (F.col("order_type") == "IR")).select(
        "branch_id", F.col("orig_order_nbr").alias("invoice_nbr"), F.to_date("order_date").alias("credited_on"),
        F.col("ar_bat_nbr").alias("bat_nbr"), F.col("ar_ref_nbr").alias("ref_nbr"))
    amounts = docs.select("branch_id", "bat_nbr", "ref_nbr", F.col("orig_doc_amt").alias("credit"))
    return (returns.join(amounts, ["branch_id", "bat_nbr", "ref_nbr"])
                   .groupBy("branch_id", "invoice_nbr")
                   .agg(F.collect_list(F.struct("credited_on", "credit")).alias("credits")))


def books_per_request(books: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Closed books holding each request, with driver, unit, issue day and completed delivery time.

    One short list per request (a request sits in one or two books).
    """
    bk = books.filter(F.col("status") == BOOK_CLOSED).select(
        "branch_id", F.col("bat_nbr").alias("book_nbr"), F.col("slsper_id").alias("driver"), "delivery_unit",
        F.to_date("issue_date").alias("issued"))
    per_book = (deliveries.groupBy("branch_id", F.col("bat_nbr").alias("book_nbr"),
                                   F.col("order_nbr").alias("request_nbr"))
                          .agg(F.min(F.when(F.col("status") == DELIVERED, F.col("lupd_datetime"))).alias("delivered_at"))
                          .join(bk, ["branch_id", "book_nbr"]))
    return (per_book.groupBy("branch_id", "request_nbr")
                    .agg(F.collect_list(F.struct("book_nbr", "driver", "delivery_unit", "issued",
                                                 "delivered_at")).alias("books")))


APPLICATION = ["branch_id", "bat_nbr", "adjd_bat_nbr", "adjd_ref_nbr", "adjg_bat_nbr", "adjg_ref_nbr"]


def applications(adjustments: DataFrame, details: DataFrame) -> DataFrame:
    """What each application of a payment or credit really applied, when it was listed and whether it is confirmed.

    The amount comes from the account lines of the application, without other
    income (account 711) and void batches, or from its header when it has
    none. Reversed and repeated applications are ignored, and so are those
    that went to void batches or other income alone.
    """
    counts = (F.col("batch_status") != "V") & ~F.col("account_id").eqNullSafe("711")
    lines = details.groupBy(*APPLICATION).agg(
        F.count_if(counts).alias("_counted"), F.sum(F.when(counts, F.col("amt"))).alias("_amt"),
        F.min(F.when(counts, F.col("crtd_datetime"))).alias("_listed"),
        F.max(counts & (F.col("batch_status") == "C")).alias("_confirmed"))
    headers = counted_adjustments(adjustments).groupBy(*APPLICATION).agg(
        F.sum("adj_amt").alias("adj_amt"), F.min("crtd_datetime").alias("crtd_datetime"), F.max("adjg_doc_date").alias("paid_on"))
    return (headers.join(lines, APPLICATION, "left").filter("_counted is null or _counted > 0")
                   .select(*APPLICATION, F.coalesce("_amt", "adj_amt").alias("applied"),
                           F.to_date(F.coalesce("_listed", "crtd_datetime")).alias("listed_on"), "paid_on",
                           F.coalesce("_confirmed", F.lit(True)).alias("is_confirmed")))


def payments_per_document(docs: DataFrame, adjustments: DataFrame, details: DataFrame) -> DataFrame:
    """Payments applied to each document: amount, days of listing, payment and receipt, and whether confirmed.

    The receipt day is the creation day of the settling payment document.
    Applied credits are no payments. One short list per document.
    """
    settling = docs.select("branch_id", F.col("bat_nbr").alias("adjg_bat_nbr"), F.col("ref_nbr").alias("adjg_ref_nbr"), "doc_type",
                           F.to_date("crtd_datetime").alias("reported_on"))
    return (applications(adjustments, details).join(settling, ["branch_id", "adjg_bat_nbr", "adjg_ref_nbr"], "left")
            .filter(F.coalesce(F.col("doc_type"), F.lit("PP")) != "CM")
            .groupBy("branch_id", F.col("adjd_bat_nbr").alias("bat_nbr"), F.col("adjd_ref_nbr").alias("ref_nbr"))
            .agg(F.collect_list(F.struct("applied", "listed_on", "paid_on", "reported_on", "is_confirmed")).alias("apps")))


def sales_with_events(invoices: DataFrame, docs: DataFrame, adjustments: DataFrame, details: DataFrame, books: DataFrame,
                      deliveries: DataFrame, start, end) -> DataFrame:
    """Keys of the sales that may have an event from ``start`` to ``end``, found from keys and dates alone.

    Every date that can date an event is tested where it is stored, so the
    filters reach the scans. Columns: branch_id, invoice_nbr, request_nbr,
    bat_nbr, ref_nbr, invc_nbr, invc_note.
    """
    def within(column: str):
        return in_days(column, start, end)

    issued = invoices.filter(F.col("status") == ISSUED)
    sales = issued.filter(F.col("order_type").isin(*SALE_TYPES)).select(
        "branch_id", F.col("order_nbr").alias("invoice_nbr"), F.col("orig_order_nbr").alias("request_nbr"),
        F.col("ar_bat_nbr").alias("bat_nbr"), F.col("ar_ref_nbr").alias("ref_nbr"), "invc_nbr", "invc_note", "order_date")
    others = issued.filter(~F.col("order_type").isin(*SALE_TYPES) & within("order_date"))
    booked = deliveries.join(books.filter(within("issue_date")), ["branch_id", "bat_nbr"], "left_semi")
    requests = deliveries.filter(within("lupd_datetime")).select("branch_id", "order_nbr").union(booked.select("branch_id", "order_nbr"))
    settled = [F.col("adjd_bat_nbr").alias("bat_nbr"), F.col("adjd_ref_nbr").alias("ref_nbr")]
    received = docs.filter(within("crtd_datetime")).select(
        "branch_id", F.col("bat_nbr").alias("adjg_bat_nbr"), F.col("ref_nbr").alias("adjg_ref_nbr"))
    documents = (docs.filter(within("doc_date")).select("branch_id", "bat_nbr", "ref_nbr")
                 .union(details.filter(within("crtd_datetime")).select("branch_id", *settled))
                 .union(adjustments.filter(within("crtd_datetime") | within("adjg_doc_date")).select("branch_id", *settled))
                 .union(adjustments.join(received, received.columns, "left_semi").select("branch_id", *settled)))
    return (sales.filter(within("order_date"))
            .union(sales.join(requests.withColumnRenamed("order_nbr", "request_nbr"), ["branch_id", "request_nbr"], "left_semi").select(*sales.columns))
            .union(sales.join(documents, ["branch_id", "bat_nbr", "ref_nbr"], "left_semi").select(*sales.columns))
            .union(sales.join(others, ["branch_id", "invc_nbr", "invc_note"], "left_semi").select(*sales.columns))
            .union(sales.join(others.select("branch_id", F.col("orig_order_nbr").alias("invoice_nbr")),
                              ["branch_id", "invoice_nbr"], "left_semi").select(*sales.columns))
            .drop("order_date").distinct())


def _ev(name, date, amount, collector, unit=None):
    return F.struct(F.lit(name).alias("event"), date.cast("date").alias("event_date"),
                    amount.cast("decimal(18,2)").alias("amount"), collector.alias("collector"),
                    (unit if unit is not None else F.lit(None).cast("string")).alias("delivery_unit"))


def debt_events(invoices: DataFrame, docs: DataFrame, adjustments: DataFrame, details: DataFrame, books: DataFrame,
                deliveries: DataFrame, cutover) -> DataFrame:
    """All dated debt events of every issued sale invoice (see the module table).

    One row per invoice gathers its books and applications (short lists, by
    key), then a single ``explode`` emits its events: the spine is derived
    once, with no union of seven re-derived inputs.
    """
    spine = (debt_spine(invoices, docs)
             .join(cancelled_sales(invoices), ["branch_id", "invoice_nbr"], "left")
             .join(credits_per_sale(invoices, docs), ["branch_id", "invoice_nbr"], "left")
             .join(books_per_request(books, deliveries), ["branch_id", "request_nbr"], "left")
             .join(payments_per_document(docs, adjustments, details), ["branch_id", "bat_nbr", "ref_nbr"], "left"))
    amt, rep = F.col("amount"), F.col("rep")
    empty = F.array().cast("array<struct<event:string,event_date:date,amount:decimal(18,2),"
                           "collector:string,delivery_unit:string>>")
    bks = F.coalesce(F.col("books"), F.array())
    apps = F.coalesce(F.col("apps"), F.array())
    before = F.col("sale_date") < F.lit(cutover).cast("date")
    owed = before | (F.size(bks) > 0)
    kept = owed & F.col("return_date").isNull()
    first_book = F.array_min(F.transform(bks, lambda b: F.struct(b["issued"], b["driver"], b["delivery_unit"])))

    def when(cond, arr):
        return F.when(cond, arr).otherwise(empty)

    events = F.concat(
        when(before, F.array(_ev("opening", F.col("doc_date"), amt, rep))),
        when(~before & (F.size(bks) > 0), F.array(_ev("dispatched", F.greatest(first_book["issued"], F.col("sale_date")),
                                                      amt, first_book["driver"], first_book["delivery_unit"]))),
        when(kept, F.transform(F.filter(bks, lambda b: b["delivered_at"].isNotNull()),
                               lambda b: _ev("delivered", F.to_date(b["delivered_at"]), amt, b["driver"],
                                             b["delivery_unit"]))),
        when(kept, F.transform(F.filter(apps, lambda a: a["reported_on"].isNotNull()),
                               lambda a: _ev("collected", a["reported_on"], a["applied"], rep))),
        when(owed & F.col("return_date").isNotNull(), F.array(_ev("returned", F.col("return_date"), amt, rep))),
        when(kept & F.col("credits").isNotNull(),
             F.transform("credits", lambda c: _ev("returned", c["credited_on"], c["credit"], rep))),
        when(kept, F.transform(apps, lambda a: _ev("listed", a["listed_on"], a["applied"], rep))),
        when(kept, F.transform(F.filter(apps, lambda a: a["is_confirmed"]),
                               lambda a: _ev("confirmed", a["paid_on"], a["applied"], rep))))
    out = spine.select("*", F.explode(events).alias("_e"))
    return out.select("branch_id", "request_nbr", "invoice_nbr", "bat_nbr", "ref_nbr", "cust_id", "rep",
                      "_e.collector", "_e.delivery_unit", "_e.event", "_e.event_date", "_e.amount", "due_date",
                      "terms", "payments_form", "invoice_created")


def event_amounts(events: DataFrame, grain: list[str]) -> DataFrame:
    """Amount and 0/1 flag per event kind at ``grain``; closing = opening + dispatched - returned - confirmed."""
    sums = [F.sum(F.when(F.col("event") == e, F.col("amount")).otherwise(F.lit(0))).cast("decimal(18,2)").alias(e)
            for e in EVENTS]
    out = events.groupBy(*grain).agg(*sums)
    for e in EVENTS:
        out = out.withColumn(f"{e}_flag", F.when(F.col(e) > 0, 1).otherwise(0))
    closing = F.col("opening") + F.col("dispatched") - F.col("returned") - F.col("confirmed")
    return out.withColumn("closing", closing.cast("decimal(18,2)"))
