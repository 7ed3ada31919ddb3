"""Debt reports: events, tracking by order and owner, aging, payments and the collection worklist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ordercash.functions.codes import CANCEL_TYPES, DELIVERED, SALE_TYPES
from ordercash.functions.dates import check_window
from ordercash.functions.text import norm_key
from ordercash.operators import debt as ops
from ordercash.operators import receivables as ar
from ordercash.operators.customers import credit_days, payment_class
from ordercash.operators.relational import last_two, top_row_agg
from ordercash.operators.sales import customer_as_of
from ordercash.plans import job
from ordercash.plans.sales import sales_hierarchy
from ordercash.session import staged


DOCUMENT = ["branch_id", "bat_nbr", "ref_nbr"]


def default_cutover(t):
    """First day of the second month of sales: earlier sales count as opening debt."""
    row = t.invoices.agg(F.add_months(F.trunc(F.min("order_date"), "month"), 1).alias("c")).first()
    return row["c"] if row is not None and row["c"] is not None else "1900-01-01"


def _window(events: DataFrame, start, end) -> DataFrame:
    check_window(start, end)
    if start is not None:
        events = events.filter(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        events = events.filter(F.col("event_date") <= F.lit(end).cast("date"))
    return events


def _events(t, start, end, cutover):
    """Events in the window; only sales that have one in it are put together."""
    cutover = cutover if cutover is not None else default_cutover(t)
    invoices, adjustments, details, deliveries = t.invoices, t.adjustments, t.payment_details, t.deliveries
    if start is not None or end is not None:
        check_window(start, end)
        keys = staged(ops.sales_with_events(invoices, t.ar_documents, adjustments, details, t.books, deliveries, start, end), "sales")
        settled = keys.select("branch_id", F.col("bat_nbr").alias("adjd_bat_nbr"), F.col("ref_nbr").alias("adjd_ref_nbr"))
        is_sale = F.col("order_type").isin(*SALE_TYPES)
        returned = keys.select("branch_id", F.col("invoice_nbr").alias("orig_order_nbr"))
        invoices = (invoices.filter(is_sale | F.col("order_type").isin(*CANCEL_TYPES))
                    .join(keys, ["branch_id", "invc_nbr", "invc_note"], "left_semi").select(*invoices.columns)
                    .unionByName(invoices.filter(~is_sale & ~F.col("order_type").isin(*CANCEL_TYPES))
                                 .join(returned, returned.columns, "left_semi").select(*invoices.columns)))
        adjustments = adjustments.join(settled, settled.columns, "left_semi").select(*adjustments.columns)
        details = details.join(settled, settled.columns, "left_semi").select(*details.columns)
        deliveries = deliveries.join(keys.select("branch_id", F.col("request_nbr").alias("order_nbr")), ["branch_id", "order_nbr"],
                                     "left_semi").select(*deliveries.columns)
    return _window(ops.debt_events(invoices, t.ar_documents, adjustments, details, t.books, deliveries, cutover), start, end)


@job
def debt_events(t, start=None, end=None, cutover=None) -> DataFrame:
    """Dated debt events of every issued sale invoice, within an optional window."""
    return _events(t, start, end, cutover).select(*ops.EVENT_COLUMNS)


def _with_customer(t, events: DataFrame) -> DataFrame:
    """Events with the customer version at invoice creation: shop type and payment class.

    The snapshot is taken once per distinct (branch, invoice, customer,
    creation time) and joined back on all four, so a repeated invoice key
    never multiplies events.
    """
    keys = ["branch_id", "invoice_nbr", "cust_id", "invoice_created"]
    distinct = events.select(*keys).distinct()
    snap = customer_as_of(distinct, t.customers, keys, ts_col="invoice_created")
    vers = (t.customers.groupBy(norm_key("cust_id").alias("_ck"), "valid_from")
            .agg(F.max(F.struct("shop_type", "payments_form")).alias("_a")))
    picked = (snap.join(vers, (F.col("cust_id") == F.col("_ck")) & (F.col("version_from") == F.col("valid_from")),
                        "left")
                  .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "channel", F.col("_a.shop_type").alias("shop_type"),
                          F.col("_a.payments_form").alias("cust_payments_form")))
    cond = None
    for k in keys:
        term = events[k].eqNullSafe(picked[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return events.join(picked, cond, "left").drop(*[f"_k_{k}" for k in keys])


@job
def debt_tracking_report(t, start=None, end=None, invoice_grain: bool = False,
                         excluded_pairs: Sequence[str] = (), cutover=None) -> DataFrame:
    """Per request (or invoice), collector and day: the seven event amounts and flags, and closing.

    ``invoice_grain`` gives one row per invoice, as audit users see it.
    ``excluded_pairs`` drops customers by '<shop type>_<TM|CK>' (cash or
    transfer payment), e.g. ('QT_CK',).
    """
    ev = _with_customer(t, _events(t, start, end, cutover))
    pay = F.when(payment_class("cust_payments_form") == "cash", F.lit("TM")).otherwise(F.lit("CK"))
    if excluded_pairs:
        pair = F.concat_ws("_", F.coalesce(F.col("shop_type"), F.lit("")), pay)
        ev = ev.filter(~pair.isin(*excluded_pairs))
    grain = ["branch_id", "request_nbr"] + (["invoice_nbr"] if invoice_grain else []) + [
        "collector", "event_date"]
    return ops.event_amounts(ev, grain)


@job
def debt_tracking_by_owner(t, start=None, end=None, cutover=None) -> DataFrame:
    """All-branch debt events with the owning team and the rep's managers.

    The team comes from the customer's payment form (as at invoice creation)
    and the receivable's terms: delivery team (MDS) or customer service (CS).
    """
    ev = _with_customer(t, _events(t, start, end, cutover))
    owner = ar.debt_owner(F.coalesce("cust_payments_form", "payments_form"), F.col("terms"))
    managers = sales_hierarchy.build(t).select(F.col("slsper_id").alias("rep"), "sup_id", "asm", "rsm")
    return (ev.withColumn("owner", owner).join(managers, "rep", "left")
              .select("branch_id", "request_nbr", "invoice_nbr", "cust_id", "owner", "rep", "collector",
                      "sup_id", "asm", "rsm", "event", "event_date", "amount"))


def _clock(df: DataFrame, as_of, fallback: Column) -> tuple[DataFrame, Column]:
    """A business date column: the given one, or a one-row aggregate broadcast to every row."""
    if as_of is not None:
        return df, F.lit(as_of).cast("date")
    return df.crossJoin(F.broadcast(fallback)), F.col("_as_of")


@job
def debt_aging(t, as_of=None) -> DataFrame:
    """Part-paid invoice receivables classed by days overdue, absolute and scaled by term length.

    ``overdue_band`` has steps of 30 days. ``aging_class`` compares the days
    overdue with the credit term (a missing or zero term counts as one day):
    up to one term, up to two, or more. ``as_of`` defaults to the latest
    document date. Every document has both classes.
    """
    docs = t.ar_documents.filter(F.col("doc_type").isin("IN", "CS") & (F.col("doc_bal") != F.col("orig_doc_amt"))
                                 & (F.col("doc_bal") != 0))
    docs, clock = _clock(docs, as_of, t.ar_documents.agg(F.max("doc_date").alias("_as_of")))
    due = F.when(F.upper(F.trim("terms")) == "O1", F.date_add("doc_date", 30)).otherwise(F.coalesce("due_date", "doc_date"))
    rows = docs.select("branch_id", "bat_nbr", "ref_nbr", "cust_id", "doc_date", due.alias("due_date"),
                       credit_days("terms").alias("term_days"), "orig_doc_amt",
                       (F.col("orig_doc_amt") - F.col("doc_bal")).alias("paid"), F.col("doc_bal").alias("balance"),
                       F.greatest(F.datediff(clock, due), F.lit(0)).alias("overdue_days"))
    days = F.col("overdue_days")
    term = F.greatest(F.coalesce(F.col("term_days"), F.lit(0)), F.lit(1))
    band = (F.when(days == 0, "not_due").when(days <= 30, "1-30").when(days <= 60, "31-60")
             .when(days <= 90, "61-90").otherwise("over_90"))
    scaled = (F.when(days == 0, "not_due").when(days <= term, "within_term").when(days <= 2 * term, "over_term")
               .otherwise("long_overdue"))
    return rows.withColumn("overdue_band", band).withColumn("aging_class", scaled)


@job
def payment_application(t) -> DataFrame:
    """Applied amount per payment, with its listed and confirmed dates (see ``operators.debt.applications``).

    Listed is the day the first application was recorded; confirmed is the
    last payment date of a confirmed batch.
    """
    return (ops.applications(t.adjustments, t.payment_details)
            .groupBy("branch_id", F.col("adjg_bat_nbr").alias("bat_nbr"), F.col("adjg_ref_nbr").alias("ref_nbr"))
            .agg(F.sum("applied").cast("decimal(18,2)").alias("applied"), F.count(F.lit(1)).alias("documents"),
                 F.min("listed_on").alias("listed_date"),
                 F.max(F.when(F.col("is_confirmed"), F.col("paid_on"))).alias("confirmed_date")))


@job
def collection_worklist(t, as_of=None, min_balance: int = 1000) -> DataFrame:
    """Delivery-team debts above ``min_balance`` due by the business date, with visit, explanations and contacts.

    A debt belongs to the delivery team by its latest invoice's payment form
    and terms (``debt_ownership``). The deadline is the day after the
    request's last completed delivery, or two days after the document when
    undelivered. ``as_of`` defaults to the latest document date.

    Explanations are the reasons that collectors reported for money they did
    not get, the last two per document. The visit is the driver's last one for
    the request. The collector's supervisor, area and region manager are the
    contacts to escalate to.
    """
    docs = (ar.latest_invoice_per_document(t.ar_documents, t.invoices)
            .filter((F.col("doc_type") == "IN") & (F.col("doc_bal") > min_balance)
                    & (ar.debt_owner(F.col("payments_form"), F.col("inv_terms")) == "MDS")))
    done = (t.deliveries.groupBy("branch_id", F.col("order_nbr").alias("ord_nbr"))
                        .agg(F.max(F.when(F.col("status") == DELIVERED, F.col("lupd_datetime"))).alias("_done"),
                             top_row_agg([F.col("sequence"), F.col("crtd_datetime")], ["slsper_id"]).alias("_drv")))
    rows = docs.join(done, ["branch_id", "ord_nbr"], "left")
    rows, clock = _clock(rows, as_of, t.ar_documents.agg(F.max("doc_date").alias("_as_of")))
    deadline = F.when(F.col("_done").isNotNull(), F.date_add(F.to_date("_done"), 1)).otherwise(F.date_add("doc_date", 2))
    due = rows.withColumn("deadline", deadline).filter(F.col("deadline") <= clock)
    managers = sales_hierarchy.build(t).select(F.col("slsper_id").alias("_rep"), "sup_id", "asm", "rsm")
    reports = t.order_log.filter((F.col("log_type") == "CR") & (F.trim("reason_code") != "")).select(
        "branch_id", F.col("ar_bat_nbr").alias("bat_nbr"), F.col("ar_ref_nbr").alias("ref_nbr"),
        F.col("reason_code").alias("explanation"), F.col("crtd_datetime").alias("explained_at"))
    explained = last_two(reports, DOCUMENT, [F.desc("explained_at"), F.desc("explanation")], ["explanation", "explained_at"])
    visits = t.order_log.filter(F.col("log_type") == "DV").groupBy("branch_id", F.col("order_nbr").alias("ord_nbr")).agg(
        top_row_agg([F.col("crtd_datetime")], ["slsper_id", "note", "distance_m"]).alias("_v"))
    out = (due.join(visits, ["branch_id", "ord_nbr"], "left").join(explained, DOCUMENT, "left")
              .join(managers, F.col("slsper_id") == F.col("_rep"), "left"))
    return out.select(*DOCUMENT, "ord_nbr", norm_key("cust_id").alias("cust_id"), "doc_date", F.col("doc_bal").alias("balance"),
                      "deadline", F.col("slsper_id").alias("collector"), F.col("_drv.slsper_id").alias("driver"),
                      F.col("_v._o0").alias("last_visit_time"), F.col("_v.slsper_id").alias("last_visit_driver"),
                      F.col("_v.note").alias("visit_note"), F.col("_v.distance_m").alias("visit_distance_m"),
                      "latest_explanation", "latest_explained_at", "previous_explanation", "previous_explained_at",
                      "sup_id", "asm", "rsm")
