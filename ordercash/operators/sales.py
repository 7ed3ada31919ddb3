"""Sales documents: signs, lots, cancellations, replacements and returns.

Invoices and their lines are keyed by branch and order number together;
every join below uses the full key, so equal numbers in two branches never
meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordercash.functions.codes import (
    CANCEL_TYPES, ISSUED, RETURN_TYPES, SALE_TYPES, sale_sign)
from ordercash.functions.money import net_of_vat, vat_rate
from ordercash.functions.text import norm_key, trimmed_or_null
from ordercash.operators.relational import valid_at

INVOICE_KEY = ["branch_id", "order_nbr"]
LINE_KEY = ["branch_id", "order_nbr", "line_ref"]


def issued(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("status") == ISSUED)


def signed_revenue(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Signed quantity and value of each line of an issued invoice.

    Sign is +1 for sales, -1 for cancellations and returns, 0 otherwise;
    gift lines keep their signed quantity but carry no value.
    """
    heads = issued(invoices).select(*INVOICE_KEY, "order_type")
    sign = sale_sign("order_type")
    return (lines.join(heads, INVOICE_KEY)
                 .select(*LINE_KEY, "order_type", sign.alias("sign"),
                         (sign * F.col("line_qty")).cast("decimal(18,4)").alias("signed_qty"),
                         F.when(F.col("free_item"), F.lit(0))
                          .otherwise(sign * F.col("after_vat_amount"))
                          .cast("decimal(18,2)").alias("signed_value")))


def lot_expansion(lines: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per invoice line and lot; a line without lots stays whole.

    Adds ``lot_ser_nbr``, ``exp_date`` and ``lot_qty`` (the lot quantity, or
    the line quantity when there is no lot) to the line columns.
    """
    l = lots.select(F.col("branch_id").alias("_lb"), F.col("order_nbr").alias("_lo"),
                    F.col("om_line_ref").alias("_lr"), "lot_ser_nbr", "exp_date",
                    F.col("qty").alias("_lq"))
    cond = ((lines["branch_id"] == l["_lb"]) & (lines["order_nbr"] == l["_lo"])
            & (lines["line_ref"] == l["_lr"]))
    return (lines.join(l, cond, "left")
                 .withColumn("lot_qty", F.when(F.col("_lb").isNull(), F.col("line_qty"))
                             .otherwise(F.col("_lq")).cast("decimal(18,4)"))
                 .drop("_lb", "_lo", "_lr", "_lq"))


def cancellation_pairs(invoices: DataFrame) -> DataFrame:
    """Issued cancellations paired with the issued sale they cancel.

    A pair shares branch, invoice number and series (NULL never matches).
    ``kind`` is 'exclude' when both fall on the same date and 'return'
    otherwise; a return is dated at the cancellation.
    """
    inv = issued(invoices)
    sales = inv.filter(F.col("order_type").isin(*SALE_TYPES)).select(
        "branch_id", "invc_nbr", "invc_note", F.col("order_nbr").alias("sale_nbr"),
        F.to_date("order_date").alias("sale_date"))
    cancels = inv.filter(F.col("order_type").isin(*CANCEL_TYPES)).select(
        "branch_id", "invc_nbr", "invc_note", F.col("order_nbr").alias("cancel_nbr"),
        F.to_date("order_date").alias("cancel_date"))
    same = F.col("sale_date") == F.col("cancel_date")
    return (sales.join(cancels, ["branch_id", "invc_nbr", "invc_note"])
                 .select("branch_id", "sale_nbr", "cancel_nbr", "sale_date", "cancel_date",
                         F.when(same, F.lit("exclude")).otherwise(F.lit("return")).alias("kind"),
                         F.when(same, F.lit(None).cast("date"))
                          .otherwise(F.col("cancel_date")).alias("return_date")))


def same_day_cancelled(invoices: DataFrame) -> DataFrame:
    """Keys (branch_id, order_nbr) of sales and cancellations that annul each other the same day."""
    ex = cancellation_pairs(invoices).filter(F.col("kind") == "exclude")
    return (ex.select("branch_id", F.col("sale_nbr").alias("order_nbr"))
              .unionByName(ex.select("branch_id", F.col("cancel_nbr").alias("order_nbr")))
              .distinct())


def io_return_exclusion(invoices: DataFrame, cutover=None) -> DataFrame:
    """Issued invoices without the CO / EP documents that duplicate an IO invoice.

    From ``cutover`` on (all dates when it is None), a CO or EP invoice
    sharing branch, invoice number and series with an IO invoice is dropped.
    """
    inv = issued(invoices)
    io = invoices.filter(F.col("order_type") == "IO").select(
        "branch_id", "invc_nbr", "invc_note").distinct()
    candidate = F.col("order_type").isin("CO", "EP")
    if cutover is not None:
        candidate = candidate & (F.col("order_date") >= F.lit(cutover).cast("date").cast("timestamp_ntz"))
    drop = inv.filter(candidate).join(io, ["branch_id", "invc_nbr", "invc_note"], "left_semi") \
        .select(*INVOICE_KEY).distinct()
    return inv.join(drop, INVOICE_KEY, "left_anti")


def replacement_redating(invoices: DataFrame) -> DataFrame:
    """Effective date and request of each invoice.

    A replacement (sales type RP) takes the date and request number of the
    invoice its ``orig_order_nbr`` names in the same branch; other invoices,
    and replacements whose original is missing, keep their own.
    Adds ``effective_date`` (date) and ``request_nbr``.
    """
    orig = invoices.select(F.col("branch_id").alias("_rb"), F.col("order_nbr").alias("_ro"),
                           F.col("order_date").alias("_rdate"),
                           F.col("orig_order_nbr").alias("_rreq"))
    is_rp = F.col("sales_order_type") == "RP"
    cond = is_rp & (invoices["branch_id"] == orig["_rb"]) & (invoices["orig_order_nbr"] == orig["_ro"])
    return (invoices.join(orig, cond, "left")
                    .withColumn("effective_date",
                                F.to_date(F.when(F.col("_rb").isNotNull(), F.col("_rdate"))
                                           .otherwise(F.col("order_date"))))
                    .withColumn("request_nbr", F.when(F.col("_rb").isNotNull(), F.col("_rreq"))
                                .otherwise(F.col("orig_order_nbr")))
                    .drop("_rb", "_ro", "_rdate", "_rreq"))


def reissue_resolution(invoices: DataFrame) -> DataFrame:
    """Effective sale invoices of each request after voids and reissues.

    Within a request's sale invoices, when there is more than one invoice
    number and more than one status, only those with the lowest status
    code (issued C before void V) stay; otherwise all stay.
    """
    sales = invoices.filter(F.col("order_type").isin(*SALE_TYPES))
    w = Window.partitionBy("branch_id", "orig_order_nbr")
    marked = (sales.withColumn("_numbers", F.size(F.collect_set("invc_nbr").over(w)))
                   .withColumn("_statuses", F.size(F.collect_set("status").over(w)))
                   .withColumn("_lowest", F.min("status").over(w)))
    keep = ~((F.col("_numbers") > 1) & (F.col("_statuses") > 1)) | (F.col("status") == F.col("_lowest"))
    return marked.filter(keep).drop("_numbers", "_statuses", "_lowest")


def return_links(invoices: DataFrame) -> DataFrame:
    """Each issued return or cancellation with the sale it reverses.

    IR returns name their sale invoice in ``orig_order_nbr``; CO and HK
    cancellations share branch, invoice number and series with an issued
    sale. An unmatched return keeps one row with NULL sale fields.
    """
    inv = issued(invoices)
    sales_any = invoices.filter(F.col("order_type").isin(*SALE_TYPES)).select(
        F.col("branch_id").alias("_sb"), F.col("order_nbr").alias("sale_nbr"),
        F.col("orig_order_nbr").alias("request_nbr"), F.col("order_date").alias("_sdate"),
        F.col("invc_nbr").alias("_sin"), F.col("invc_note").alias("_snote"),
        F.col("status").alias("_sstatus"))
    rets = inv.filter(F.col("order_type").isin(*RETURN_TYPES))
    cans = inv.filter(F.col("order_type").isin(*CANCEL_TYPES))
    ir = rets.join(sales_any, (rets["branch_id"] == F.col("_sb"))
                   & (rets["orig_order_nbr"] == F.col("sale_nbr")), "left")
    issued_sales = sales_any.filter(F.col("_sstatus") == ISSUED)
    co = cans.join(issued_sales, (cans["branch_id"] == F.col("_sb")) & (cans["invc_nbr"] == F.col("_sin"))
                   & (cans["invc_note"] == F.col("_snote")), "left")
    cols = ["branch_id", F.col("order_nbr").alias("return_nbr"), F.col("order_type").alias("return_type"),
            "sale_nbr", "request_nbr",
            F.datediff(F.to_date("order_date"), F.to_date("_sdate")).alias("lag_days")]
    return ir.select(*cols).unionByName(co.select(*cols))


def order_line_reconciliation(request_lines: DataFrame, invoice_lines: DataFrame,
                              invoices: DataFrame) -> DataFrame:
    """Requested lines with invoiced quantity and amounts where an invoice line matches.

    A match is a line of an issued sale invoice of the same branch whose
    request, item and original line agree; several matches are summed.
    """
    heads = issued(invoices).filter(F.col("order_type").isin(*SALE_TYPES)).select(*INVOICE_KEY)
    matched = (invoice_lines.join(heads, INVOICE_KEY, "left_semi")
               .groupBy("branch_id", F.col("orig_order_nbr").alias("order_nbr"), "invt_id",
                        F.col("original_line_ref").alias("line_ref"))
               .agg(F.sum("line_qty").alias("_qty"), F.sum("after_vat_amount").alias("_amt"),
                    F.sum("disc_amt").alias("_disc")))
    joined = request_lines.join(matched, ["branch_id", "order_nbr", "invt_id", "line_ref"], "left")
    hit = F.col("_qty").isNotNull()
    qty = F.when(hit, F.col("_qty")).otherwise(F.col("line_qty")).cast("decimal(18,4)")
    return joined.select(
        *LINE_KEY, "invt_id", hit.alias("invoiced"), qty.alias("qty"),
        F.when(hit, F.col("_amt")).otherwise(F.col("after_vat_amount")).cast("decimal(18,2)").alias("after_vat_amount"),
        F.when(hit, F.col("_disc")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("disc_amt"),
        (F.col("line_qty") - qty).cast("decimal(18,4)").alias("qty_gap"))


def vat_split(request_lines: DataFrame) -> DataFrame:
    """Gross amount of each request line split into net and tax at its VAT rate."""
    rate = vat_rate("tax_id")
    gross = F.col("after_vat_amount").cast("decimal(18,2)")
    net = net_of_vat(gross, rate)
    return request_lines.select(*LINE_KEY, rate.alias("rate"), gross.alias("gross"),
                                net.alias("net"), (gross - net).cast("decimal(18,2)").alias("tax"))


def current_customers(customers: DataFrame) -> DataFrame:
    """The current version of each customer (open validity, latest start)."""
    cur = customers.filter(F.col("valid_to").isNull())
    w = Window.partitionBy(norm_key("cust_id")).orderBy(F.col("valid_from").desc())
    return cur.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def customer_as_of(docs: DataFrame, customers: DataFrame, doc_key: list[str],
                   cust_col: str = "cust_id", ts_col: str = "crtd_datetime") -> DataFrame:
    """Attach the customer version valid at each document's creation time.

    Bounds are inclusive and a boundary time takes the later version. For
    name and channel a NULL or blank versioned value falls back to the
    current version; with no matching version the current one is used.
    Adds ``version_from``, ``cust_name`` and ``channel`` (trimmed, upper-case).
    """
    vers = customers.select(norm_key("cust_id").alias("ck"), "valid_from", "valid_to",
                            "cust_name", "channel")
    picked = valid_at(docs.withColumn("_ck", norm_key(cust_col)), vers, doc_key,
                      [("_ck", "ck")], ts_col)
    cur = current_customers(customers).select(norm_key("cust_id").alias("_cur_ck"),
                                              F.col("cust_name").alias("_cur_name"),
                                              F.col("channel").alias("_cur_channel"))
    out = picked.join(cur, F.col("_ck") == F.col("_cur_ck"), "left")
    name = F.when(trimmed_or_null("v_cust_name").isNull(), F.col("_cur_name")).otherwise(F.col("v_cust_name"))
    chan = F.when(trimmed_or_null("v_channel").isNull(), F.col("_cur_channel")).otherwise(F.col("v_channel"))
    return (out.withColumn("version_from", F.col("v_valid_from"))
               .withColumn("cust_name", name)
               .withColumn("channel", F.upper(F.trim(chan)))
               .drop(*[c for c in out.columns if c.startswith("v_") or c.startswith("_cur") or c == "_ck"]))
