"""Stock, recall and e-invoice reports over lot-level movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import CANCEL_TYPES, ISSUED, RETURN_TYPES, REVERSING_TYPES, SALE_TYPES
from ordercash.functions.dates import check_window, in_days
from ordercash.functions.money import net_of_vat
from ordercash.functions.text import norm_key
from ordercash.operators import sales as sales_ops
from ordercash.plans import job

# Movement kinds of invoice documents and their effect on stock.
MOVEMENT_KIND = {"IN": "sale", "IO": "sale", "EP": "sale", "NP": "sale",
                 "CO": "cancellation", "HK": "cancellation", "IR": "customer_return"}


def _kind():
    expr = None
    for code, kind in MOVEMENT_KIND.items():
        expr = F.when(F.col("order_type") == code, kind) if expr is None else expr.when(F.col("order_type") == code, kind)
    return expr


@job
def stock_movements(t, start=None, end=None) -> DataFrame:
    """Lot movements of lot-tracked items from sales, cancellations and customer returns.

    Quantity is signed for stock: issues (sales) are negative, goods coming
    back (cancellations, returns) positive; the amount is unsigned. Every
    document status is kept, with the status shown.
    """
    check_window(start, end)
    tracked = t.products.filter(F.col("lot_ser_track")).select("invt_id", "stk_unit")
    heads = (t.invoices.filter(in_days("order_date", start, end)
                               & F.col("order_type").isin(*SALE_TYPES, *CANCEL_TYPES, *RETURN_TYPES))
             .select(*sales_ops.INVOICE_KEY, "order_type", "status", F.to_date("order_date").alias("doc_date")))
    lines = (t.invoice_lines.select(*sales_ops.LINE_KEY, "invt_id", "site_id", "line_qty", "sls_price", "free_item")
             .join(tracked, "invt_id").join(heads, sales_ops.INVOICE_KEY))
    rows = sales_ops.lot_expansion(lines, t.lots)
    sign = F.when(F.col("order_type").isin(*SALE_TYPES), F.lit(-1)).otherwise(F.lit(1))
    return rows.select("branch_id", "site_id", "order_nbr", "line_ref", "doc_date", "order_type",
                       _kind().alias("movement"), "status", "invt_id", "stk_unit", "lot_ser_nbr", "exp_date",
                       (sign * F.col("lot_qty")).cast("decimal(18,4)").alias("qty"),
                       F.when(F.col("free_item"), F.lit(0)).otherwise(F.col("lot_qty") * F.col("sls_price"))
                        .cast("decimal(18,2)").alias("amount"))


@job
def invoice_register(t, start=None, end=None) -> DataFrame:
    """E-invoice log lines of numbered invoices in a window, by lot, with VAT and request status.

    Only invoices that carry an invoice number and series are in the log.
    Amounts are split by lot in proportion to quantity; VAT is backed out of
    the gross amount at the line's rate.
    """
    check_window(start, end)
    heads = (t.invoices.filter(in_days("order_date", start, end) & F.col("invc_nbr").isNotNull())
             .select(*sales_ops.INVOICE_KEY, "invc_nbr", "invc_note", "order_type", F.col("status").alias("invoice_status"),
                     F.to_date("order_date").alias("invoice_date"), F.col("orig_order_nbr").alias("request_nbr"),
                     "cust_id"))
    reqs = t.requests.select("branch_id", F.col("order_nbr").alias("request_nbr"), F.col("status").alias("order_status"))
    lines = t.invoice_lines.select(*sales_ops.LINE_KEY, "invt_id", "line_qty", "sls_price", "free_item", "tax_rate")
    rows = sales_ops.lot_expansion(lines.join(heads, sales_ops.INVOICE_KEY), t.lots)
    gross = F.when(F.col("free_item"), F.lit(0)).otherwise(F.col("lot_qty") * F.col("sls_price")).cast("decimal(18,2)")
    net = net_of_vat(gross, F.col("tax_rate"))
    items = t.products.select("invt_id", "descr", "stk_unit")
    return (rows.join(reqs, ["branch_id", "request_nbr"], "left").join(items, "invt_id", "left")
                .select("branch_id", "order_nbr", "invc_nbr", "invc_note", "invoice_date", "order_type",
                        "invoice_status", "request_nbr", "order_status", "cust_id", "line_ref", "invt_id", "descr",
                        "stk_unit", "lot_ser_nbr", "exp_date", F.col("lot_qty").cast("decimal(18,4)").alias("qty"),
                        F.coalesce("tax_rate", F.lit(0)).cast("decimal(9,4)").alias("vat_rate"),
                        gross.alias("gross"), net.alias("net"), (gross - net).cast("decimal(18,2)").alias("vat")))


@job
def lot_recall_trace(t, lots=None) -> DataFrame:
    """Who received each lot of an item, how much of it is still out, and how to reach them.

    ``lots`` is a list of lot numbers, all when None. Invoices replaced by
    an issued one do not count.
    """
    shipped_lots = t.lots if lots is None else t.lots.filter(F.col("lot_ser_nbr").isin(*lots))
    issued = t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES, *REVERSING_TYPES))
    replaced = (t.invoices.filter((F.col("status") == ISSUED) & (F.col("sales_order_type") == "RP"))
                 .select("branch_id", F.col("orig_order_nbr").alias("order_nbr")).distinct())
    heads = issued.join(replaced, sales_ops.INVOICE_KEY, "left_anti").select(
        *sales_ops.INVOICE_KEY, norm_key("cust_id").alias("cust_id"), F.col("order_type").isin(*SALE_TYPES).alias("out"),
        F.to_date("order_date").alias("day"))
    rows = (shipped_lots.select(*sales_ops.INVOICE_KEY, F.col("om_line_ref").alias("line_ref"), "lot_ser_nbr", "qty")
                        .join(t.invoice_lines.select(*sales_ops.LINE_KEY, "invt_id"), sales_ops.LINE_KEY)
                        .join(heads, sales_ops.INVOICE_KEY))
    qty = "decimal(18,4)"
    traced = rows.groupBy("invt_id", "lot_ser_nbr", "cust_id").agg(
        F.sum(F.when(F.col("out"), F.col("qty")).otherwise(0)).cast(qty).alias("shipped"),
        F.sum(F.when(F.col("out"), 0).otherwise(F.col("qty"))).cast(qty).alias("returned"),
        F.min(F.when(F.col("out"), F.col("day"))).alias("first_shipped"),
        F.max(F.when(F.col("out"), F.col("day"))).alias("last_shipped"))
    contacts = sales_ops.current_customers(t.customers).select(norm_key("cust_id").alias("cust_id"), "cust_name", "phone")
    return traced.join(contacts, "cust_id", "left").select(
        "invt_id", "lot_ser_nbr", "cust_id", "cust_name", "phone", "shipped", "returned",
        (F.col("shipped") - F.col("returned")).cast(qty).alias("outstanding"), "first_shipped", "last_shipped")
