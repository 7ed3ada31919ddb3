"""Order book: every request by item, from its invoices when invoiced, else as requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import REQUEST_APPROVED, REQUEST_CLOSED, SALE_TYPES, VOID
from ordercash.functions.dates import check_window, in_days
from ordercash.functions.money import net_of_vat, vat_rate
from ordercash.functions.text import norm_key
from ordercash.operators import sales as sales_ops
from ordercash.plans import job

COLUMNS = ["branch_id", "request_nbr", "invoice_nbr", "line_ref", "lot_ser_nbr", "source", "status",
           "invt_id", "qty", "amount_after_vat", "amount_before_vat"]


def _amounts(qty, price, gift, rate):
    after = F.when(gift, F.lit(0)).otherwise(qty * price).cast("decimal(18,2)")
    return after.alias("amount_after_vat"), net_of_vat(after, rate).alias("amount_before_vat")


def request_lines_as_booked(requests: DataFrame, request_lines: DataFrame) -> DataFrame:
    """Request lines with request status and customer, amounts with VAT backed out."""
    heads = requests.select("branch_id", "order_nbr", "status", norm_key("cust_id").alias("cust_id"))
    rows = request_lines.join(heads, ["branch_id", "order_nbr"])
    after, before = _amounts(F.col("line_qty"), F.col("sls_price"), F.col("free_item"), vat_rate("tax_id"))
    return rows.select("branch_id", "order_nbr", "line_ref", "cust_id", "status", "invt_id",
                       F.col("line_qty").cast("decimal(18,4)").alias("qty"), after, before)


def order_book_rows(requests: DataFrame, request_lines: DataFrame, invoices: DataFrame,
                    invoice_lines: DataFrame, lots: DataFrame) -> DataFrame:
    """Invoiced requests by invoice line and lot, the rest by request line.

    Two branches over one request set: an inner join to live sale invoices,
    and an anti join to them for requests never invoiced, then a union. No
    outer join, so each branch keeps its own pushed filters.
    """
    reqs = requests.select("branch_id", F.col("order_nbr").alias("request_nbr"), F.col("status").alias("_rs"))
    inv = (invoices.filter(F.col("order_type").isin(*SALE_TYPES) & (F.col("status") != VOID))
           .select("branch_id", F.col("order_nbr").alias("invoice_nbr"),
                   F.col("orig_order_nbr").alias("request_nbr"), "status"))
    invoiced = inv.join(reqs.select("branch_id", "request_nbr"), ["branch_id", "request_nbr"], "left_semi")
    lines = invoice_lines.select("branch_id", F.col("order_nbr").alias("invoice_nbr"), "line_ref", "invt_id",
                                 "line_qty", "sls_price", "free_item", "tax_rate")
    by_lot = sales_ops.lot_expansion(
        lines.join(invoiced, ["branch_id", "invoice_nbr"]).withColumnRenamed("invoice_nbr", "order_nbr"), lots)
    after, before = _amounts(F.col("lot_qty"), F.col("sls_price"), F.col("free_item"), F.col("tax_rate"))
    from_invoices = by_lot.select("branch_id", "request_nbr", F.col("order_nbr").alias("invoice_nbr"), "line_ref",
                                  "lot_ser_nbr", F.lit("invoice").alias("source"), "status", "invt_id",
                                  F.col("lot_qty").alias("qty"), after, before)
    pending = reqs.join(invoiced.select("branch_id", "request_nbr"), ["branch_id", "request_nbr"], "left_anti")
    rl = request_lines.withColumnRenamed("order_nbr", "request_nbr").join(pending, ["branch_id", "request_nbr"])
    after, before = _amounts(F.col("line_qty"), F.col("sls_price"), F.col("free_item"), vat_rate("tax_id"))
    from_requests = rl.select("branch_id", "request_nbr", F.lit(None).cast("string").alias("invoice_nbr"),
                              "line_ref", F.lit(None).cast("string").alias("lot_ser_nbr"),
                              F.lit("request").alias("source"), F.col("_rs").alias("status"), "invt_id",
                              F.col("line_qty").cast("decimal(18,4)").alias("qty"), after, before)
    return from_invoices.unionByName(from_requests).select(*COLUMNS)


@job
def order_book(t, start=None, end=None) -> DataFrame:
    """Every order request ordered in an inclusive date window, by item line (and lot when invoiced)."""
    check_window(start, end)
    reqs = t.requests.filter(in_days("order_date", start, end))
    return order_book_rows(reqs, t.request_lines, t.invoices, t.invoice_lines, t.lots)


@job
def unprocessed_orders(t, start=None, end=None) -> DataFrame:
    """Request lines of requests in a window that are neither approved nor closed."""
    check_window(start, end)
    reqs = t.requests.filter(in_days("order_date", start, end)
                             & ~F.col("status").isin(REQUEST_APPROVED, *REQUEST_CLOSED))
    return request_lines_as_booked(reqs, t.request_lines)
