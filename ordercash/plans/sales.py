"""Sales reports: sell-out, signed revenue and the document rules behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordercash.functions.codes import CANCEL_TYPES, ISSUED, REVERSING_TYPES, SALE_TYPES, sale_sign
from ordercash.functions.dates import check_window, in_days, month_start, sunday_week
from ordercash.functions.text import norm_key
from ordercash.operators import sales as ops
from ordercash.operators.promotions import programmes_per_line
from ordercash.operators.relational import all_above, dense_rank_global, not_in, top_row_agg
from ordercash.plans import job


def sell_out_heads(invoices: DataFrame, start=None, end=None) -> DataFrame:
    """Headers of the sell-out: issued sales and reversals, redated, without same-day cancellations.

    A replacement (RP) counts on the date of the invoice it replaces, so the
    window applies after redating. To keep the window at the scan, the
    headers are split: invoices that are not replacements are filtered by the
    window where they are read; replacements (a small, filtered subset) are
    redated through a lookup of their original. Same-day cancellation pairs
    share one date, so pairs inside the window cover every header dated in
    it; replacements redated into the window are checked against the
    cancellations of their own date.
    """
    kinds = (F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES, *REVERSING_TYPES)
    if start is None and end is None:
        heads = (ops.replacement_redating(invoices).filter(kinds)
                 .join(ops.same_day_cancelled(invoices), ops.INVOICE_KEY, "left_anti"))
        return heads.select(*ops.INVOICE_KEY, "order_type", "cust_id", F.col("effective_date").alias("doc_date"))
    window = in_days("order_date", start, end)
    is_rp = F.col("sales_order_type") == "RP"
    in_window = invoices.filter(window)
    direct = (in_window.filter(kinds & ~F.coalesce(is_rp, F.lit(False)))
              .select(*ops.INVOICE_KEY, "order_type", "cust_id", F.to_date("order_date").alias("doc_date")))
    rp = invoices.filter(is_rp & kinds)
    originals = invoices.select(F.col("branch_id").alias("_ob"), F.col("order_nbr").alias("_on"),
                                F.col("order_date").alias("_od"))
    redated = (rp.join(originals, (F.col("branch_id") == F.col("_ob")) & (F.col("orig_order_nbr") == F.col("_on")), "left")
                 .withColumn("doc_date", F.to_date(F.coalesce("_od", "order_date")))
                 .filter(in_days("doc_date", start, end)))
    cancels = (invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*CANCEL_TYPES))
               .select("branch_id", "invc_nbr", "invc_note", F.to_date("order_date").alias("_cd")))
    rp_cancelled = (redated.filter(F.col("order_type").isin(*SALE_TYPES))
                    .join(cancels, ["branch_id", "invc_nbr", "invc_note"])
                    .filter(F.to_date("order_date") == F.col("_cd")).select(*ops.INVOICE_KEY))
    excluded = ops.same_day_cancelled(in_window).unionByName(rp_cancelled)
    heads = direct.unionByName(redated.select(*ops.INVOICE_KEY, "order_type", "cust_id", "doc_date"))
    return heads.join(excluded, ops.INVOICE_KEY, "left_anti")


def sell_out_lines(invoices: DataFrame, lines: DataFrame, lots: DataFrame,
                   products: DataFrame, start=None, end=None) -> DataFrame:
    """Issued invoice lines by lot, signed, after cancellations and replacements.

    A sale cancelled on its own date disappears with its cancellation; a
    later cancellation stays as a return. A replacement counts on the date of
    the invoice it replaces, so the window applies after redating.
    """
    heads = sell_out_heads(invoices, start, end)
    line_cols = lines.select(*ops.LINE_KEY, "invt_id", "line_qty", "free_item",
                             "sls_price", "before_vat_price")
    by_lot = ops.lot_expansion(line_cols.join(heads, ops.INVOICE_KEY), lots)
    # The item master is a bounded dimension (one row per item), safe to broadcast.
    items = products.select("invt_id", "class_id")
    sign = sale_sign("order_type")
    qty = (sign * F.col("lot_qty")).cast("decimal(18,4)")
    gift = F.col("free_item")
    return (by_lot.join(items, "invt_id", "left")
                  .select(*ops.LINE_KEY, "lot_ser_nbr", "doc_date", "order_type", "invt_id",
                          "class_id", "cust_id", qty.alias("qty"),
                          F.when(gift, F.lit(0)).otherwise(qty * F.col("sls_price"))
                           .cast("decimal(18,2)").alias("gross_value"),
                          F.when(gift, F.lit(0)).otherwise(qty * F.col("before_vat_price"))
                           .cast("decimal(18,2)").alias("net_value")))


@job
def sell_out_report(t, start=None, end=None) -> DataFrame:
    """Sell-out by invoice line and lot for an inclusive date window.

    ``start`` and ``end`` are dates; either may be None for an open bound.
    """
    check_window(start, end)
    return sell_out_lines(t.invoices, t.invoice_lines, t.lots, t.products, start, end)


@job
def signed_revenue(t) -> DataFrame:
    """Signed quantity and value of every issued invoice line."""
    return ops.signed_revenue(t.invoices, t.invoice_lines)


@job
def lot_expansion(t) -> DataFrame:
    """One row per invoice line and lot with lot quantity and value."""
    rows = ops.lot_expansion(t.invoice_lines, t.lots)
    value = F.when(F.col("free_item"), F.lit(0)).otherwise(F.col("lot_qty") * F.col("sls_price"))
    return rows.select(*ops.LINE_KEY, "lot_ser_nbr", "exp_date", F.col("lot_qty").alias("qty"),
                       value.cast("decimal(18,2)").alias("value"))


@job
def cancellation_matching(t) -> DataFrame:
    """Issued cancellations paired with their sale, as same-day exclusion or later return."""
    return ops.cancellation_pairs(t.invoices)


@job
def io_return_exclusion(t, cutover=None) -> DataFrame:
    """Issued invoices left after dropping CO / EP duplicates of IO invoices."""
    return ops.io_return_exclusion(t.invoices, cutover).select(
        "branch_id", "order_nbr", "order_type", "order_date", "invc_nbr", "invc_note")


@job
def replacement_redating(t) -> DataFrame:
    """Effective date and request of each invoice, replacements redated."""
    return ops.replacement_redating(t.invoices).select(
        "branch_id", "order_nbr", "sales_order_type", "effective_date", "request_nbr")


@job
def reissue_resolution(t) -> DataFrame:
    """The effective sale invoices of each request after voids and reissues."""
    return ops.reissue_resolution(t.invoices).select(
        "branch_id", F.col("orig_order_nbr").alias("request_nbr"), "order_nbr", "status", "invc_nbr")


@job
def return_linking(t) -> DataFrame:
    """Each issued return or cancellation with the sale and request it reverses."""
    return ops.return_links(t.invoices)


@job
def order_line_reconciliation(t) -> DataFrame:
    """Requested lines with invoiced quantities and amounts where matched."""
    return ops.order_line_reconciliation(t.request_lines, t.invoice_lines, t.invoices)


@job
def vat_split(t) -> DataFrame:
    """Net and tax of each request line at its VAT rate."""
    return ops.vat_split(t.request_lines)


@job
def customer_as_of_invoice(t) -> DataFrame:
    """Each invoice with the customer version valid when it was created."""
    heads = t.invoices.select("branch_id", "order_nbr", "cust_id", "crtd_datetime")
    out = ops.customer_as_of(heads, t.customers, ops.INVOICE_KEY)
    return out.select("branch_id", "order_nbr", "cust_id", "version_from", "cust_name", "channel")


@job
def document_sequence_numbers(t) -> DataFrame:
    """Issued invoices numbered by date and order number across all branches."""
    heads = (t.invoices.filter(F.col("status") == ISSUED)
             .select("branch_id", "order_nbr", F.to_date("order_date").alias("doc_date")))
    return dense_rank_global(heads, "doc_date", "order_nbr", "seq") \
        .select("branch_id", "order_nbr", "doc_date", F.col("seq").cast("long").alias("seq"))


@job
def multi_invoice_requests(t) -> DataFrame:
    """Requests carrying more than one distinct invoice number."""
    sales = t.invoices.filter(F.col("order_type").isin(*SALE_TYPES))
    return (sales.groupBy("branch_id", F.col("orig_order_nbr").alias("request_nbr"))
                 .agg(F.count_distinct("invc_nbr").alias("invoice_numbers"),
                      F.count_distinct("status").alias("statuses"),
                      F.count(F.lit(1)).alias("invoices"))
                 .filter(F.col("invoice_numbers") > 1))


@job
def requests_not_invoiced(t) -> DataFrame:
    """Requests whose number is NOT IN the branch's invoice request numbers."""
    reqs = t.requests.select("branch_id", "order_nbr", "status", "order_date")
    return not_in(reqs, "order_nbr", t.invoices.select("branch_id", "orig_order_nbr"),
                  "orig_order_nbr", by=["branch_id"])


@job
def late_invoicing(t) -> DataFrame:
    """Sale invoices keyed two or more calendar days after request approval."""
    reqs = t.requests.filter(F.col("approve_datetime").isNotNull()).select(
        "branch_id", F.col("order_nbr").alias("request_nbr"), F.col("approve_datetime").alias("approved"))
    inv = t.invoices.filter(F.col("order_type").isin(*SALE_TYPES)).select(
        "branch_id", "order_nbr", F.col("orig_order_nbr").alias("request_nbr"),
        F.col("crtd_datetime").alias("keyed"))
    days = F.datediff(F.to_date("keyed"), F.to_date("approved"))
    return (inv.join(reqs, ["branch_id", "request_nbr"])
               .select("branch_id", "order_nbr", "request_nbr", "approved", "keyed",
                       days.alias("days"))
               .filter(F.col("days") >= 2))


def _signed_lines(t) -> DataFrame:
    """Lines of issued sales and reversals with sign, net value and header fields."""
    heads = (t.invoices.filter((F.col("status") == ISSUED)
                               & F.col("order_type").isin(*SALE_TYPES, *REVERSING_TYPES))
             .select(*ops.INVOICE_KEY, "order_type", "order_date", "cust_id"))
    sign = sale_sign("order_type")
    lines = t.invoice_lines.select(*ops.LINE_KEY, "invt_id", "line_qty", "free_item",
                                   "before_vat_amount", "slsper_id")
    return (lines.join(heads, ops.INVOICE_KEY)
                 .withColumn("sign", sign)
                 .withColumn("net", F.when(F.col("free_item"), F.lit(0))
                             .otherwise(F.col("sign") * F.col("before_vat_amount")))
                 .withColumn("sqty", F.col("sign") * F.col("line_qty")))


@job
def weekly_net_sales(t) -> DataFrame:
    """Net signed sales per branch and Sunday-based week of each year."""
    rows = _signed_lines(t)
    return (rows.groupBy("branch_id", F.year("order_date").alias("year"),
                         sunday_week("order_date").alias("week"))
                .agg(F.sum("net").cast("decimal(18,2)").alias("net"),
                     F.sum("sqty").cast("decimal(18,4)").alias("qty"),
                     F.count_distinct("order_nbr").alias("invoices")))


@job
def top_products_by_branch(t, n: int = 10) -> DataFrame:
    """The ``n`` items with the highest net signed sales per branch and month."""
    net = (_signed_lines(t)
           .groupBy("branch_id", month_start("order_date").alias("month"), "invt_id")
           .agg(F.sum("net").cast("decimal(18,2)").alias("net")))
    w = Window.partitionBy("branch_id", "month").orderBy(F.col("net").desc(), F.col("invt_id"))
    return (net.withColumn("rank", F.row_number().over(w))
               .filter(F.col("rank") <= n)
               .select("branch_id", "month", "rank", "invt_id", "net"))


@job
def monthly_sales_cube(t) -> DataFrame:
    """Net signed sales by month, branch and product class with roll-up subtotals."""
    items = t.products.select("invt_id", "class_id")
    rows = (_signed_lines(t).join(items, "invt_id", "left")
            .withColumn("month", month_start("order_date")))
    cube = (rows.rollup("month", "branch_id", "class_id")
                .agg(F.sum("net").cast("decimal(18,2)").alias("net"),
                     F.sum("sqty").cast("decimal(18,4)").alias("qty"),
                     F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
              .when(F.col("_gid") == 3, 2).otherwise(3))
    return cube.select(level.cast("int").alias("level"), "month", "branch_id", "class_id", "net", "qty")


@job
def gift_share_by_product(t) -> DataFrame:
    """Share of each item's issued sales quantity given away, per branch and month."""
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
             .select(*ops.INVOICE_KEY, "order_date"))
    rows = t.invoice_lines.select(*ops.INVOICE_KEY, "invt_id", "line_qty", "free_item") \
        .join(heads, ops.INVOICE_KEY)
    agg = (rows.groupBy("branch_id", "invt_id", month_start("order_date").alias("month"))
               .agg(F.sum("line_qty").cast("decimal(18,4)").alias("qty"),
                    F.sum(F.when(F.col("free_item"), F.col("line_qty")).otherwise(F.lit(0)))
                     .cast("decimal(18,4)").alias("free_qty")))
    share = F.when(F.col("qty") == 0, F.lit(None).cast("double")) \
        .otherwise(F.col("free_qty").cast("double") / F.col("qty").cast("double"))
    return agg.withColumn("share", share)


@job
def lot_expiry_exposure(t, short_days: int = 180) -> DataFrame:
    """Quantity sold in lots near or past expiry, per branch, item and month."""
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
             .select(*ops.INVOICE_KEY, "order_date"))
    lines = t.invoice_lines.select(*ops.LINE_KEY, "invt_id").join(heads, ops.INVOICE_KEY)
    lots = t.lots.select("branch_id", "order_nbr", F.col("om_line_ref").alias("line_ref"),
                         "qty", "exp_date")
    rows = lots.join(lines, ops.LINE_KEY)
    left = F.datediff(F.col("exp_date"), F.to_date("order_date"))

    def part(cond):
        return F.sum(F.when(cond, F.col("qty")).otherwise(F.lit(0))).cast("decimal(18,4)")

    return (rows.groupBy("branch_id", "invt_id", month_start("order_date").alias("month"))
                .agg(F.sum("qty").cast("decimal(18,4)").alias("qty"),
                     part(left < short_days).alias("short_qty"),
                     part(left < 0).alias("expired_qty"),
                     part(F.col("exp_date").isNull()).alias("unknown_qty")))


@job
def lot_quantity_validation(t) -> DataFrame:
    """Lines of lot-tracked items whose lots are missing or do not add up."""
    tracked = t.products.filter(F.col("lot_ser_track")).select("invt_id")
    lines = t.invoice_lines.select(*ops.LINE_KEY, "invt_id", "line_qty").join(tracked, "invt_id", "left_semi")
    lots = (t.lots.groupBy("branch_id", "order_nbr", F.col("om_line_ref").alias("line_ref"))
                  .agg(F.sum("qty").alias("lot_qty"), F.count(F.lit(1)).alias("lot_count")))
    rows = lines.join(lots, ops.LINE_KEY, "left")
    problem = F.when(F.col("lot_qty").isNull(), F.lit("no_lot")) \
        .when(F.col("lot_qty") != F.col("line_qty"), F.lit("mismatch"))
    return (rows.select(*ops.LINE_KEY, "invt_id", "line_qty",
                        F.col("lot_qty").cast("decimal(18,4)").alias("lot_qty"),
                        F.coalesce(F.col("lot_count"), F.lit(0)).cast("long").alias("lot_count"),
                        problem.alias("problem"))
                .filter(F.col("problem").isNotNull()))


@job
def approx_distinct_buyers(t, precision: int = 14) -> DataFrame:
    """Approximate distinct buying customers per item and month.

    HyperLogLog sketches with 2 ** ``precision`` slots, exact for small counts.
    """
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
             .select(*ops.INVOICE_KEY, "order_date", norm_key("cust_id").alias("cust")))
    rows = t.invoice_lines.select(*ops.INVOICE_KEY, "invt_id").join(heads, ops.INVOICE_KEY)
    return (rows.groupBy("invt_id", month_start("order_date").alias("month"))
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("cust", precision)).alias("buyers")))


@job
def sales_hierarchy(t) -> DataFrame:
    """Each rep's supervisor, area and region manager as last recorded on invoice lines."""
    heads = t.invoices.select(*ops.INVOICE_KEY, "crtd_datetime")
    lines = t.invoice_lines.select(*ops.LINE_KEY, "slsper_id", "sup_id", "asm", "rsm") \
        .join(heads, ops.INVOICE_KEY, "left")
    last = top_row_agg([F.col("crtd_datetime"), F.col("order_nbr"), F.col("line_ref")],
                       ["sup_id", "asm", "rsm"])
    return (lines.groupBy("slsper_id")
                 .agg(last.alias("_last"), F.count(F.lit(1)).alias("lines"),
                      F.count_distinct("sup_id").alias("supervisors"))
                 .select("slsper_id", "_last.sup_id", "_last.asm", "_last.rsm", "lines", "supervisors"))


@job
def visible_reps(t, user_id: str | None = None) -> DataFrame:
    """The sales reps whose data each user may see: themselves and everyone below them, at any depth.

    Invoice lines say who reports to whom: rep to supervisor, supervisor to
    area manager, area manager to region manager. The line of the latest
    invoice that names a person's superior decides. ``levels`` counts the
    steps from the rep up to the user. ``user_id`` limits the result to one user.
    """
    lines = t.invoice_lines.select("branch_id", "order_nbr", "line_ref", "slsper_id", "sup_id", "asm", "rsm").join(
        t.invoices.select("branch_id", "order_nbr", "crtd_datetime"), ["branch_id", "order_nbr"])
    chain = ["slsper_id", "sup_id", "asm", "rsm"]
    pairs = F.array(*[F.struct(F.col(a).alias("member"), F.col(b).alias("superior")) for a, b in zip(chain, chain[1:], strict=False)])
    named = (lines.select("crtd_datetime", "order_nbr", "branch_id", "line_ref", F.explode(pairs).alias("p"))
             .select("*", "p.*").filter("trim(member) != '' and trim(superior) != '' and member != superior"))
    order = [F.col(c) for c in ("crtd_datetime", "order_nbr", "branch_id", "line_ref")]
    superiors = named.groupBy("member").agg(top_row_agg(order, ["superior"]).alias("_t")).select("member", "_t.superior")
    reps = lines.select(F.col("slsper_id").alias("member")).filter("trim(member) != ''")
    seen = all_above(reps, superiors).select(F.col("above").alias("user_id"), F.col("member").alias("slsper_id"), "levels")
    return seen if user_id is None else seen.filter(F.col("user_id") == user_id)


def sell_out_as_booked(t, start, end, branches=None, order_types=None, reps=None) -> DataFrame:
    """Sell-out of a report run's scope as it stood when each invoice was created.

    Rows are the sell-out lines of the window (IO documents excluded) in the
    run's branches, of its order types and sold by its reps; None admits all.
    Added: the customer's name and channel
    as at invoice creation, the billed customer and its tax code as at that
    time, the programmes that list the line and their families, the planned
    courier (driver of the request's latest book) and the actual one
    (who completed the delivery).
    """
    check_window(start, end)
    rows = sell_out_lines(t.invoices, t.invoice_lines, t.lots, t.products, start, end).filter(
        F.col("order_type") != "IO")
    if branches:
        rows = rows.filter(F.col("branch_id").isin(*branches))
    if order_types:
        rows = rows.filter(F.col("order_type").isin(*order_types))
    if reps:
        rows = rows.join(t.invoice_lines.filter(F.col("slsper_id").isin(*reps)).select(*ops.LINE_KEY), ops.LINE_KEY, "left_semi")
    heads = t.invoices.select(*ops.INVOICE_KEY, F.col("orig_order_nbr").alias("request_nbr"), "crtd_datetime",
                              F.coalesce("invoice_cust_id", "cust_id").alias("billed_cust_id"))
    keys = rows.select(*ops.INVOICE_KEY).distinct().join(heads, ops.INVOICE_KEY)
    as_booked = ops.customer_as_of(keys.withColumn("cust_key", F.col("billed_cust_id")), t.customers,
                                   ops.INVOICE_KEY, cust_col="cust_key")
    tax = (t.customers.select(norm_key("cust_id").alias("_ck"), "valid_from", "tax_code"))
    billed = (as_booked.join(tax, (norm_key("billed_cust_id") == F.col("_ck"))
                             & (F.col("version_from") == F.col("valid_from")), "left")
              .select(*ops.INVOICE_KEY, "request_nbr", "billed_cust_id", F.col("cust_name").alias("billed_name"),
                      F.col("channel").alias("billed_channel"), "tax_code"))
    cust = ops.customer_as_of(rows.select(*ops.INVOICE_KEY, "cust_id").distinct().join(
        heads.select(*ops.INVOICE_KEY, "crtd_datetime"), ops.INVOICE_KEY), t.customers, ops.INVOICE_KEY)
    books = t.books.select("branch_id", "bat_nbr", F.col("slsper_id").alias("_driver"), "crtd_datetime")
    couriers = (t.deliveries.join(books.withColumnRenamed("crtd_datetime", "_bc"), ["branch_id", "bat_nbr"], "left")
                .groupBy("branch_id", F.col("order_nbr").alias("request_nbr"))
                .agg(top_row_agg([F.col("_bc"), F.col("sequence")], ["_driver"]).alias("_plan"),
                     top_row_agg([F.col("status") == "C", F.col("lupd_datetime")], ["slsper_id", "status"]).alias("_act"))
                .select("branch_id", "request_nbr", F.col("_plan._driver").alias("planned_courier"),
                        F.when(F.col("_act.status") == "C", F.col("_act.slsper_id")).alias("actual_courier")))
    return (rows.join(programmes_per_line(t.invoice_discounts), ops.LINE_KEY, "left")
                .join(cust.select(*ops.INVOICE_KEY, "cust_name", "channel"), ops.INVOICE_KEY, "left")
                .join(billed, ops.INVOICE_KEY, "left")
                .join(couriers, ["branch_id", "request_nbr"], "left")
                .select("branch_id", "order_nbr", "line_ref", "lot_ser_nbr", "doc_date", "order_type", "invt_id",
                        "class_id", "cust_id", "cust_name", "channel", "billed_cust_id", "billed_name", "tax_code",
                        "qty", "gross_value", "net_value", "promotions", "programmes",
                        "request_nbr", "planned_courier", "actual_courier"))
