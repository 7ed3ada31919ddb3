"""Accounting feed: released stock issues as sold, gift and reward rows, and reward allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ordercash.functions.codes import ISSUED, SALE_TYPES
from ordercash.functions.dates import in_days
from ordercash.functions.text import norm_key
from ordercash.operators import sales as sales_ops
from ordercash.operators.relational import join_any
from ordercash.operators.customers import current_versions
from ordercash.plans import job

# Price basis: 'TT' (tax-inclusive rounding) values lines at the gross price, anything else at the net price.
GROSS_ROUNDING = "TT"


def allocate_rewards(lines: DataFrame) -> DataFrame:
    """Spread each invoice's reward over its tax rates in proportion to value.

    The reward of an invoice is its document-level discount. Each tax rate
    gets round(reward x value share) in whole units; the lowest rate also
    takes the remainder, so the parts add up to the reward exactly. The
    windows are per invoice (a handful of tax rates), never per customer.
    """
    value = (F.col("line_qty") * F.col("sls_price")).cast("decimal(18,2)")
    per_rate = (lines.groupBy(*sales_ops.INVOICE_KEY, F.coalesce("tax_rate", F.lit(0)).alias("tax_rate"))
                     .agg(F.sum(value).alias("value"), F.sum(F.coalesce("doc_disc_amt", F.lit(0))).alias("_r")))
    w = Window.partitionBy(*sales_ops.INVOICE_KEY)
    first = Window.partitionBy(*sales_ops.INVOICE_KEY).orderBy("tax_rate")
    reward = F.sum("_r").over(w)
    total = F.sum("value").over(w)
    share = F.when(total == 0, F.lit(0)).otherwise(F.round(reward * F.col("value") / total, 0))
    rows = (per_rate.withColumn("reward", reward).withColumn("_part", share)
                    .withColumn("_rn", F.row_number().over(first))
                    .withColumn("_rest", F.col("reward") - F.sum("_part").over(w)))
    alloc = F.when(F.col("_rn") == 1, F.col("_part") + F.col("_rest")).otherwise(F.col("_part"))
    return (rows.filter(F.col("reward") != 0)
                .select(*sales_ops.INVOICE_KEY, F.col("tax_rate").cast("decimal(9,4)").alias("tax_rate"),
                        F.col("value").cast("decimal(18,2)").alias("value"),
                        F.col("reward").cast("decimal(18,2)").alias("reward"),
                        alloc.cast("decimal(18,2)").alias("allocated")))


@job
def reward_allocation(t) -> DataFrame:
    """Each issued invoice's reward spread over its tax rates, rounded to units, remainder on the lowest rate."""
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
             .select(*sales_ops.INVOICE_KEY))
    lines = t.invoice_lines.join(heads, sales_ops.INVOICE_KEY, "left_semi")
    return allocate_rewards(lines)


@job
def accounting_feed(t, day=None, rounding: str = "", start=None, end=None) -> DataFrame:
    """Released stock issues of a day (or a window, or all days) as sold, gift and reward rows.

    Same-day cancellations drop out with their sale. ``rounding`` 'TT'
    values lines at the gross price, otherwise at the net price. Flags mark
    non-sale issues (EP, NP) and customers homed in another branch.

    An issue that replaces an invoice, or whose request was copied from an
    earlier one, names that earlier invoice as its source.
    """
    if day is not None:
        start = end = day
    heads = (t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES)
                               & in_days("order_date", start, end))
             .join(sales_ops.same_day_cancelled(t.invoices), sales_ops.INVOICE_KEY, "left_anti")
             .select(*sales_ops.INVOICE_KEY, "order_type", norm_key("cust_id").alias("cust_id"), "invc_nbr", "invc_note",
                     F.to_date("order_date").alias("doc_date"), F.col("orig_order_nbr").alias("_request"),
                     F.when(F.col("sales_order_type") == "RP", F.col("orig_order_nbr")).alias("_replaced")))
    copied = (t.requests.filter("orig_order_nbr is not null").groupBy("branch_id", F.col("order_nbr").alias("_request"))
              .agg(F.min("orig_order_nbr").alias("_copied")))
    sold = t.invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES)).select(
        *sales_ops.INVOICE_KEY, "orig_order_nbr", "invc_nbr")
    heads = join_any(heads.join(copied, ["branch_id", "_request"], "left"), sold, ["branch_id"],
                     [("_replaced", "order_nbr"), ("_copied", "orig_order_nbr")], sales_ops.INVOICE_KEY, ["order_nbr", "invc_nbr"], "source_")
    home = current_versions(t.customers).select("cust_id", F.col("branch_id").alias("home_branch"))
    heads = (heads.join(home, "cust_id", "left")
                  .withColumn("non_sale", F.col("order_type").isin("EP", "NP"))
                  .withColumn("inter_branch", F.coalesce(F.col("home_branch") != F.col("branch_id"), F.lit(False))))
    lines = t.invoice_lines.join(heads.select(*sales_ops.INVOICE_KEY), sales_ops.INVOICE_KEY, "left_semi")
    price = F.col("sls_price") if rounding == GROSS_ROUNDING else F.col("before_vat_price")
    goods = lines.select(*sales_ops.INVOICE_KEY, "line_ref", "invt_id", "site_id",
                         F.when(F.col("free_item"), F.lit("gift")).otherwise(F.lit("sold")).alias("row_kind"),
                         F.col("line_qty").cast("decimal(18,4)").alias("qty"),
                         F.coalesce("tax_rate", F.lit(0)).cast("decimal(9,4)").alias("tax_rate"),
                         F.when(F.col("free_item"), F.lit(0)).otherwise(F.col("line_qty") * price)
                          .cast("decimal(18,2)").alias("amount"))
    rewards = allocate_rewards(lines).select(
        *sales_ops.INVOICE_KEY, F.lit(None).cast("string").alias("line_ref"), F.lit(None).cast("string").alias("invt_id"),
        F.lit(None).cast("string").alias("site_id"), F.lit("reward").alias("row_kind"),
        F.lit(None).cast("decimal(18,4)").alias("qty"), "tax_rate", (-F.col("allocated")).cast("decimal(18,2)").alias("amount"))
    return (goods.unionByName(rewards).join(heads, sales_ops.INVOICE_KEY)
                 .select("branch_id", "order_nbr", "doc_date", "order_type", "invc_nbr", "invc_note", "cust_id",
                         "row_kind", "line_ref", "invt_id", "site_id", "qty", "tax_rate", "amount", "non_sale",
                         "inter_branch", "source_order_nbr", "source_invc_nbr"))
