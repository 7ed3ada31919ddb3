"""Promotion reports: discounts and gifts of invoices by line, programme and family."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import ISSUED, SALE_TYPES
from ordercash.operators import promotions as promo
from ordercash.plans import job
from ordercash.plans.sales import sell_out_lines

INVOICE_KEY = ["branch_id", "order_nbr"]


def _discounts(t) -> DataFrame:
    descr = F.concat_ws(" ", "programme_id", F.concat(F.col("disc_pct").cast("double").cast("string"), F.lit("%")))
    return t.invoice_discounts.select(*INVOICE_KEY, F.col("programme_id").alias("disc_id"), "disc_level", "family", "line_refs",
                                      "free_item_id", F.col("disc_pct").alias("programme_pct"), descr.alias("disc_descr"))


@job
def discount_attribution(t) -> DataFrame:
    """One row per invoice line and cash discount that lists it, with amount and percent."""
    return promo.discount_attribution(t.invoice_lines, _discounts(t))


@job
def promotion_columns(t) -> DataFrame:
    """Percent, amount and codes of each line's discounts in columns per family."""
    return promo.promotion_columns(discount_attribution.build(t))


@job
def promotion_mix(t) -> DataFrame:
    """Each discounted line labelled by its set of families, with their descriptions."""
    return promo.promotion_mix(discount_attribution.build(t))


@job
def free_item_attribution(t) -> DataFrame:
    """The programme behind each gift line of issued sales.

    A gift whose programme stayed on another invoice of the same request,
    as after a split, is found through the request.
    """
    heads = t.invoices.select(*INVOICE_KEY, "status", "order_type", F.col("orig_order_nbr").alias("request_nbr"))
    sales = heads.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*SALE_TYPES))
    gifts = t.invoice_lines.filter("free_item").join(sales, INVOICE_KEY).select(
        *INVOICE_KEY, "request_nbr", "line_ref", "invt_id", "line_qty")
    given = _discounts(t).filter(~promo.is_cash())
    of_request = given.join(heads.select(*INVOICE_KEY, "request_nbr"), INVOICE_KEY).drop("order_nbr") \
        .withColumnRenamed("request_nbr", "order_nbr")
    return promo.free_item_attribution(gifts, given, of_request)


@job
def free_goods_report(t) -> DataFrame:
    """One row per gift line and programme, with gift quantity, date and customer."""
    heads = t.invoices.select(*INVOICE_KEY, F.to_date("order_date").alias("doc_date"), "cust_id")
    return free_item_attribution.build(t).join(heads, INVOICE_KEY).select(
        *INVOICE_KEY, "request_nbr", "line_ref", "doc_date", "cust_id", "invt_id",
        F.col("line_qty").cast("decimal(18,4)").alias("gift_qty"), "disc_id", "family", "disc_descr", "source")


@job
def cash_discount_report(t) -> DataFrame:
    """One row per sell-out line and cash-discount programme; lines that came back carry negative discounts."""
    sold = (sell_out_lines(t.invoices, t.invoice_lines, t.lots, t.products)
            .groupBy(*promo.LINE_KEY, "doc_date", "order_type", "invt_id", "cust_id")
            .agg(F.sum("qty").cast("decimal(18,4)").alias("qty"),
                 F.sum("gross_value").cast("decimal(18,2)").alias("gross_value")))
    rows = sold.join(discount_attribution.build(t).drop("invt_id"), promo.LINE_KEY)
    return rows.withColumn("amount", F.when(F.col("qty") < 0, -F.col("amount")).otherwise(F.col("amount")))


# Each invoice line with the cash discounts that list it.
DISCOUNT_ATTRIBUTION_SQL = """
WITH x AS (
  SELECT DISTINCT branch_id, order_nbr, programme_id, disc_level, family, disc_pct, unnest(line_refs) AS line_ref
  FROM invoice_discounts WHERE coalesce(trim(free_item_id), '') = '')
SELECT l.branch_id, l.order_nbr, l.line_ref, l.invt_id, x.programme_id AS disc_id, x.disc_level, x.family,
       concat_ws(' ', x.programme_id, CAST(CAST(x.disc_pct AS DOUBLE) AS VARCHAR) || '%') AS disc_descr,
       CAST(CASE x.disc_level WHEN 'L' THEN l.disc_amt WHEN 'G' THEN l.group_disc_amt1
            WHEN 'D' THEN round(l.line_qty * l.sls_price * x.disc_pct / 100, 0) END AS DECIMAL(18, 2)) AS amount,
       x.disc_pct AS pct
FROM invoice_lines l JOIN x USING (branch_id, order_nbr, line_ref)
"""

# Per line: summed percent and amount and sorted codes of each family.
PROMOTION_COLUMNS_SQL = "WITH a AS (" + DISCOUNT_ATTRIBUTION_SQL + ")\nSELECT branch_id, order_nbr, line_ref,\n" + ",\n".join(
    f"CAST(sum(pct) FILTER (WHERE family = '{f}') AS DECIMAL(18, 4)) AS {f.lower()}_pct, "
    f"CAST(sum(amount) FILTER (WHERE family = '{f}') AS DECIMAL(18, 2)) AS {f.lower()}_amount, "
    f"string_agg(DISTINCT disc_id, ',' ORDER BY disc_id) FILTER (WHERE family = '{f}') AS {f.lower()}_codes"
    for f in promo.FAMILIES) + "\nFROM a GROUP BY 1, 2, 3\n"

# Per line: the sorted set of families and the sorted descriptions within each family.
PROMOTION_MIX_SQL = "WITH a AS (" + DISCOUNT_ATTRIBUTION_SQL + """),
f AS (SELECT branch_id, order_nbr, line_ref, family, string_agg(DISTINCT disc_descr, '; ' ORDER BY disc_descr) AS descr
      FROM a GROUP BY 1, 2, 3, 4)
SELECT branch_id, order_nbr, line_ref, string_agg(family, '+' ORDER BY family) AS mix,
       max(descr) FILTER (WHERE family = 'SP') AS sp_descr, max(descr) FILTER (WHERE family = 'PR') AS pr_descr,
       max(descr) FILTER (WHERE family = 'AC') AS ac_descr
FROM f GROUP BY 1, 2, 3
"""
