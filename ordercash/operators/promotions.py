"""Promotions: discounts attached to the lines they list, by level and family.

A discount record names its programme (``disc_id``), level (L line, G group,
D document), family (PR promotion, SP sales policy, AC accumulation), the
lines it applies to (``line_refs``, an array), its percent and for gift
programmes the item given (``free_item_id``; blank for cash discounts).

Discount columns:  branch_id, order_nbr, disc_id, disc_level, family,
line_refs, free_item_id, programme_pct, disc_descr.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FAMILIES = ("SP", "PR", "AC")
LINE_KEY = ["branch_id", "order_nbr", "line_ref"]


def listed_lines(discounts: DataFrame) -> DataFrame:
    """One row per discount and line it lists."""
    return discounts.withColumn("line_ref", F.explode("line_refs")).drop("line_refs").distinct()


def is_cash() -> Column:
    return F.coalesce(F.trim(F.col("free_item_id")), F.lit("")) == ""


def discount_attribution(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """Each cash discount attached to the invoice lines it lists, with amount and percent by level.

    L takes the line discount and G the group discount. A line's document
    discount can come from several programmes, so D takes the programme's
    percent of the line's value.
    """
    d = listed_lines(discounts.filter(is_cash()))
    j = lines.join(d, LINE_KEY)
    level = F.col("disc_level")
    amount = (F.when(level == "L", F.col("disc_amt")).when(level == "G", F.col("group_disc_amt1"))
               .when(level == "D", F.round(F.col("line_qty") * F.col("sls_price") * F.col("programme_pct") / 100, 0)))
    return j.select(*LINE_KEY, "invt_id", "disc_id", "disc_level", "family", "disc_descr",
                    amount.cast("decimal(18,2)").alias("amount"), F.col("programme_pct").cast("decimal(18,4)").alias("pct"))


def promotion_columns(attributed: DataFrame) -> DataFrame:
    """Percent, amount and programme codes of each line spread into SP, PR and AC columns.

    Per line and family: amounts summed, percents summed, codes listed in
    ascending order and joined with ','.
    """
    aggs = []
    for fam in FAMILIES:
        f = fam.lower()
        this = F.col("family") == fam
        aggs += [F.sum(F.when(this, F.col("pct"))).cast("decimal(18,4)").alias(f"{f}_pct"),
                 F.sum(F.when(this, F.col("amount"))).cast("decimal(18,2)").alias(f"{f}_amount"),
                 F.array_join(F.array_sort(F.collect_set(F.when(this, F.col("disc_id")))), ",").alias(f"{f}_codes")]
    out = attributed.groupBy(*LINE_KEY).agg(*aggs)
    for fam in FAMILIES:
        out = out.withColumn(f"{fam.lower()}_codes", F.nullif(F.col(f"{fam.lower()}_codes"), F.lit("")))
    return out


def promotion_mix(attributed: DataFrame) -> DataFrame:
    """Each line labelled by its set of families ('PR+SP' ...), with descriptions joined within each family."""
    per_fam = (attributed.groupBy(*LINE_KEY, "family")
                         .agg(F.array_join(F.array_sort(F.collect_set("disc_descr")), "; ").alias("descr")))
    mix = per_fam.groupBy(*LINE_KEY).agg(
        F.array_join(F.array_sort(F.collect_set("family")), "+").alias("mix"),
        *[F.max(F.when(F.col("family") == fam, F.col("descr"))).alias(f"{fam.lower()}_descr") for fam in FAMILIES])
    return mix


def programmes_per_line(invoice_discounts: DataFrame) -> DataFrame:
    """The programmes that list each invoice line: their families ('AC+PR') and ids, each in ascending order."""
    listed = invoice_discounts.select("branch_id", "order_nbr", "family", "programme_id", F.explode("line_refs").alias("line_ref"))
    return listed.groupBy(*LINE_KEY).agg(F.array_join(F.array_sort(F.collect_set("family")), "+").alias("promotions"),
                                         F.array_join(F.array_sort(F.collect_set("programme_id")), ",").alias("programmes"))


def free_item_attribution(gift_lines: DataFrame, invoice_discounts: DataFrame,
                          request_discounts: DataFrame) -> DataFrame:
    """The programme behind each gift line.

    Gift lines (branch_id, order_nbr, request_nbr, line_ref, invt_id,
    line_qty) first match a gift programme of their own invoice giving the
    same item; lines left unmatched (an invoice split off its request) match
    the request's gift programmes for that item. ``source`` tells which.
    """
    inv = (invoice_discounts.filter(~is_cash())
           .select("branch_id", "order_nbr", F.col("free_item_id").alias("invt_id"), "disc_id", "family",
                   "disc_descr").distinct())
    req = (request_discounts.filter(~is_cash())
           .select("branch_id", F.col("order_nbr").alias("request_nbr"), F.col("free_item_id").alias("invt_id"),
                   "disc_id", "family", "disc_descr").distinct())
    direct = gift_lines.join(inv, ["branch_id", "order_nbr", "invt_id"]).withColumn("source", F.lit("invoice"))
    rest = gift_lines.join(inv.select("branch_id", "order_nbr", "invt_id").distinct(),
                           ["branch_id", "order_nbr", "invt_id"], "left_anti")
    fallback = rest.join(req, ["branch_id", "request_nbr", "invt_id"], "left").withColumn(
        "source", F.when(F.col("disc_id").isNotNull(), F.lit("request")))
    return direct.unionByName(fallback)
