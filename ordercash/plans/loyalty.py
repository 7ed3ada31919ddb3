"""Loyalty reports: accumulated value, periods, closed results, open periods, order detail and progress.

Enrolments, closings and spent rewards come from the loyalty ledger. What a
programme is (its items, cadence and validity; see ``ordercash.operators.loyalty``)
is passed as a :class:`Programmes` bundle of DataFrames next to the tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import ISSUED, VOID
from ordercash.functions.text import contains_folded
from ordercash.operators import loyalty as ops
from ordercash.operators.customers import current_versions
from ordercash.plans import job
from ordercash.session import staged


@dataclass
class Programmes:
    programmes: DataFrame
    items: DataFrame
    overrides: DataFrame | None = None


def enrolled_orders(t, p: Programmes, statuses=(ISSUED,)) -> DataFrame:
    """Qualifying lines of customers who take part, from the day they enrolled on."""
    return ops.qualifying_lines(t.invoices, t.invoice_lines, t.requests, t.request_lines, p.programmes, p.items,
                                ops.enrolments(t.loyalty_ledger), statuses)


def accumulation_value(t, p: Programmes) -> DataFrame:
    """Value accumulated per enrolment since its last closing."""
    return ops.accumulation_value(ops.unsettled(enrolled_orders(t, p), ops.closings(t.loyalty_ledger)), p.programmes)


def first_qualifying_order(t, p: Programmes) -> DataFrame:
    """Earliest qualifying order per enrolment."""
    enrolled = ops.enrolments(t.loyalty_ledger)
    firsts = ops.first_orders(enrolled_orders(t, p, (ISSUED, VOID)), enrolled, p.programmes, ops.closings(t.loyalty_ledger))
    return enrolled.join(firsts, ops.KEY)


def loyalty_period_start(t, p: Programmes, as_of, lines: DataFrame | None = None) -> DataFrame:
    """Start of the next period per enrolment; ``lines`` are its issued and void orders, if at hand."""
    enrolled, closed = ops.enrolments(t.loyalty_ledger), ops.closings(t.loyalty_ledger)
    lines = enrolled_orders(t, p, (ISSUED, VOID)) if lines is None else lines
    firsts = ops.first_orders(lines, enrolled, p.programmes, closed)
    return ops.period_start(enrolled, closed, p.programmes, firsts, as_of)


def loyalty_period_end(t, p: Programmes, as_of, lines: DataFrame | None = None) -> DataFrame:
    """Start and end of the next period per enrolment; ``lines`` as for ``loyalty_period_start``."""
    return ops.period_end(loyalty_period_start(t, p, as_of, lines), p.overrides, as_of)


@job
def reward_balance(t) -> DataFrame:
    """Granted, spent and available reward per closing, and what each enrolment may still spend."""
    return ops.closings(t.loyalty_ledger).select(*ops.KEY, "line_ref", "closed_on", "level_id", "level_type", "value", "by_level",
                                                 "reward", "returned", "used", "available", "open", "overspent")


@job
def loyalty_closed_results(t, branches=None, province=None, text: str = "", closed_from=None, closed_to=None) -> DataFrame:
    """Closed periods per customer with level, lifetime value and used and available reward, under filters.

    Filters: branches, province (state), a name or id search ignoring case
    and accents, and a closing-date range; each is optional. The lifetime
    value covers all closings of the enrolment, whatever the filters.
    """
    cust = current_versions(t.customers).select(F.upper(F.trim("cust_id")).alias("cust_id"), "cust_name", "state")
    out = ops.closings(t.loyalty_ledger).join(cust, "cust_id", "left")
    if branches:
        out = out.filter(F.col("branch_id").isin(*branches))
    if province:
        out = out.filter(F.col("state") == province)
    if text:
        out = out.filter(contains_folded("cust_id", text) | contains_folded("cust_name", text))
    if closed_from is not None:
        out = out.filter(F.col("closed_on") >= F.lit(closed_from).cast("date"))
    if closed_to is not None:
        out = out.filter(F.col("closed_on") <= F.lit(closed_to).cast("date"))
    return out.select(*ops.KEY, "cust_name", "state", "line_ref", "period_from", "period_to", "closed_on", "level_id", "level_descr",
                      "enrolled_level", "value", "lifetime_value", "by_level", "reward", "returned", "used", "available")


def loyalty_open_periods(t, p: Programmes, as_of) -> DataFrame:
    """The next period to close per enrolled customer; value and reward are placeholders (0)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return loyalty_period_end(t, p, as_of).select(*ops.KEY, "cadence", "period_from", "period_to", "first_order_date",
                                                  zero.alias("value"), zero.alias("reward"))


def loyalty_order_detail(t, p: Programmes, as_of) -> DataFrame:
    """Orders behind closed results, and open sales and returns within each enrolment's open period.

    Amounts are unsigned; ``mode`` is 'closed' or 'open' and ``kind`` 'sale'
    or 'return'. The qualifying lines are written once for all their uses.
    """
    lines = staged(enrolled_orders(t, p, (ISSUED, VOID)), "loyalty-orders")
    o = lines.filter(F.col("status") == ISSUED)
    rets = ops.returns_of(t.invoices, t.invoice_lines, o).drop("order_date").withColumnRenamed("return_date", "order_date")
    rows = o.withColumn("kind", F.lit("sale")).unionByName(
        rets.withColumn("order_nbr", F.col("return_nbr")).withColumn("kind", F.lit("return")), allowMissingColumns=True)
    periods = ops.closings(t.loyalty_ledger).select(*ops.KEY, "period_from", "period_to", F.lit("closed").alias("mode")).unionByName(
        loyalty_period_end(t, p, as_of, lines).select(*ops.KEY, "period_from", "period_to", F.lit("open").alias("mode")))
    return (ops.within_periods(rows, periods, "order_date")
               .filter((F.col("mode") == "open") | (F.col("kind") == "sale"))
               .select(*ops.KEY, "order_nbr", "order_date", "invt_id", "line_ref", "value", "disc_amt", "mode", "kind"))


def loyalty_progress(t, p: Programmes) -> DataFrame:
    """Open contributions per order: sales positive, returns with quantity, value and discount negated.

    A return counts when it came after the last closing, also if its sale was
    settled before. The qualifying lines are written once for all their uses.
    """
    o, closed = staged(enrolled_orders(t, p), "loyalty-orders"), ops.closings(t.loyalty_ledger)
    sales = ops.unsettled(o, closed).select(*ops.KEY, "order_nbr", "order_date", F.lit("sale").alias("kind"), "line_qty", "value",
                                            "disc_amt")
    rets = ops.unsettled(ops.returns_of(t.invoices, t.invoice_lines, o), closed, "return_date").select(
        *ops.KEY, F.col("return_nbr").alias("order_nbr"), F.col("return_date").alias("order_date"), F.lit("return").alias("kind"),
        (-F.col("line_qty")).alias("line_qty"), (-F.col("value")).alias("value"), (-F.col("disc_amt")).alias("disc_amt"))
    return (sales.unionByName(rets)
                 .groupBy(*ops.KEY, "order_nbr", "order_date", "kind")
                 .agg(F.sum("line_qty").cast("decimal(18,4)").alias("qty"),
                      F.sum("value").cast("decimal(18,2)").alias("value"),
                      F.sum("disc_amt").cast("decimal(18,2)").alias("discount")))
