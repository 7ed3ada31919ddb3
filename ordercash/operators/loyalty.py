"""Loyalty programmes: the ledger folded into enrolments and closings, accumulation, periods and first orders.

Programme:   prog_id, cadence (S repeatable, O once, M monthly, Q quarterly, C yearly), validity_days,
             apply_type ('A' amount, else base units), from_date, to_date
Items:       prog_id, invt_id
Ledger:      enrolments (EN), closings (CL) and spent rewards (RD), see ``sources.schemas``
Override:    prog_id, branch_id, cust_id, period_end

A customer takes part in a programme per branch, so everything is keyed by
programme, branch and customer. The only per-customer reductions are
aggregations, which combine partially, and windows over the closings of one
enrolment, of which there are at most as many as periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordercash.functions.codes import CANCEL_TYPES, ISSUED, RETURN_TYPES, VOID
from ordercash.functions.text import norm_key
from ordercash.operators.sales import INVOICE_KEY, same_day_cancelled

KEY = ["prog_id", "branch_id", "cust_id"]
APPROVED = "C"

ORDER_COLUMNS = ["prog_id", "branch_id", "order_nbr", "request_nbr", "cust_id", "route_id", "order_type",
                 "status", "order_date", "invt_id", "line_ref", "line_qty", "sls_price", "value", "disc_amt"]


def _entries(ledger: DataFrame, kind: str) -> DataFrame:
    """Entries of one kind, each once: rows that are equal in their references are copies."""
    return (ledger.filter(F.col("entry_type") == kind)
                  .withColumn("cust_id", norm_key("cust_id")).withColumnRenamed("programme_id", "prog_id")
                  .dropDuplicates([*KEY, "line_ref", "redeem_ref"]))


def enrolments(ledger: DataFrame) -> DataFrame:
    """Approved enrolments with their day and the level enrolled for; pending and void ones take no part."""
    return (_entries(ledger, "EN").filter(F.col("status") == APPROVED)
            .select(*KEY, F.col("entry_date").alias("enrolled_on"), F.col("level_id").alias("enrolled_level")))


def closings(ledger: DataFrame) -> DataFrame:
    """Closed periods with their rewards and what is left of them, for approved enrolments only.

    ``by_level`` is the reward that the level reached stands for: a percent of
    the accumulated value, rounded to units, or a flat amount. ``available`` is
    the reward granted plus what was given back, less what was spent on this
    closing, and at least 0.

    Customers may spend more than a closing granted. ``open`` therefore charges
    all that an enrolment has spent to its closings in their order, so that the
    sum over its closings is what it may still spend, and ``overspent`` is what
    no closing covers.
    """
    spent = _entries(ledger, "RD").groupBy(*KEY, "line_ref").agg(F.sum("amt").alias("used"))
    rows = (_entries(ledger, "CL").join(enrolments(ledger), KEY)
            .select(*KEY, "line_ref", F.col("entry_date").alias("closed_on"), F.col("from_date").alias("period_from"),
                    F.col("to_date").alias("period_to"), "level_id", "level_descr", "enrolled_level",
                    F.col("amt").alias("value"), "level_type", "bonus", F.coalesce("reward", F.lit(0)).alias("reward"),
                    F.coalesce("reward_back", F.lit(0)).alias("returned"))
            .join(spent, [*KEY, "line_ref"], "left").withColumn("used", F.coalesce("used", F.lit(0))))
    bonus = F.coalesce("bonus", F.lit(0))
    granted = F.col("reward") + F.col("returned")
    whole = Window.partitionBy(*KEY)
    upto = whole.orderBy("line_ref").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charged_later = F.sum(granted).over(upto) - F.sum("used").over(whole)  # what is left once this closing is charged
    money = {"by_level": F.when(F.col("level_type") == "P", F.round(bonus * F.col("value") / 100, 0)).otherwise(bonus),
             "available": F.greatest(granted - F.col("used"), F.lit(0)),
             "open": F.greatest(F.least(charged_later, granted), F.lit(0)),
             "overspent": F.greatest(F.sum("used").over(whole) - F.sum(granted).over(whole), F.lit(0)),
             "lifetime_value": F.sum("value").over(whole)}
    for name, value in money.items():
        rows = rows.withColumn(name, value.cast("decimal(18,2)"))
    return rows.drop("bonus")


def qualifying_lines(invoices: DataFrame, lines: DataFrame, requests: DataFrame, request_lines: DataFrame,
                     programmes: DataFrame, items: DataFrame, enrolled: DataFrame, statuses=(ISSUED,)) -> DataFrame:
    """Non-free lines of programme items on IN orders whose request has an approval record.

    Only orders of customers who take part count, from the day they enrolled
    on. Sales that were cancelled the same day never counted and are left out.

    Orders meet the few programmes of their customer first and items after
    that: most items are in most programmes, so by item alone each line would
    be repeated for nearly every programme.

    ``value`` follows the programme's apply type: quantity x price for 'A',
    otherwise base units, the quantity times the request line's unit rate
    for multiply units ('M') or divided by it otherwise.
    """
    heads = (invoices.filter(F.col("status").isin(*statuses) & (F.col("order_type") == "IN"))
             .join(same_day_cancelled(invoices), INVOICE_KEY, "left_anti")
             .select("branch_id", "order_nbr", F.col("orig_order_nbr").alias("request_nbr"),
                     norm_key("cust_id").alias("cust_id"), "order_type", "status",
                     F.to_date("order_date").alias("order_date"))
             .join(enrolled.select(*KEY, "enrolled_on"), ["branch_id", "cust_id"])
             .filter(F.col("order_date") >= F.col("enrolled_on")))
    approved = (requests.filter(F.col("approve_datetime").isNotNull())
                .select("branch_id", F.col("order_nbr").alias("request_nbr"), F.col("sales_route_id").alias("route_id")))
    units = request_lines.select("branch_id", F.col("order_nbr").alias("request_nbr"),
                                 F.col("line_ref").alias("original_line_ref"), "unit_mult_div", "unit_rate")
    l = (lines.filter(~F.col("free_item"))
         .select("branch_id", "order_nbr", "line_ref", "original_line_ref", "invt_id", "line_qty", "sls_price",
                 F.coalesce("disc_amt", F.lit(0)).alias("disc_amt")))
    progs = F.broadcast(programmes.select("prog_id", "apply_type", "from_date", "to_date")
                        .join(items, "prog_id"))
    rows = (heads.join(approved, ["branch_id", "request_nbr"]).join(l, ["branch_id", "order_nbr"])
             .join(progs, ["prog_id", "invt_id"])
             .filter((F.col("order_date") >= F.col("from_date")) & (F.col("order_date") <= F.col("to_date")))
             .join(units, ["branch_id", "request_nbr", "original_line_ref"], "left"))
    rate = F.coalesce(F.nullif(F.col("unit_rate"), F.lit(0)), F.lit(1))
    base = F.when(F.col("unit_mult_div") == "M", F.col("line_qty") * rate).otherwise(F.col("line_qty") / rate)
    value = F.when(F.col("apply_type") == "A", F.col("line_qty") * F.col("sls_price")).otherwise(base)
    return rows.withColumn("value", value.cast("decimal(18,2)")).select(*ORDER_COLUMNS)


def last_closing(closed: DataFrame) -> DataFrame:
    """The last day that each enrolment has closed, as ``last_to``."""
    return closed.groupBy(*KEY).agg(F.max("period_to").alias("last_to"))


def unsettled(orders: DataFrame, closed: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Rows dated after the last closed period of their enrolment (settled ones dropped)."""
    return (orders.join(last_closing(closed), KEY, "left")
                  .filter(F.col("last_to").isNull() | (F.col(date_col) > F.col("last_to"))).drop("last_to"))


def accumulation_value(orders: DataFrame, programmes: DataFrame) -> DataFrame:
    """Accumulated value per enrolment, by apply type."""
    p = F.broadcast(programmes.select("prog_id", "apply_type"))
    return (orders.groupBy(*KEY).agg(F.sum("value").cast("decimal(18,2)").alias("value"),
                                     F.count_distinct("order_nbr").alias("orders")).join(p, "prog_id"))


def first_orders(orders_any_status: DataFrame, enrolled: DataFrame, programmes: DataFrame, closed: DataFrame) -> DataFrame:
    """Earliest qualifying order per enrolment, on or after enrolment, on the enrolment's route if it names one.

    Issued orders qualify; for repeatable (S) programmes void ones do too,
    and only orders after the last closing count.
    """
    route = F.col("route_id") if "route_id" in enrolled.columns else F.lit(None).cast("string")
    e = enrolled.select(*KEY, route.alias("_er"), "enrolled_on")
    cad = F.broadcast(programmes.select("prog_id", "cadence"))
    o = (orders_any_status.join(cad, "prog_id")
         .filter((F.col("status") == ISSUED) | ((F.col("cadence") == "S") & (F.col("status") == VOID))))
    j = (o.join(e, KEY)
          .filter((F.col("order_date") >= F.col("enrolled_on"))
                  & (F.col("_er").isNull() | (F.col("route_id") == F.col("_er"))))
          .join(last_closing(closed), KEY, "left")
          .filter((F.col("cadence") != "S") | F.col("last_to").isNull() | (F.col("order_date") > F.col("last_to"))))
    return (j.groupBy(*KEY).agg(F.min(F.struct("order_date", "order_nbr")).alias("_f"))
             .select(*KEY, F.col("_f.order_date").alias("first_order_date"), F.col("_f.order_nbr").alias("first_order_nbr")))


def _next_calendar_start(cadence: Column, last_to: Column) -> Column:
    d = F.date_add(last_to, 1)
    return (F.when(cadence == "M", F.trunc(d, "month")).when(cadence == "Q", F.trunc(d, "quarter"))
             .when(cadence == "C", F.trunc(d, "year")))


def _calendar_end(cadence: Column, start: Column) -> Column:
    return (F.when(cadence == "M", F.last_day(start))
             .when(cadence == "Q", F.date_sub(F.add_months(F.trunc(start, "quarter"), 3), 1))
             .when(cadence == "C", F.date_sub(F.add_months(F.trunc(start, "year"), 12), 1)))


def period_start(enrolled: DataFrame, closed: DataFrame, programmes: DataFrame, firsts: DataFrame, as_of) -> DataFrame:
    """Start of each enrolment's next period.

    With N validity days: the first period starts at enrolment when N = 0,
    else at the first order. Later periods: repeatable (S) the day after the
    last closing (the first order after it when N > 0); monthly, quarterly
    and yearly the next calendar period; once-only (O) none. Periods not yet
    begun, or already expired (N > 0 and past start + N), are dropped.
    """
    clock = F.lit(as_of).cast("date")
    p = F.broadcast(programmes.select("prog_id", "cadence", "validity_days", "from_date", "to_date"))
    e = (enrolled.select(*KEY, "enrolled_on").join(p, "prog_id")
         .join(last_closing(closed), KEY, "left").join(firsts, KEY, "left"))
    n = F.coalesce(F.col("validity_days"), F.lit(0))
    cad = F.col("cadence")
    first_start = F.when(n == 0, F.greatest("enrolled_on", "from_date")).otherwise(F.col("first_order_date"))
    later = (F.when(cad == "S", F.when(n == 0, F.date_add("last_to", 1)).otherwise(F.col("first_order_date")))
              .when(cad == "O", F.lit(None).cast("date"))
              .otherwise(_next_calendar_start(cad, F.col("last_to"))))
    start = F.when(F.col("last_to").isNull(), first_start).otherwise(later)
    out = e.withColumn("period_from", start)
    live = (F.col("period_from").isNotNull() & (F.col("period_from") <= clock)
            & (F.col("period_from") <= F.col("to_date"))
            & ((n == 0) | (F.date_add("period_from", n) >= clock)))
    return out.filter(live).select("prog_id", "branch_id", "cust_id", "cadence", "validity_days", "to_date",
                                   "first_order_date", "period_from")


def period_end(periods: DataFrame, overrides: DataFrame | None, as_of) -> DataFrame:
    """End of each period: a manual override wins; otherwise by cadence.

    S / O: the least of today, the programme end and (N > 0) first order + N.
    M / Q / C: the least of the calendar period end and either the programme
    end (N = 0) or first order + N.
    """
    clock = F.lit(as_of).cast("date")
    n = F.coalesce(F.col("validity_days"), F.lit(0))
    by_days = F.date_add(F.coalesce("first_order_date", "period_from"), n)
    rolling = F.when(n > 0, F.least(clock, F.col("to_date"), by_days)).otherwise(F.least(clock, F.col("to_date")))
    calendar = F.least(_calendar_end(F.col("cadence"), F.col("period_from")),
                       F.when(n == 0, F.col("to_date")).otherwise(by_days))
    auto = F.when(F.col("cadence").isin("S", "O"), rolling).otherwise(calendar)
    if overrides is None:
        return periods.withColumn("period_to", auto)
    o = overrides.groupBy(*KEY).agg(F.max("period_end").alias("_manual"))
    return (periods.join(o, KEY, "left")
                   .withColumn("period_to", F.coalesce(F.col("_manual"), auto)).drop("_manual"))


def returns_of(invoices: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Issued returns and later cancellations of qualifying sales, as order rows of the return.

    ``orders`` holds no sale that was cancelled the same day, so neither side of one appears.

    A CO / HK cancellation (same invoice number and series as the sale)
    reverses the whole sale line. An IR return names its sale and carries
    the returned quantity per item; the sale line's value and discount are
    scaled by the returned share. Equi-joins only, one per kind.
    """
    rets = (invoices.filter((F.col("status") == ISSUED) & F.col("order_type").isin(*RETURN_TYPES, *CANCEL_TYPES))
            .select("branch_id", F.col("order_nbr").alias("return_nbr"), F.col("order_type").alias("return_type"),
                    "orig_order_nbr", "invc_nbr", "invc_note", F.to_date("order_date").alias("return_date")))
    sales = invoices.select("branch_id", F.col("order_nbr").alias("sale_nbr"), "invc_nbr", "invc_note")
    o = orders.withColumnRenamed("order_nbr", "sale_nbr")
    co = (rets.filter(F.col("return_type").isin(*CANCEL_TYPES)).drop("orig_order_nbr")
              .join(sales, ["branch_id", "invc_nbr", "invc_note"])
              .select("branch_id", "return_nbr", "return_type", "return_date", "sale_nbr")
              .join(o, ["branch_id", "sale_nbr"]))
    returned = rets.filter(F.col("return_type").isin(*RETURN_TYPES))
    ir_qty = (lines.filter(~F.col("free_item")).withColumnRenamed("order_nbr", "return_nbr")
                   .join(returned, ["branch_id", "return_nbr"], "left_semi")
                   .groupBy("branch_id", "return_nbr", "invt_id")
                   .agg(F.sum("line_qty").alias("_rq")))
    ir = (returned
              .select("branch_id", "return_nbr", "return_type", "return_date", F.col("orig_order_nbr").alias("sale_nbr"))
              .join(ir_qty, ["branch_id", "return_nbr"])
              .join(o, ["branch_id", "sale_nbr", "invt_id"]))
    share = F.least(F.lit(1), F.col("_rq") / F.nullif(F.col("line_qty"), F.lit(0)))
    ir = (ir.withColumn("value", (F.col("value") * share).cast("decimal(18,2)"))
            .withColumn("disc_amt", (F.col("disc_amt") * share).cast("decimal(18,2)"))
            .withColumn("line_qty", F.least(F.col("_rq"), F.col("line_qty")).cast("decimal(18,4)")).drop("_rq"))
    return co.unionByName(ir.select(*co.columns))


def within_periods(rows: DataFrame, periods: DataFrame, date_col: str) -> DataFrame:
    """Rows of an enrolment dated inside one of its periods (period columns added).

    Periods are expanded to the months they touch and rows join them on
    enrolment and month, so a customer with years of closings
    meets only the one or two periods of each row's month.
    """
    months = F.sequence(F.trunc("period_from", "month"), F.trunc("period_to", "month"), F.expr("INTERVAL 1 MONTH"))
    p = periods.select("*", F.explode(months).alias("_m"))
    r = rows.withColumn("_m", F.trunc(F.col(date_col), "month"))
    return (r.join(p, [*KEY, "_m"])
             .filter((F.col(date_col) >= F.col("period_from")) & (F.col(date_col) <= F.col("period_to")))
             .drop("_m"))
