"""Field reports: visits, rep activity and repeated feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.codes import ISSUED, REVERSING_TYPES, SALE_TYPES
from ordercash.functions.dates import in_days, month_start
from ordercash.functions.text import norm_key
from ordercash.operators import field as ops
from ordercash.plans import job


@job
def visit_pairing(t, grace_minutes: int = 60) -> DataFrame:
    """One row per rep visit with its check-in, check-out and the request taken during it."""
    visits = (ops.visit_summary(t.checkins).filter(F.col("kind") == "visit")
              .withColumn("visit_date", F.to_date(F.coalesce("check_in", "check_out"))))
    out = ops.pair_requests(visits, t.requests, grace_minutes)
    return out.select("visit_id", "branch_id", "slsper_id", "cust_id", "visit_date", "check_in",
                      "check_out", "order_nbr")


def _copies(df: DataFrame, source: str, key) -> DataFrame:
    """Distinct rows occurring more than once, with their count (NULLs compare equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") > 1)
              .select(F.lit(source).alias("source"), key.alias("row_key"), "copies"))


@job
def repeated_row_audit(t) -> DataFrame:
    """Rows delivered more than once in the adjustment and check-in feeds, with copy counts."""
    adj = _copies(t.adjustments, "adjustments",
                  F.concat_ws("|", "bat_nbr", "adjd_bat_nbr", "adjd_ref_nbr"))
    chk = _copies(t.checkins, "checkins",
                  F.concat_ws("|", "visit_id", "check_type",
                              F.date_format("update_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")))
    return adj.unionByName(chk)


@job
def rep_monthly_performance(t) -> DataFrame:
    """Per sales rep and month: requests taken and approved, net sales, returns and visits.

    Each part is aggregated on its own, then the parts are stacked and summed
    per rep and month: one shuffle per part and no outer joins.
    """
    zero_m = F.lit(0).cast("decimal(18,2)")
    reqs = (t.requests.groupBy("slsper_id", month_start("crtd_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status").isin("C", "E"), 1)).alias("approved"))
            .select("slsper_id", "month", "requests", "approved", zero_m.alias("sales"),
                    zero_m.alias("returns"), F.lit(0).cast("long").alias("visits")))
    heads = (t.invoices.filter((F.col("status") == ISSUED)
                               & F.col("order_type").isin(*SALE_TYPES, *REVERSING_TYPES))
             .select("branch_id", "order_nbr", "order_type", "order_date"))
    value = F.when(F.col("free_item"), F.lit(0)).otherwise(F.col("before_vat_amount"))
    is_sale = F.col("order_type").isin(*SALE_TYPES)
    money = (t.invoice_lines.select("branch_id", "order_nbr", "slsper_id", "free_item", "before_vat_amount")
             .join(heads, ["branch_id", "order_nbr"])
             .groupBy("slsper_id", month_start("order_date").alias("month"))
             .agg(F.sum(F.when(is_sale, value).otherwise(0)).cast("decimal(18,2)").alias("sales"),
                  F.sum(F.when(~is_sale, value).otherwise(0)).cast("decimal(18,2)").alias("returns"))
             .select("slsper_id", "month", F.lit(0).cast("long").alias("requests"),
                     F.lit(0).cast("long").alias("approved"), "sales", "returns",
                     F.lit(0).cast("long").alias("visits")))
    visits = (t.checkins.filter(F.col("check_type") == ops.CHECK_IN)
              .groupBy("slsper_id", month_start("update_time").alias("month"))
              .agg(F.count_distinct("visit_id").alias("visits"))
              .select("slsper_id", "month", F.lit(0).cast("long").alias("requests"),
                      F.lit(0).cast("long").alias("approved"), zero_m.alias("sales"), zero_m.alias("returns"),
                      "visits"))
    out = (reqs.unionByName(money).unionByName(visits)
               .groupBy("slsper_id", "month")
               .agg(F.sum("requests").cast("long").alias("requests"), F.sum("approved").cast("long").alias("approved"),
                    F.sum("sales").cast("decimal(18,2)").alias("sales"),
                    F.sum("returns").cast("decimal(18,2)").alias("returns"),
                    F.sum("visits").cast("long").alias("visits")))
    return out.filter((F.col("requests") != 0) | (F.col("approved") != 0) | (F.col("sales") != 0)
                      | (F.col("returns") != 0) | (F.col("visits") != 0))


def route_classification(checkins: DataFrame, plans: DataFrame) -> DataFrame:
    """Sales visits marked in-route, off-route or unplanned against route plans."""
    return ops.classify_routes(checkins, plans)


def visit_performance(t, plans: DataFrame, start, end) -> DataFrame:
    """Per branch, rep, route, customer and day: planned, off-route and visited flags, approved orders.

    Visits and approved requests of the window are reduced to days, then
    meet the plans of the same rep, route and customer. Plans are expanded to
    their dates in [start, end] only after that: no step shuffles or holds
    more than plans and what was done, and a group has at most one entry per
    day of the window. Order value is split by origin: taken on the handheld
    (PDA) or entered elsewhere.
    """
    who = ["branch_id", "slsper_id", "route_id", "cust_id"]
    facts = ["off_route", "visited", "ordered", "pda_value", "other_value"]
    zero = F.lit(0).cast("decimal(18,2)")
    visits = (ops.classify_routes(t.checkins.filter(in_days("update_time", start, end)), plans)
              .select("branch_id", "slsper_id", "route_id", "cust_id", F.col("visit_date").alias("day"),
                      (F.col("route_class") != "in_route").cast("int").alias("off_route"),
                      F.lit(1).alias("visited"), F.lit(0).alias("ordered"), zero.alias("pda_value"),
                      zero.alias("other_value")))
    routes = plans.select("branch_id", "slsper_id", norm_key("cust_id").alias("cust_id"),
                          F.col("route_id").alias("_route")).distinct()
    pda = F.coalesce(F.col("insert_from"), F.lit("")) == "PDA"
    orders = (t.requests.filter(in_days("order_date", start, end) & F.col("status").isin("C", "E"))
              .select("branch_id", "slsper_id", norm_key("cust_id").alias("cust_id"),
                      F.col("sales_route_id").alias("route_id"), F.to_date("order_date").alias("day"),
                      F.lit(0).alias("off_route"), F.lit(0).alias("visited"), F.lit(1).alias("ordered"),
                      F.when(pda, F.col("line_amt")).otherwise(zero).cast("decimal(18,2)").alias("pda_value"),
                      F.when(~pda, F.col("line_amt")).otherwise(zero).cast("decimal(18,2)").alias("other_value")))
    # An order counts on its own route when given; otherwise on a route of the rep's plan for the
    # customer (the least one), once, whatever the number of routes.
    orders = (orders.join(routes.groupBy("branch_id", "slsper_id", "cust_id").agg(F.min("_route").alias("_route")),
                          ["branch_id", "slsper_id", "cust_id"], "left")
                    .withColumn("route_id", F.coalesce("route_id", "_route")).drop("_route"))
    # A visit outside every plan has no route; it goes with the order taken on it, if any.
    taken = ["branch_id", "slsper_id", "cust_id", "day"]
    visits = (visits.join(orders.groupBy(*taken).agg(F.min("route_id").alias("_route")), taken, "left")
                    .withColumn("route_id", F.coalesce("route_id", "_route")).drop("_route"))
    done = (visits.unionByName(orders).groupBy(*who, "day")
            .agg(F.max("off_route").alias("off_route"), F.max("visited").alias("visited"), F.max("ordered").alias("ordered"),
                 F.sum("pda_value").cast("decimal(18,2)").alias("pda_value"),
                 F.sum("other_value").cast("decimal(18,2)").alias("other_value"))
            .select(*who, F.struct("day", *facts).alias("done")))
    groups = (ops.planned_days(plans, start, end).unionByName(done, allowMissingColumns=True).groupBy(*who)
              .agg(F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"), F.collect_list("done").alias("done")))
    only_planned = F.transform(F.array_except("days", F.col("done.day")), lambda day: F.struct(
        day.alias("day"), F.lit(0).alias("off_route"), F.lit(0).alias("visited"), F.lit(0).alias("ordered"),
        zero.alias("pda_value"), zero.alias("other_value")))
    planned = F.array_contains("days", F.col("row.day"))
    return (groups.select(*who, "days", F.explode(F.concat("done", only_planned)).alias("row"))
                  .select(*who, "row.day", planned.cast("int").alias("planned"), "row.off_route", "row.visited", "row.ordered",
                          *[F.coalesce(f"row.{v}", F.when(planned, zero)).alias(v) for v in ("pda_value", "other_value")]))
