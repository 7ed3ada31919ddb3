"""Field work: handheld check-ins paired into visits and linked to requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.functions.text import norm_key

CHECK_IN = "IO"
CHECK_OUT = "OO"
DELIVERY_CHECK = "DE"
COLLECTION_CHECK = "PA"


def visit_summary(checkins: DataFrame) -> DataFrame:
    """One row per visit_id with its check-in, check-out and customer.

    check_in is the least IO time, check_out the greatest OO time; cust_id
    is the first non-NULL one by update time (trimmed, upper-cased). kind is
    'visit' when the visit has an IO or OO row, else its check type. Repeated
    rows do not change any of these, so no de-duplication pass is needed.
    A visit has a handful of rows; the aggregation combines partially.
    """
    ct = F.col("check_type")
    is_visit = ct.isin(CHECK_IN, CHECK_OUT)
    first_cust = F.min(F.when(F.col("cust_id").isNotNull(),
                              F.struct(F.col("update_time").alias("t"), norm_key("cust_id").alias("c"))))
    return (checkins.groupBy("visit_id")
                    .agg(F.min("branch_id").alias("branch_id"), F.min("slsper_id").alias("slsper_id"),
                         first_cust.alias("_fc"),
                         F.min(F.when(ct == CHECK_IN, F.col("update_time"))).alias("check_in"),
                         F.max(F.when(ct == CHECK_OUT, F.col("update_time"))).alias("check_out"),
                         F.max(is_visit).alias("_is_visit"), F.min("check_type").alias("_type"))
                    .select("visit_id", "branch_id", "slsper_id", F.col("_fc.c").alias("cust_id"),
                            F.when(F.col("_is_visit"), F.lit("visit")).otherwise(F.col("_type")).alias("kind"),
                            "check_in", "check_out"))


def visit_window(check_in: str, check_out: str, visit_date: str, grace_minutes: int = 60):
    """Time window of a visit: check-in (else the day's start) to check-out (else 23:59:59) plus grace."""
    day = F.col(visit_date).cast("timestamp_ntz")
    lo = F.coalesce(F.col(check_in), day)
    hi = F.timestamp_add("MINUTE", F.lit(grace_minutes),
                         F.coalesce(F.col(check_out), F.timestamp_add("SECOND", F.lit(86399), day)))
    return lo, hi


def pair_requests(visits: DataFrame, requests: DataFrame, grace_minutes: int = 60) -> DataFrame:
    """Attach to each visit the request its rep took for its customer during it.

    A request matches on branch, rep and customer (trimmed, upper-cased) when
    created inside the visit window; the earliest, then least number, wins.
    The range join is bucketed by calendar day: each visit lists the days
    its window touches (usually one), each request its creation day, and
    the equi-join includes that day. Work grows with visits plus requests,
    not with their product for a customer seen often.
    """
    lo, hi = visit_window("check_in", "check_out", "visit_date", grace_minutes)
    v = (visits.withColumn("_lo", lo).withColumn("_hi", hi)
               .withColumn("_day", F.explode(F.sequence(F.to_date("_lo"), F.to_date("_hi")))))
    r = requests.select(F.col("branch_id").alias("_rb"), F.col("slsper_id").alias("_rs"),
                        norm_key("cust_id").alias("_rc"), F.to_date("crtd_datetime").alias("_rd"),
                        F.col("crtd_datetime").alias("_rt"), F.col("order_nbr").alias("_ro"))
    cond = ((v["branch_id"] == r["_rb"]) & (v["slsper_id"] == r["_rs"]) & (v["cust_id"] == r["_rc"])
            & (v["_day"] == r["_rd"]) & (r["_rt"] >= v["_lo"]) & (r["_rt"] <= v["_hi"]))
    matched = (v.join(r, cond).groupBy("visit_id")
                .agg(F.min(F.struct("_rt", "_ro")).alias("_m"))
                .select("visit_id", F.col("_m._ro").alias("order_nbr")))
    return visits.join(matched, "visit_id", "left")


# ------------------------------------------------------------- route plans
#
# A plan row says a rep visits a customer on a weekday (1 Sunday .. 7
# Saturday, as dayofweek) on a route, from valid_from (inclusive) to
# valid_to (inclusive; NULL open). Sunday rows do not plan visits: they list
# the customers a rep may see off-route.
# Plan columns: branch_id, slsper_id, cust_id, route_id, weekday, valid_from, valid_to.

SUNDAY = 1
NOT_SALES_VISITS = (DELIVERY_CHECK, COLLECTION_CHECK)


def _plan_match(visits: DataFrame, plans: DataFrame, sunday: bool) -> DataFrame:
    p = plans.filter((F.col("weekday") == SUNDAY) if sunday else (F.col("weekday") != SUNDAY)).select(
        F.col("branch_id").alias("_pb"), F.col("slsper_id").alias("_ps"), norm_key("cust_id").alias("_pc"),
        F.col("weekday").alias("_pw"), F.col("route_id").alias("_pr"), F.col("valid_from").alias("_pf"),
        F.col("valid_to").alias("_pt"))
    cond = ((visits["branch_id"] == p["_pb"]) & (visits["slsper_id"] == p["_ps"]) & (visits["cust_id"] == p["_pc"])
            & (F.col("visit_date") >= p["_pf"]) & (p["_pt"].isNull() | (F.col("visit_date") <= p["_pt"])))
    if not sunday:
        cond = cond & (F.dayofweek("visit_date") == p["_pw"])
    return (visits.join(p, cond).groupBy("visit_id")
                  .agg(F.min("_pr").alias("route_id")))


def classify_routes(checkins: DataFrame, plans: DataFrame) -> DataFrame:
    """Sales visits marked in_route, off_route (customer on the rep's off-route list) or unplanned.

    Visits holding a delivery or collection check-in are not sales visits
    and are left out. In-route wins over the off-route list.
    """
    not_sales = checkins.filter(F.col("check_type").isin(*NOT_SALES_VISITS)).select("visit_id").distinct()
    visits = (visit_summary(checkins.join(not_sales, "visit_id", "left_anti")).filter(F.col("kind") == "visit")
              .withColumn("visit_date", F.to_date(F.coalesce("check_in", "check_out"))))
    planned = _plan_match(visits, plans, sunday=False).withColumnRenamed("route_id", "_in")
    listed = _plan_match(visits, plans, sunday=True).withColumnRenamed("route_id", "_off")
    out = visits.join(planned, "visit_id", "left").join(listed, "visit_id", "left")
    cls = (F.when(F.col("_in").isNotNull(), "in_route").when(F.col("_off").isNotNull(), "off_route")
            .otherwise("unplanned"))
    return out.select("visit_id", "branch_id", "slsper_id", "cust_id", "visit_date", "check_in", "check_out",
                      F.coalesce("_in", "_off").alias("route_id"), cls.alias("route_class"))


def planned_days(plans: DataFrame, start, end) -> DataFrame:
    """Each non-Sunday plan row with the list of dates of its weekday within [start, end] and its validity.

    The dates stay a list in ``days``: a plan for a year stands for 52 of them. Rows without dates are left out.
    """
    lo = F.greatest(F.lit(start).cast("date"), F.col("valid_from").cast("date"))
    hi = F.least(F.lit(end).cast("date"), F.coalesce(F.col("valid_to").cast("date"), F.lit(end).cast("date")))
    # First date on or after lo with the plan's weekday, then every 7 days up to hi.
    first = F.date_add(lo, F.pmod(F.col("weekday") - F.dayofweek(lo), F.lit(7)).cast("int"))
    days = F.when(first <= hi, F.sequence(first, hi, F.expr("INTERVAL 7 DAYS")))
    return (plans.filter(F.col("weekday") != SUNDAY)
                 .select("branch_id", "slsper_id", norm_key("cust_id").alias("cust_id"), "route_id",
                         days.alias("days"))
                 .filter(F.col("days").isNotNull()))
