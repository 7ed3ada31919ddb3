"""Report plumbing: run parameters, access scope, packed ranges, captions, usage audit, staff roles.

Report runs are rows of a run table; their multi-value filters are rows of
a value table (one value per row, or packed lists that are split here).
Everything is applied to facts with joins: semi joins for scopes, broadcast
joins for caption lookups (a bounded table of labels).

Run table:      run_id, report_nbr, user_id, run_time, from_date, to_date
Value table:    run_id, param_name, value
Scope table:    user_id, branch_id, order_type
Caption table:  report_nbr, param_name, lang, caption, export_caption
User table:     user_id, user_types, position
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordercash.operators.fulfilment import order_status
from ordercash.operators.relational import parse_packed_ranges as parse_ranges
from ordercash.plans import job


def run_parameters(runs: DataFrame, values: DataFrame) -> DataFrame:
    """One row per run: dates, user and each multi-value filter as a sorted array (NULL = all)."""
    lists = (values.filter(F.trim("value") != "")
                   .groupBy("run_id").agg(*[
                       F.array_sort(F.collect_set(F.when(F.col("param_name") == p, F.trim("value")))).alias(p)
                       for p in ("branch_id", "order_type", "slsper_id")]))
    out = runs.join(lists, "run_id", "left")
    for p in ("branch_id", "order_type", "slsper_id"):
        out = out.withColumn(p, F.when(F.size(F.col(p)) > 0, F.col(p)))
    return out.select("run_id", "report_nbr", "user_id", "run_time", "from_date", "to_date",
                      F.col("branch_id").alias("branches"), F.col("order_type").alias("order_types"),
                      F.col("slsper_id").alias("reps"))


FILTERED = {"branch_id": "branches", "order_type": "order_types", "slsper_id": "reps"}  # column of facts -> filter of runs


def run_totals(facts: DataFrame, params: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    """Per run the number of facts in its window and filters and their amount: run_id, facts, amount.

    An empty filter admits all. Facts are first added up by day for every
    branch or all, order type or all, and rep or all, then summed over time.
    A run subtracts the total before its window from that at its end, once
    per combination of its filter values, so the work grows with the facts
    plus the runs, however long the windows are. Runs without facts have no
    row; missing amounts count as zero.
    """
    cell = list(FILTERED)
    days = facts.groupBy(*cell, F.to_date(date_col).alias("day")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum(F.coalesce(F.col(amount_col), F.lit(0))).alias("amount")).filter("day is not null")
    asked = params.filter("from_date <= to_date")
    for column, values in FILTERED.items():  # "=x" stands for the value x, "all" for any
        days = days.withColumn(column, F.explode(F.array(F.concat(F.lit("="), column), F.lit("all")))).filter(F.col(column).isNotNull())
        asked = asked.withColumn(column, F.explode(F.coalesce(
            F.transform(F.array_distinct(values), lambda v: F.concat(F.lit("="), v)), F.array(F.lit("all")))))
    asked = asked.select("run_id", *cell, F.explode(F.array(
        F.struct(F.to_date("to_date").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.date_sub("from_date", 1).alias("day"), F.lit(-1).alias("sign")))).alias("end")).select("run_id", *cell, "end.*")

    # At most one row a day in each cell, so no window holds more rows than the history has days.
    marks = asked.select(*cell, "day", F.lit(0).cast("long").alias("facts"), F.lit(0).alias("amount")).distinct()
    so_far = Window.partitionBy(*cell).orderBy("day")
    running = days.unionByName(marks).groupBy(*cell, "day").agg(F.sum("facts").alias("facts"), F.sum("amount").alias("amount")).select(
        *cell, "day", F.sum("facts").over(so_far).alias("facts"), F.sum("amount").over(so_far).alias("amount"))
    return (asked.join(running, [*cell, "day"]).groupBy("run_id")
                 .agg(F.sum(F.col("sign") * F.col("facts")).alias("facts"), F.sum(F.col("sign") * F.col("amount")).alias("amount"))
                 .filter("facts > 0"))


def access_scope(facts: DataFrame, scope: DataFrame, user_id: str) -> DataFrame:
    """Facts of the branches and order types the user may see."""
    allowed = (scope.filter(F.col("user_id") == user_id).select("branch_id", "order_type").distinct())
    return facts.join(allowed, ["branch_id", "order_type"], "left_semi")


def parse_packed_ranges(df: DataFrame, column: str = "packed") -> DataFrame:
    """Per-customer date windows from packed 'cust@yymmdd@yymmdd,...' lists."""
    return parse_ranges(df, column)


def pack_ranges(df: DataFrame, keys: list[str], cust: str, start: str, end: str) -> DataFrame:
    """The inverse: per key, one packed list of 'cust@yymmdd@yymmdd' items in customer order."""
    item = F.concat_ws("@", F.col(cust), F.date_format(start, "yyMMdd"), F.date_format(end, "yyMMdd"))
    return df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_list(item)), ",").alias("packed"))


def translate(df: DataFrame, code_col: str, captions: DataFrame, lang: str, alias: str = "label") -> DataFrame:
    """Add the caption of ``code_col`` in ``lang``; codes without a caption keep the code."""
    c = F.broadcast(captions.filter(F.col("lang") == lang).select(F.col("key").alias("_k"),
                                                                  F.col("caption").alias("_cap")))
    return df.join(c, df[code_col] == c["_k"], "left").withColumn(
        alias, F.coalesce(F.col("_cap"), F.col(code_col))).drop("_k", "_cap")


def usage_audit(runs: DataFrame, values: DataFrame, captions: DataFrame, lang: str = "vi",
                excluded_reports=()) -> DataFrame:
    """Who ran which report when, with parameters as 'caption:value' joined by '; '.

    Blank values read as ALL; an export caption, when set, wins over the
    screen caption; a parameter without caption shows its name.
    """
    cap = F.broadcast(captions.filter(F.col("lang") == lang).select(
        "report_nbr", "param_name", F.coalesce(F.nullif(F.trim("export_caption"), F.lit("")), F.col("caption"))
        .alias("_cap")))
    r = runs.filter(~F.col("report_nbr").isin(*excluded_reports)) if excluded_reports else runs
    v = values.join(r.select("run_id", "report_nbr"), "run_id").join(cap, ["report_nbr", "param_name"], "left")
    shown = F.concat(F.coalesce("_cap", "param_name"), F.lit(":"),
                     F.coalesce(F.nullif(F.trim("value"), F.lit("")), F.lit("ALL")))
    per_run = v.groupBy("run_id").agg(F.array_join(F.array_sort(F.collect_list(shown)), "; ").alias("parameters"))
    return r.join(per_run, "run_id", "left").select("run_id", "report_nbr", "user_id", "run_time", "parameters")


def staff_role(user_types: Column, position: Column) -> Column:
    """Role by first match: logistics, delivery team, customer service, sales, else the position."""
    types = F.coalesce(F.upper(user_types), F.lit(""))
    pos = F.upper(F.trim(position))
    return (F.when(types.contains("LOG"), "logistics")
             .when(pos.isin("D", "SD", "AD", "RD"), "delivery_team")
             .when(types.contains("CS"), "customer_service")
             .when(pos.isin("S", "SS", "AM", "RM"), "sales")
             .otherwise(pos))


# Captions of the order-status codes as the reports print them, in English and Vietnamese.
ORDER_STATUS_CAPTIONS = [
    ("closed", "en", "Order closed"), ("closed", "vi", "Đóng đơn hàng"),
    ("cancelled", "en", "Invoice cancelled"), ("cancelled", "vi", "Hủy hóa đơn"),
    ("delivered", "en", "Delivered"), ("delivered", "vi", "Đã giao hàng"),
    ("abandoned", "en", "Delivery stopped"), ("abandoned", "vi", "Không tiếp tục giao hàng"),
    ("book_closed", "en", "Dispatch book closed"), ("book_closed", "vi", "Đã chốt sổ"),
    ("picked_up", "en", "Confirmed (goods received)"), ("picked_up", "vi", "Xác nhận (Nhận hàng)"),
    ("invoiced", "en", "Invoice issued"), ("invoiced", "vi", "Đã phát hành hóa đơn"),
    ("approved", "en", "Order approved"), ("approved", "vi", "Đã duyệt đơn hàng"),
    ("new", "en", "New"), ("new", "vi", "Tạo mới"),
]


def caption_table(spark, rows=None) -> DataFrame:
    """A (key, lang, caption) lookup table; by default the order-status captions."""
    return spark.createDataFrame(rows or ORDER_STATUS_CAPTIONS, "key string, lang string, caption string")


@job
def translate_labels(t, lang: str = "vi") -> DataFrame:
    """Each request's fulfilment status with its caption in ``lang``."""
    status = order_status(t.requests, t.invoices, t.deliveries, t.books)
    return translate(status, "order_status", caption_table(t.spark), lang, "status_caption")
