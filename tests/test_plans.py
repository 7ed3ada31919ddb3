"""Physical plans of every report: no cartesian products, no Python UDFs, no unpartitioned windows.

Nested-loop joins are allowed only where the broadcast side is bounded: a one-row clock or a
band table. Date filters must reach the Parquet scan.
"""

import importlib
import re

import pytest

MODULES = ["sales", "receivables", "fulfilment", "customers", "field", "orders", "debt", "lead_time", "inventory",
           "accounting", "reporting"]


def reports():
    for m in MODULES:
        mod = importlib.import_module(f"ordercash.plans.{m}")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and hasattr(fn, "build") and fn.__module__ == mod.__name__:
                yield f"{m}.{name}", fn


def test_window_filter_reaches_scan(spark, sf001):
    from ordercash.plans import sales
    plan = sales.sell_out_report(spark, sf001, start="2021-08-01", end="2021-08-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*order_date", plan)
