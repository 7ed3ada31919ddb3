"""Reports and jobs: each is one lazy DataFrame plan over the input tables.

A plan is written against a :class:`~ordercash.sources.Tables` and exposed
as ``name(spark, root, **params)``. Its ``build`` attribute takes the tables
directly, for callers that hold DataFrames already.
"""

from __future__ import annotations

import functools
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ordercash.sources.tables import Tables


def job(fn):
    """Expose ``fn(tables, **params)`` as ``fn(spark, root, **params)``."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(Tables(spark, root), **params)

    run.build = fn
    return run


def expected_sql(name: str) -> str:
    """SQL that states what the query of the same name returns, for checks."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
