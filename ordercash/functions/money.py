"""Money rules: VAT, signs and rounding on decimals."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ordercash.functions.text import col


def vat_rate(tax_id: str | Column) -> Column:
    """Percent in a tax code ('VAT05' -> 5); NULL or no digits read as 0."""
    digits = F.nullif(F.regexp_extract(col(tax_id), r"([0-9]+)", 1), F.lit(""))
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def net_of_vat(gross: str | Column, rate: str | Column) -> Column:
    """gross / (1 + rate/100), rounded half away from zero to a whole unit.

    Decimal arithmetic keeps the result exact: the quotient's scale is far
    finer than the distance of any non-tie from .5, so rounding is right.
    """
    g = col(gross).cast("decimal(18,2)")
    r = F.coalesce(col(rate), F.lit(0)).cast("decimal(9,4)")
    return F.round(g * 100 / (F.lit(100) + r), 0).cast("decimal(18,2)")


def to_money(c: str | Column) -> Column:
    return col(c).cast("decimal(18,2)")


def to_qty(c: str | Column) -> Column:
    return col(c).cast("decimal(18,4)")
