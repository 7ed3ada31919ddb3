"""Code sets of the order-to-cash documents and the signs they carry."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ordercash.functions.text import col

# Invoice order types that sell, cancel a sale, or return goods.
SALE_TYPES = ("IN", "IO", "EP", "NP")
CANCEL_TYPES = ("CO", "HK")
RETURN_TYPES = ("IR",)
REVERSING_TYPES = CANCEL_TYPES + RETURN_TYPES

# Receivable document types: debits raise the balance, credits lower it.
DEBIT_DOC_TYPES = ("IN", "DM", "CS")
CREDIT_DOC_TYPES = ("CM", "PP")

# Invoice status: C issued, I/N created, H pending, V void.
ISSUED = "C"
VOID = "V"

# Request status: C approved, H pending, E closed, D draft, V void, X draft closed.
REQUEST_APPROVED = "C"
REQUEST_CLOSED = ("E", "X")

# Payment forms paid in cash; the rest are transfers.
CASH_FORMS = ("B", "C")
# Terms collected on delivery by the delivery team (O1 is rolling 30 days).
DELIVERY_TEAM_TERMS = ("01", "03", "O1")
ROLLING_TERMS = "O1"

# Book status C closed, H open; delivery unit TP is an outside carrier.
BOOK_CLOSED = "C"
BOOK_OPEN = "H"
OUTSIDE_CARRIER = "TP"
DELIVERED = "C"


def sale_sign(order_type: str | Column) -> Column:
    """+1 for sales, -1 for cancellations and returns, 0 for anything else."""
    t = col(order_type)
    return (F.when(t.isin(*SALE_TYPES), F.lit(1))
             .when(t.isin(*REVERSING_TYPES), F.lit(-1))
             .otherwise(F.lit(0)))


def doc_sign(doc_type: str | Column) -> Column:
    """+1 for debit documents, -1 for credit documents, 0 otherwise."""
    t = col(doc_type)
    return (F.when(t.isin(*DEBIT_DOC_TYPES), F.lit(1))
             .when(t.isin(*CREDIT_DOC_TYPES), F.lit(-1))
             .otherwise(F.lit(0)))


def decode(code: str | Column, mapping: dict[str, str], default: str | None = None) -> Column:
    """Map codes to labels, many to one, with a fallback."""
    c = col(code)
    expr = None
    for key, label in mapping.items():
        expr = (F.when(c == key, F.lit(label)) if expr is None
                else expr.when(c == key, F.lit(label)))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)
