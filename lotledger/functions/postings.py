"""Column expressions for a ledger row's document type, debit/credit side and amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE, zero_if_null


def is_document(source: str, *document_types: str) -> Column:
    """Check whether the row matches the source and one of the document types. Null fields can yield null."""
    return (F.col("gl_interface_srce") == source) & F.col("gl_interface_docty").isin(
        *document_types
    )


def is_credit_memo() -> Column:
    """Check whether the row is a customer credit memo posting."""
    return is_document("AR", "C")


def is_stock_movement() -> Column:
    """Check whether the row is a posting for shipped or returned stock."""
    return is_document("IN", "S")


def is_posted() -> Column:
    """Check whether the row has been posted. Never returns null."""
    return F.col("gl_interface_postf").eqNullSafe(1)


def booked_side() -> Column:
    """Return 'debit' if the row has a nonzero debit amount, otherwise 'credit'."""
    return F.when(_has_debit(), "debit").otherwise("credit")


def booked_amount() -> Column:
    """Return the debit or credit amount, according to `booked_side`."""
    amount = F.when(_has_debit(), F.col("gl_interface_dbamt")).otherwise(
        F.col("gl_interface_cramt")
    )
    return amount.cast(AMOUNT_TYPE)


def net_amount() -> Column:
    """Return debit minus credit, treating nulls as 0."""
    return (
        zero_if_null("gl_interface_dbamt") - zero_if_null("gl_interface_cramt")
    ).cast(AMOUNT_TYPE)


def _has_debit() -> Column:
    return F.col("gl_interface_dbamt") != 0
