"""Exact decimal arithmetic. All rounding is to cents, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,4)"
CENTS_TYPE = "decimal(18,2)"
AMOUNT_TOTAL_TYPE = "decimal(28,4)"
CENTS_TOTAL_TYPE = "decimal(28,2)"
QUANTITY_TOTAL_TYPE = "decimal(22,3)"


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, data_type: str = AMOUNT_TOTAL_TYPE) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(value)).cast(data_type)


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute ``amount * weight / total_weight`` rounded to cents. ``total_weight`` must be nonzero.

    Uses integer division to avoid double rounding. Decimal division already rounds its quotient,
    so a value just under half a cent could otherwise be rounded in the wrong direction.
    """
    dividend = amount.cast(AMOUNT_TYPE) * weight.cast(CENTS_TYPE)
    divisor = F.abs(total_weight.cast(CENTS_TOTAL_TYPE))
    abs_cents = F.call_function("div", F.abs(dividend) * 200 + divisor, divisor * 2)
    signed_cent = F.when(
        (dividend < 0) == (total_weight < 0), Decimal("0.01")
    ).otherwise(Decimal("-0.01"))
    return (abs_cents * signed_cent).cast(CENTS_TYPE)


def exceeds_tolerance(
    booked_amount: Column, difference: Column, tolerance: Column | Decimal
) -> Column:
    """Check whether ``|difference| / booked_amount`` is at least the tolerance. Never returns null.

    The ratio takes the booked amount's sign, so the result is false if that amount is negative, zero or null.
    """
    return F.coalesce(
        (booked_amount > 0) & (F.abs(difference) >= booked_amount * tolerance),
        F.lit(False),
    )
