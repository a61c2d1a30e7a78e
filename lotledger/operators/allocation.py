"""Allocate an amount across the rows of a group so that the shares reconcile to the cent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TYPE, prorate, round_to_cents
from lotledger.operators.groups import Groups, apply_per_group


def allocate(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    weight_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Allocate each group's ``amount_col``, repeated on all of its rows, pro rata by ``weight_col``.

    Adds ``group_weight``, ``group_rows``, ``share`` (rounded to cents) and ``balanced_share``, which
    assigns the rounding remainder to the group's last row by ``order_by``. ``order_by`` must be
    unique within a group, and weights must be whole cents.

    A weight or total weight of 0 is treated as 1, so no amount is lost to division by zero.
    Rows with a null weight get no share and should sort first.
    """
    return apply_per_group(
        df,
        keys,
        lambda subset_df, groups: allocate_within_groups(
            subset_df, groups, amount_col, weight_col, order_by
        ),
    )


def allocate_within_groups(
    df: DataFrame,
    groups: Groups,
    amount_col: str,
    weight_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Run the `allocate` logic as a step of `apply_per_group`, so other calculations can share its shuffle."""
    sort_key = F.struct(*order_by)
    df = groups.totals(
        df,
        group_weight=F.sum(weight_col),
        group_rows=F.count("*"),
        _last=F.max(sort_key),
    )
    df = df.withColumn(
        "share",
        prorate(
            F.col(amount_col), _one_if_zero(weight_col), _one_if_zero("group_weight")
        ),
    )
    df = groups.totals(df, _spread=F.sum("share"))
    remainder = F.when(
        sort_key == F.col("_last"), round_to_cents(amount_col) - F.col("_spread")
    ).otherwise(0)
    return df.withColumn(
        "balanced_share", (F.col("share") + remainder).cast(CENTS_TYPE)
    ).drop("_last", "_spread")


def _one_if_zero(column: str) -> Column:
    return F.when(F.col(column) == 0, 1).otherwise(F.col(column))
