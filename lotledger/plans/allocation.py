"""Allocate memo adjustments pro rata across the credit lines that share them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TYPE
from lotledger.operators.allocation import allocate, allocate_within_groups
from lotledger.operators.groups import Groups, HotGroups, apply_per_group
from lotledger.plans.credit_lines import (
    CREDIT_GROUP_KEY,
    CREDIT_LINE_COLUMNS,
    CREDIT_SORT_COLUMNS,
    build_credit_lines,
)
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import MEMO_KEY, reorder_key_for_sort

# The amount column, the weight column, and the sort order that decides which row gets the rounding remainder.
_ALLOCATION_ARGS = ("adjustment", "so_rtdtl_crmoamt", CREDIT_SORT_COLUMNS)


def allocate_adjustment(spark: SparkSession, source: Source) -> DataFrame:
    """Return every credit line with its share of the group's adjustment, in proportion to its credit."""
    return with_int_row_numbers(round_allocation(spark, source)).drop(
        "rounded_allocated_adjustment"
    )


def round_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Return `allocate_adjustment` with each group's rounding remainder assigned to its highest credit."""
    return compute_allocation_breakdown(build_credit_lines(open_extract(spark, source)))


def compute_allocation_breakdown(lines: DataFrame) -> DataFrame:
    """Compute `round_allocation`, including its intermediate columns, from materialized credit lines."""

    def number_and_allocate(df: DataFrame, groups: Groups) -> DataFrame:
        numbered = groups.number(df, CREDIT_SORT_COLUMNS, "row_count")
        return allocate_within_groups(
            numbered, groups, "adjustment", "so_rtdtl_crmoamt", ["row_count"]
        )

    return apply_per_group(lines, CREDIT_GROUP_KEY, number_and_allocate).select(
        *CREDIT_LINE_COLUMNS,
        "row_count",
        F.col("group_weight").cast(CENTS_TYPE).alias("total_credit"),
        F.col("group_rows").alias("max_row_count"),
        F.col("share").alias("allocated_adjustment"),
        F.col("balanced_share").alias("rounded_allocated_adjustment"),
    )


def with_int_row_numbers(breakdown: DataFrame) -> DataFrame:
    """Cast the row numbers from `compute_allocation_breakdown` for tables that publish them as 32-bit integers."""
    return breakdown.withColumns(
        {name: F.col(name).cast("int") for name in ("row_count", "max_row_count")}
    )


def allocated_lines(erp: Extract, carry: Sequence[str] = ()) -> DataFrame:
    """Build all credit lines and apply `with_allocated_adjustments`. This is the input to downstream steps."""
    return with_allocated_adjustments(build_credit_lines(erp, carry), carry)


def with_allocated_adjustments(
    lines: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Stored credit lines with their ``rounded_allocated_adjustment`` and their memo's ``return_count``.

    This leaves out the numbering, so a hot group is never sorted.
    """
    return _select_allocated_columns(
        allocate(lines, reorder_key_for_sort(CREDIT_GROUP_KEY), *_ALLOCATION_ARGS),
        carry,
    )


def summarise_allocated_memos(
    lines: DataFrame, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``summarise(with_allocated_adjustments(lines))`` per memo, in a single shuffle for non-skewed memos."""

    def allocate_and_summarise(df: DataFrame, memo_groups: Groups) -> DataFrame:
        if isinstance(memo_groups, HotGroups):
            return summarise(with_allocated_adjustments(df))
        return summarise(
            _select_allocated_columns(
                allocate_within_groups(
                    df.repartition(*MEMO_KEY),
                    Groups(reorder_key_for_sort(CREDIT_GROUP_KEY)),
                    *_ALLOCATION_ARGS,
                )
            )
        )

    return apply_per_group(lines, MEMO_KEY, allocate_and_summarise)


def net_credit() -> Column:
    """Return a line's credit plus its allocated adjustment, or null if it has no credit."""
    return F.col("so_rtdtl_crmoamt") + F.col("rounded_allocated_adjustment")


def _select_allocated_columns(
    allocated: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    share = F.col("balanced_share").alias("rounded_allocated_adjustment")
    return allocated.select(*CREDIT_LINE_COLUMNS, *carry, share, "return_count")
