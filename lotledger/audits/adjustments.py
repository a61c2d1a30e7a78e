"""Audits of adjustment amounts that are double-counted or dropped during allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_TOTAL_TYPE,
    CENTS_TYPE,
    zero_if_null,
    round_to_cents,
    total,
)
from lotledger.plans.adjustments import (
    ALLOCATABLE_KEY_TYPE,
    detail_adjustments,
    is_credit,
)
from lotledger.plans.allocation import allocated_lines
from lotledger.plans.credit_lines import TIED, UNTIED
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    ADJUSTMENTS,
    MEMO_KEY,
    SETTLING_DETAIL_KEY,
    SETTLING_MEMO_KEY,
)


def adjustment_conservation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the adjustments allocated to return lines with those recorded, for each allocated memo.

    A memo with both tied and untied lines can allocate an adjustment twice; an adjustment on a
    detail without return lines is never allocated.
    """
    erp = open_extract(spark, source)
    allocated_adjustment = F.col("rounded_allocated_adjustment")
    line_type = F.col("type")
    allocated_by_memo = allocated_lines(erp).groupBy(*MEMO_KEY)
    allocated_by_memo = allocated_by_memo.agg(
        total(F.when(line_type == UNTIED, allocated_adjustment), CENTS_TYPE).alias(
            "untied_allocated"
        ),
        total(F.when(line_type == TIED, allocated_adjustment), CENTS_TYPE).alias(
            "tied_allocated"
        ),
        (F.min(line_type) != F.max(line_type)).alias("mixed_ties"),
    )
    recorded_by_memo = (
        detail_adjustments(erp)
        .groupBy(*SETTLING_MEMO_KEY)
        .agg(total(round_to_cents("adjustment"), CENTS_TYPE))
    )
    recorded_amount = zero_if_null("recorded")
    return allocated_by_memo.join(
        recorded_by_memo.toDF(*MEMO_KEY, "recorded"), list(MEMO_KEY), "left"
    ).select(
        *MEMO_KEY,
        recorded_amount.alias("recorded_adjustment"),
        "untied_allocated",
        "tied_allocated",
        (F.col("untied_allocated") + F.col("tied_allocated") - recorded_amount)
        .cast(CENTS_TYPE)
        .alias("difference"),
        "mixed_ties",
    )


def collapsed_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Return equal adjustments collapsed by deduplication, with the amount dropped from their memo detail."""
    adjustments = open_extract(spark, source)[ADJUSTMENTS]
    amount = F.col("ar_dcmadj_examtc")
    row_count = F.col("copies")
    return (
        adjustments.filter(
            is_credit()
            & (F.col("ar_dcmadj_keytyp") == ALLOCATABLE_KEY_TYPE)
            & amount.isNotNull()
        )
        .groupBy(*SETTLING_DETAIL_KEY, amount)
        .agg(F.count("*").alias("copies"))
        .filter(row_count > 1)
        .withColumn(
            "ignored_adjustment", (-amount * (row_count - 1)).cast(AMOUNT_TOTAL_TYPE)
        )
        .withColumn("ar_dcmadj_examtc", amount.cast(AMOUNT_TYPE))
    )
