"""Variance between booked and calculated credits, used to choose the tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TOTAL_TYPE, exceeds_tolerance, total
from lotledger.plans.matching import assessed_lines
from lotledger.sources.extract import Source, open_extract

THRESHOLDS = tuple(map(Decimal, ("0.001", "0.0025", "0.005", "0.01", "0.02", "0.05")))
QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def variance_threshold_sweep(
    spark: SparkSession, source: Source, thresholds: Sequence[Decimal] = THRESHOLDS
) -> DataFrame:
    """Count and sum the ledger lines that would fail the variance test, per company and threshold."""
    booked_amount = F.col("ledger_amount")
    difference = F.col("difference")
    is_failing = exceeds_tolerance(booked_amount, difference, F.col("threshold"))
    return (
        _get_testable_lines(spark, source)
        .withColumn(
            "threshold", F.explode(F.lit(list(thresholds)).cast("array<decimal(5,4)>"))
        )
        .groupBy("gl_cmp_key", "threshold")
        .agg(
            F.count("*").alias("tested_lines"),
            F.count_if(is_failing).alias("failing_lines"),
            total(F.when(is_failing, booked_amount), CENTS_TOTAL_TYPE).alias(
                "failing_amount"
            ),
            total(F.when(is_failing, F.abs(difference)), CENTS_TOTAL_TYPE).alias(
                "absolute_difference"
            ),
        )
    )


def approx_variance_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate quantiles of the absolute difference relative to the booked amount, per branch."""
    ratio = F.abs("difference").cast("double") / F.col("ledger_amount").cast("double")
    quantiles = F.percentile_approx(ratio, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    by_branch = _get_testable_lines(spark, source).groupBy("gl_cmp_key", "in_brnch_key")
    return by_branch.agg(F.count("*").alias("line_count"), *quantile_cols)


def _get_testable_lines(spark: SparkSession, source: Source) -> DataFrame:
    return assessed_lines(open_extract(spark, source)).filter(
        "ledger_amount > 0 AND difference IS NOT NULL"
    )
