"""Forecast return credits for the returns reserve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day
from lotledger.functions.money import total
from lotledger.plans.return_lines import with_return_date
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import BRANCH_KEY, RETURN_KEY, RETURN_LINES
from lotledger.sources.scratch import materialize


def return_credit_forecast(
    spark: SparkSession, source: Source, months_ahead: int = 3
) -> DataFrame:
    """Forecast each branch's credits by fitting a least-squares linear trend to its monthly totals.

    All branches use the same date range, from the first to the last month with a return. Months
    without returns count as 0 and don't contribute to the regression sums, so no gap filling is needed.
    """
    erp = open_extract(spark, source)
    returns = (
        erp[RETURN_LINES]
        .groupBy(*RETURN_KEY)
        .agg(F.sum("so_rtdtl_crmoamt").alias("credit"))
    )
    dated_returns = with_return_date(erp, returns).filter("so_rthdr_rtdt IS NOT NULL")
    return_date = utc_day("so_rthdr_rtdt")
    monthly_credits = dated_returns.groupBy(
        *BRANCH_KEY,
        (F.year(return_date) * 12 + F.month(return_date) - 1).alias("month_number"),
    )
    monthly_credits = materialize(
        monthly_credits.agg(total("credit").alias("credit")), "monthly-credits"
    )
    first_month, last_month = (
        monthly_credits.agg(F.min("month_number"), F.max("month_number"))
        .fillna(0)
        .first()
    )

    num_months = last_month - first_month + 1
    mean_month = (first_month + last_month) / 2
    sum_of_squares = num_months * (num_months**2 - 1) / 12
    # Doubling the deviations from the mean month makes them integers, which keeps this sum exact.
    sum_of_products = (
        F.sum(
            F.col("credit") * (2 * F.col("month_number") - first_month - last_month)
        ).cast("double")
        / 2
    )
    trends = monthly_credits.groupBy(*BRANCH_KEY).agg(
        (F.sum("credit").cast("double") / num_months).alias("mean"),
        (sum_of_products / sum_of_squares if num_months > 1 else F.lit(0.0)).alias(
            "monthly_trend"
        ),
    )
    forecast_month = F.col("ahead")
    return trends.withColumn(
        "ahead",
        F.explode(F.lit(list(range(last_month + 1, last_month + months_ahead + 1)))),
    ).select(
        *BRANCH_KEY,
        F.make_date(
            F.floor(forecast_month / 12), forecast_month % 12 + 1, F.lit(1)
        ).alias("month"),
        (F.col("mean") + F.col("monthly_trend") * (forecast_month - mean_month)).alias(
            "forecast_credit"
        ),
        "monthly_trend",
    )
