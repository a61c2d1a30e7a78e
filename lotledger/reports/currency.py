"""Conversion of return credits to the customer's currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day
from lotledger.functions.money import CENTS_TOTAL_TYPE, total
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import EXCHANGE_RATES, MEMO_KEY
from lotledger.sources.scratch import materialize

# All ERP amounts are denominated in this currency.
HOME_CURRENCY = "USD"


def credits_in_customer_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Convert net credit per memo and return at the memo date's rate, with the exchange difference since the return.

    Each date uses the last quote entered for the most recent quoted day on or before it, with no
    lookback limit. If the currency, date or quote is missing, the rate and dependent amounts are null.
    """
    erp = open_extract(spark, source)
    returns = (
        allocated_lines(erp)
        .filter("so_rtdtl_key IS NOT NULL")
        .groupBy(*MEMO_KEY, "so_rthdr_key")
    )
    returns = returns.agg(total(net_credit(), CENTS_TOTAL_TYPE).alias("net_credit"))
    returns = lookup_join(
        returns, select_credit_headers(erp, "tran_date_key"), MEMO_KEY
    )
    returns = returns.withColumn("so_brnch_key", F.col("in_brnch_key"))
    date_columns = {
        "memo_day": utc_day("tran_date_key"),
        "return_day": utc_day("so_rthdr_rtdt"),
    }
    returns = with_return_header(
        erp, returns, "en_cust_key", "gl_crncy_key", "so_rthdr_rtdt"
    ).withColumns(date_columns)
    returns = materialize(returns, "credited-returns")

    rates = materialize(
        _get_daily_rates(
            erp,
            returns.select(
                "gl_crncy_key", F.explode(F.array(*date_columns)).alias("day")
            ),
        ),
        "rates",
    )
    converted_amounts = []
    for date_col, rate_col in zip(
        date_columns, ("memo_rate", "return_rate"), strict=True
    ):
        returns = lookup_join(
            returns,
            rates.toDF("gl_crncy_key", date_col, rate_col),
            ["gl_crncy_key", date_col],
        )
        returns = returns.withColumn(
            rate_col,
            F.when(F.col("gl_crncy_key") == HOME_CURRENCY, 1).otherwise(
                F.col(rate_col)
            ),
        )
        returns = returns.withColumn(
            rate_col,
            F.col(rate_col).cast(EXCHANGE_RATES.schema["gl_exrate_rate"].dataType),
        )
        # At this precision the multiplication keeps its full scale, so the result is rounded only once.
        converted_amounts.append(
            F.round(
                F.col("net_credit").cast("decimal(22,2)") * F.col(rate_col), 2
            ).cast(CENTS_TOTAL_TYPE)
        )
    credit_at_memo, credit_at_return = converted_amounts
    return returns.select(
        *MEMO_KEY,
        "so_rthdr_key",
        "en_cust_key",
        "gl_crncy_key",
        "net_credit",
        "memo_rate",
        "return_rate",
        credit_at_memo.alias("customer_credit"),
        credit_at_return.alias("credit_at_return"),
        (credit_at_memo - credit_at_return)
        .cast(CENTS_TOTAL_TYPE)
        .alias("exchange_difference"),
    )


def _get_daily_rates(erp: Extract, required_dates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rate to ``required_dates``. A window partition has at most one row per day."""
    quotes = (
        erp[EXCHANGE_RATES]
        .filter("gl_exrate_rate > 0")
        .withColumn("day", utc_day("gl_exrate_date"))
    )
    by_currency_day = (
        union_by_name([quotes, required_dates])
        .dropna(subset=["gl_crncy_key", "day"])
        .groupBy("gl_crncy_key", "day")
    )
    daily_quotes = by_currency_day.agg(
        F.max_by("gl_exrate_rate", "gl_exrate_key").alias("quote")
    )
    latest_rate = F.last("quote", ignorenulls=True).over(
        Window.partitionBy("gl_crncy_key").orderBy("day")
    )
    return daily_quotes.select("gl_crncy_key", "day", latest_rate.alias("rate"))
