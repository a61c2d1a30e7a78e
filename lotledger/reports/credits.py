"""Reports on the cost of returns. A line's net credit is its credit plus its allocated memo adjustments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.codes import STOCK_PREFIX, UNSPECIFIC
from lotledger.functions.dates import utc_day, utc_month
from lotledger.functions.money import AMOUNT_TOTAL_TYPE, CENTS_TOTAL_TYPE, total
from lotledger.functions.postings import net_amount
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.ledger import select_inventory_postings
from lotledger.plans.return_lines import with_return_date
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    BRANCH_KEY,
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
    RETURN_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
)
from lotledger.sources.scratch import materialize

# Default as-of date for aging open returns.
PERIOD_END = date(2016, 6, 30)


def credits_by_reason_month(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate credits and allocated adjustments by company, memo month and return reason."""
    erp = open_extract(spark, source)
    lines = allocated_lines(erp, carry=["so_resn_code"]).filter(
        "so_rtdtl_key IS NOT NULL"
    )
    memo_totals = lines.groupBy(
        *MEMO_KEY, F.coalesce("so_resn_code", F.lit(UNSPECIFIC)).alias("reason")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("so_rtdtl_crmoamt").alias("credit"),
        F.sum("rounded_allocated_adjustment").alias("adjustment"),
    )
    credit = total("credit", CENTS_TOTAL_TYPE)
    adjustment = total("adjustment", CENTS_TOTAL_TYPE)
    return (
        lookup_join(memo_totals, select_credit_headers(erp, "tran_date_key"), MEMO_KEY)
        .groupBy("gl_cmp_key", utc_month("tran_date_key").alias("month"), "reason")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("memo_count"),
            credit.alias("credit_amount"),
            adjustment.alias("adjustment_amount"),
            (credit + adjustment).cast(CENTS_TOTAL_TYPE).alias("net_credit"),
        )
    )


def credit_account_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up net return credits by revenue account, with branch, company and grand totals."""
    lines = allocated_lines(open_extract(spark, source))
    account_totals = lines.groupBy(*MEMO_ACCOUNT_KEY).agg(
        F.count("*").alias("lines"), F.sum(net_credit()).alias("net")
    )
    rollup_columns = ["gl_cmp_key", "in_brnch_key", "gl_acct_key"]
    level = F.get(
        F.lit(["account", "branch", "company", "total"]), F.bit_count(F.grouping_id())
    )
    rollup = account_totals.withColumn("memo", F.struct(*MEMO_KEY)).rollup(
        *rollup_columns
    )
    rollup = rollup.agg(
        level.alias("level"),
        F.sum("lines").alias("lines"),
        F.count_distinct("memo").alias("memos"),
        F.sum("net").alias("net"),
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    return (
        union_by_name([rollup, spark.sql("SELECT 'total' AS level")])
        .groupBy("level", *rollup_columns)
        .agg(
            total("lines", "long").alias("line_count"),
            total("memos", "long").alias("memo_count"),
            total("net", CENTS_TOTAL_TYPE).alias("net_credit"),
        )
    )


def top_returned_products(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """List each branch's ``top_n`` products by net return credit, with their share of the branch total."""
    branch_key = ["gl_cmp_key", "in_brnch_key"]
    lines = allocated_lines(open_extract(spark, source)).filter(
        "so_rtdtl_crmoamt IS NOT NULL"
    )
    products = lines.groupBy(*branch_key, "product_key")
    products = products.agg(
        F.count("*").alias("line_count"),
        total(net_credit(), CENTS_TOTAL_TYPE).alias("net_credit"),
    )
    products = materialize(products, "product-credits")
    # Spark also applies the row_number limit before the shuffle, so a branch's task receives only top-N candidates.
    rank_window = Window.partitionBy(*branch_key).orderBy(
        F.desc("net_credit"), "product_key"
    )
    top_products = products.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    branch_totals = products.groupBy(*branch_key).agg(
        F.sum("net_credit").cast("double").alias("branch_credit")
    )
    share = F.try_divide(F.col("net_credit").cast("double"), "branch_credit").alias(
        "branch_share"
    )
    return top_products.join(branch_totals, branch_key).select(
        *branch_key, "place", "product_key", "line_count", "net_credit", share
    )


def product_return_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lost margin per product as net credit minus the value of returned stock."""
    erp = open_extract(spark, source)
    credited = allocated_lines(erp).select(
        "gl_cmp_key", "product_key", net_credit().alias("credit")
    )
    stock_ledger = erp[LEDGER].filter(F.col("gl_acct_key").startswith(STOCK_PREFIX))
    postings = select_inventory_postings(
        stock_ledger, *LEDGER_LINE_KEY, net_amount().alias("stock")
    ).distinct()
    restocked = lookup_join(
        postings,
        erp[RETURN_LINES].filter("so_prod_key IS NOT NULL"),
        RETURN_LINE_KEY,
        "inner",
    )
    credit = total("credit", CENTS_TOTAL_TYPE)
    stock_value = total("stock")
    return (
        union_by_name(
            [
                credited,
                restocked.select(
                    "gl_cmp_key", F.col("so_prod_key").alias("product_key"), "stock"
                ),
            ]
        )
        .groupBy("gl_cmp_key", "product_key")
        .agg(
            credit.alias("net_credit"),
            stock_value.alias("stock_value"),
            (credit - stock_value).cast(AMOUNT_TOTAL_TYPE).alias("lost_margin"),
        )
    )


def open_return_aging(
    spark: SparkSession, source: Source, as_of: date = PERIOD_END
) -> DataFrame:
    """Summarize return lines with no memo yet by branch and age bucket, for the period-end accrual."""
    erp = open_extract(spark, source)
    open_lines = erp[RETURN_LINES].filter("ar_dbcrm_key IS NULL")
    returns = open_lines.groupBy(*RETURN_KEY).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("so_rtdtl_crmoamt").isNull()).alias("unpriced"),
        F.sum("so_rtdtl_crmoamt").alias("credit"),
    )
    age_days = F.datediff(F.lit(as_of), utc_day("so_rthdr_rtdt"))
    age_bucket = (
        F.when(age_days.isNull(), "unknown")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("over 90")
    )
    return (
        with_return_date(erp, returns)
        .groupBy(*BRANCH_KEY, age_bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("return_count"),
            F.sum("lines").alias("line_count"),
            F.sum("unpriced").alias("unpriced_lines"),
            total("credit").alias("open_credit"),
        )
    )
