"""Reports on ledger accounts. Duplicate ledger lines are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day, utc_month
from lotledger.functions.money import AMOUNT_TOTAL_TYPE, total
from lotledger.functions.postings import (
    booked_amount,
    is_credit_memo,
    is_stock_movement,
    net_amount,
)
from lotledger.operators.groups import Groups, apply_per_group
from lotledger.operators.joins import flag_match, union_by_name
from lotledger.plans.ledger import POSTED_MEMO_KEY, POSTED_RETURN_LINE_KEY
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    LEDGER,
    LEDGER_LINE_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
)

ACCOUNT_KEY = ("gl_cmp_key", "gl_acct_key")

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%, and is much smaller at low cardinality.
SKETCH_BITS = 14


def account_period_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly activity and balances per account, with subtotals for credit memos and returned stock."""
    erp = open_extract(spark, source)
    dated_lines = erp[LEDGER].filter("gl_interface_date IS NOT NULL")
    # Only stock movements can reference a return line, so exclude the rest of the ledger from the join.
    is_stock = is_stock_movement().eqNullSafe(True)
    return_lines = (
        erp[RETURN_LINES].select(*RETURN_LINE_KEY).toDF(*POSTED_RETURN_LINE_KEY)
    )
    stock_lines = flag_match(
        dated_lines.filter(is_stock), return_lines, POSTED_RETURN_LINE_KEY, "is_restock"
    )
    lines = union_by_name([stock_lines, dated_lines.filter(~is_stock)]).select(
        *LEDGER_LINE_KEY,
        *ACCOUNT_KEY,
        utc_month("gl_interface_date").alias("month"),
        "gl_interface_dbamt",
        "gl_interface_cramt",
        is_credit_memo().alias("is_memo"),
        "is_restock",
    )
    monthly_totals = lines.distinct().groupBy(*ACCOUNT_KEY, "month")
    monthly_totals = monthly_totals.agg(
        total("gl_interface_dbamt").alias("debit_amount"),
        total("gl_interface_cramt").alias("credit_amount"),
        total(F.when(F.col("is_memo"), net_amount())).alias("memo_net"),
        total(F.when(F.col("is_restock"), net_amount())).alias("restock_net"),
    )
    net_change = F.col("debit_amount") - F.col("credit_amount")
    closing_balance = (
        F.sum(net_change)
        .over(Window.partitionBy(*ACCOUNT_KEY).orderBy("month"))
        .cast(AMOUNT_TOTAL_TYPE)
    )
    return monthly_totals.withColumn("closing_balance", closing_balance).select(
        *ACCOUNT_KEY,
        "month",
        (F.col("closing_balance") - net_change)
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("opening_balance"),
        "debit_amount",
        "credit_amount",
        "memo_net",
        "restock_net",
        "closing_balance",
    )


def account_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the running account balance after each ledger line, in accounting date order."""
    sort_columns = ["gl_interface_date", *LEDGER_LINE_KEY]
    ledger = open_extract(spark, source)[LEDGER].select(
        *ACCOUNT_KEY, *sort_columns, net_amount().alias("net_amount")
    )

    def with_running_balance(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.running_sum(
            groups.distinct(df), sort_columns, F.col("net_amount"), "running_balance"
        )

    balances = apply_per_group(ledger, ACCOUNT_KEY, with_running_balance)
    return balances.select(
        *LEDGER_LINE_KEY,
        *ACCOUNT_KEY,
        "net_amount",
        F.col("running_balance").cast(AMOUNT_TOTAL_TYPE),
    )


def late_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize postings entered after their accounting month ended, by company, source and month."""
    booked_on = F.col("booked_on")
    entered_on = F.col("entered_on")
    ledger = open_extract(spark, source)[LEDGER]
    lines = ledger.filter(
        "gl_interface_date IS NOT NULL AND gl_interface_crtdt IS NOT NULL"
    ).select(
        *LEDGER_LINE_KEY,
        "gl_cmp_key",
        "gl_interface_srce",
        utc_day("gl_interface_date").alias("booked_on"),
        utc_day("gl_interface_crtdt").alias("entered_on"),
        F.abs(booked_amount()).alias("amount"),
    )
    is_late = entered_on > F.last_day(booked_on)
    return (
        lines.distinct()
        .groupBy(
            "gl_cmp_key",
            "gl_interface_srce",
            F.trunc(booked_on, "month").alias("month"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_late).alias("late_lines"),
            total(F.when(is_late, F.col("amount"))).alias("late_amount"),
            F.max(F.datediff(entered_on, booked_on)).alias("max_lag_days"),
        )
    )


def approx_account_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each account's distinct document count, per year and for 'all' years.

    One HyperLogLog sketch is built per account and year; these are merged for the overall estimate.
    """
    document_key = [*POSTED_MEMO_KEY, "gl_interface_srce", "gl_interface_docty"]
    ledger = open_extract(spark, source)[LEDGER].dropna(
        subset=["gl_acct_key", "gl_interface_date", *document_key]
    )
    by_account_year = ledger.groupBy(
        "gl_acct_key", F.year(utc_day("gl_interface_date")).alias("year")
    )
    sketches = by_account_year.agg(
        F.hll_sketch_agg(F.xxhash64(*document_key), SKETCH_BITS).alias("sketch")
    )
    return (
        sketches.withColumn(
            "period", F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
        )
        .groupBy("gl_acct_key", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("document_count"))
    )
