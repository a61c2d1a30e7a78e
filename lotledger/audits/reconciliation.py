"""Audits that compare the ledger with the returns to find records missing from either side."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import RECEIVABLES_PREFIX
from lotledger.functions.money import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE, CENTS_TYPE, total
from lotledger.functions.postings import is_credit_memo, is_stock_movement, net_amount
from lotledger.operators.joins import flag_match, lookup_join, union_by_name, semi_join
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.ledger import (
    ENTRY_AMOUNT,
    ENTRY_KEY,
    amount_fields,
    select_memo_postings,
    select_inventory_postings,
)
from lotledger.plans.matching import DEFAULT_RULES, assessed_lines
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
    PRODUCT_KEY,
    PRODUCTS,
    RETURN_LINE_KEY,
    RETURN_LINES,
)

# Ledger line outcomes in ascending precedence: if several apply to a line, the last is reported.
DISPOSITIONS = (
    "other_document",
    "no_return",
    "passed",
    "no_credit",
    "variance",
    "unmatched",
    "inventory",
    "zero_amount",
)


def ledger_line_disposition(spark: SparkSession, source: Source) -> DataFrame:
    """Report why each ledger line is included in or excluded from the transactions, with its output row count."""
    erp = open_extract(spark, source)
    default_rank = F.when(
        is_credit_memo() | is_stock_movement(), _disposition_rank("no_return")
    ).otherwise(_disposition_rank("other_document"))
    default_outcomes = erp[LEDGER].select(*LEDGER_LINE_KEY, default_rank.alias("rank"))
    restock_postings = lookup_join(
        select_inventory_postings(erp[LEDGER], *amount_fields()),
        erp[RETURN_LINES],
        RETURN_LINE_KEY,
        "left_semi",
    )
    return (
        union_by_name(
            [
                default_outcomes,
                _select_outcomes(
                    restock_postings, _disposition_rank("inventory"), F.lit(1)
                ),
                _classify_memo_lines(erp),
            ]
        )
        .groupBy(*LEDGER_LINE_KEY)
        .agg(
            F.get(F.lit(list(DISPOSITIONS)), F.max("rank")).alias("disposition"),
            total("rows", "long").alias("output_rows"),
        )
    )


def credits_missing_from_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return allocated credits, by memo and account, that have no ledger posting on that account."""
    erp = open_extract(spark, source)
    expected = allocated_lines(erp).groupBy(*MEMO_ACCOUNT_KEY)
    expected = expected.agg(
        F.count("*").alias("line_count"),
        F.sum(net_credit()).cast(CENTS_TYPE).alias("expected_amount"),
    )
    postings = select_memo_postings(erp[LEDGER], "gl_acct_key")
    missing = expected.join(postings.distinct(), list(MEMO_ACCOUNT_KEY), "left_anti")
    return flag_match(
        missing, postings.select(*MEMO_KEY).distinct(), MEMO_KEY, "memo_posted"
    )


def memo_ledger_reconciliation(
    spark: SparkSession, source: Source, tolerance: Decimal = DEFAULT_RULES.tolerance
) -> DataFrame:
    """Compare each credit memo's total with its receivables postings, including memos missing from either side."""
    erp = open_extract(spark, source)
    receivables = erp[LEDGER].filter(
        F.col("gl_acct_key").startswith(RECEIVABLES_PREFIX)
    )
    lines = select_memo_postings(
        receivables, *LEDGER_LINE_KEY, (-net_amount()).alias("credited")
    ).distinct()
    ledger_totals = lines.groupBy(*MEMO_KEY).agg(
        total("credited").alias("ledger_amount")
    )
    memos = select_credit_headers(erp, "ar_dbcrm_amt").withColumn(
        "has_header", F.lit(True)
    )

    memo_amount = F.col("ar_dbcrm_amt").cast(AMOUNT_TYPE)
    ledger_amount = F.col("ledger_amount")
    difference = (ledger_amount - memo_amount).cast(AMOUNT_TOTAL_TYPE)
    status = (
        F.when(F.col("has_header").isNull(), "no_header")
        .when(ledger_amount.isNull(), "not_posted")
        .when(memo_amount.isNull(), "no_amount")
        .when(difference == 0, "equal")
        .when(F.abs(difference) < F.abs(ledger_amount) * tolerance, "close")
        .otherwise("differs")
    )
    return memos.join(ledger_totals, list(MEMO_KEY), "full").select(
        *MEMO_KEY,
        memo_amount.alias("memo_amount"),
        ledger_amount,
        difference.alias("difference"),
        status.alias("status"),
    )


def returns_without_stock_posting(spark: SparkSession, source: Source) -> DataFrame:
    """Find return lines for shippable goods that were received but never posted back to inventory."""
    erp = open_extract(spark, source)
    received_lines = erp[RETURN_LINES].filter("so_rtdtl_rtfllqty > 0")
    unmatched_lines = received_lines.join(
        select_inventory_postings(erp[LEDGER]).distinct(),
        list(RETURN_LINE_KEY),
        "left_anti",
    )
    return semi_join(
        unmatched_lines, erp[PRODUCTS].filter("so_prod_shipf = 1"), PRODUCT_KEY
    ).select(
        *RETURN_LINE_KEY,
        "so_prod_key",
        "so_rtdtl_whstoretu",
        "so_rtdtl_rtfllqty",
        F.col("so_rtdtl_crmoamt").cast(AMOUNT_TYPE),
    )


def _classify_memo_lines(erp: Extract) -> DataFrame:
    is_unmatched = ~F.col("matched")
    fails_variance = F.col("fails")
    rank = (
        F.when(is_unmatched, _disposition_rank("unmatched"))
        .when(fails_variance, _disposition_rank("variance"))
        .when(F.col("calculated_amount").isNull(), _disposition_rank("no_credit"))
        .otherwise(_disposition_rank("passed"))
    )
    return _select_outcomes(
        assessed_lines(erp),
        rank,
        F.when(is_unmatched, F.col("copies")).when(fails_variance, 1),
    )


def _select_outcomes(entries: DataFrame, rank: Column, row_count: Column) -> DataFrame:
    has_amount = F.col(ENTRY_AMOUNT) != 0
    rank = F.when(has_amount, rank).otherwise(_disposition_rank("zero_amount"))
    return entries.select(*ENTRY_KEY, rank, F.when(has_amount, row_count)).toDF(
        *LEDGER_LINE_KEY, "rank", "rows"
    )


def _disposition_rank(disposition: str) -> Column:
    return F.lit(DISPOSITIONS.index(disposition))
