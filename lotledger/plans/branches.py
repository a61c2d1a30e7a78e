"""The four pipeline branches that convert ledger lines to accounting transactions, identified by ``type``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE, CENTS_TYPE, zero_if_null
from lotledger.operators.joins import lookup_join
from lotledger.plans.allocation import net_credit
from lotledger.plans.ledger import (
    ENTRY_AMOUNT,
    ENTRY_ID,
    amount_fields,
    entry_id,
    select_memo_postings,
    select_inventory_postings,
)
from lotledger.plans.matching import (
    LINE_FIELDS,
    DEFAULT_RULES,
    MemoCredits,
    Rules,
    assess_postings,
    assessed_lines,
    get_matched_rows,
    get_unmatched_rows,
)
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    LEDGER,
    MEMO_ACCOUNT_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
)
from lotledger.sources.scratch import materialize

INVENTORY, UNMATCHED, VARIANCE = 3, 4, 5


def branch_inventory_gl(spark: SparkSession, source: Source) -> DataFrame:
    """Return type 3 rows: inventory postings for returned stock, joined to the return lines they reference."""
    erp = open_extract(spark, source)
    postings = select_inventory_postings(erp[LEDGER], *amount_fields())
    return lookup_join(postings, erp[RETURN_LINES], RETURN_LINE_KEY, "inner").select(
        entry_id(),
        F.lit(INVENTORY).alias("type"),
        F.col("gl_cmp_key").alias("return_company"),
        F.col("so_brnch_key").alias("return_branch"),
        "so_rthdr_key",
        "so_rtdtl_key",
        F.col("so_prod_key").alias("product_key"),
        F.col("so_rtdtl_crmoamt").cast(AMOUNT_TYPE),
        ENTRY_AMOUNT,
    )


def branch_unmatched_gl(spark: SparkSession, source: Source) -> DataFrame:
    """Return type 4 rows: postings of a return's credit memo that match no credit line's account, such as tax and freight."""
    assessed = assessed_lines(open_extract(spark, source)).filter("NOT matched")
    lines = assessed.select(
        entry_id(), *MEMO_ACCOUNT_KEY, ENTRY_AMOUNT, "matched", "copies"
    )
    transactions = tag_unsplit_postings(
        get_unmatched_rows(materialize(lines, "postings")), UNMATCHED
    )
    return transactions.select(
        ENTRY_ID,
        F.col("gl_row_count").cast("int"),
        "type",
        *MEMO_ACCOUNT_KEY,
        "rounded_gl_amount",
    )


def branch_variance_gl(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return type 5 rows: one per ledger line that fails the variance test, with its largest return line."""
    return _with_return_line(
        variance_rows(assessed_lines(open_extract(spark, source), rules))
    )


def branch_passing_gl(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return type 1 and 2 rows: ledger lines that pass the variance test, broken out by return line."""
    erp = open_extract(spark, source)
    credits = MemoCredits.of(erp, itemized=True)
    assessed = assess_postings(
        select_memo_postings(erp[LEDGER], *amount_fields()), credits, rules
    ).filter("matched AND NOT fails")
    transactions = passing_rows(
        materialize(assessed.drop("largest"), "postings"), credits
    )
    return _with_return_line(
        transactions, "so_rtdtl_crmoamt", "rounded_allocated_adjustment"
    )


def variance_rows(assessed: DataFrame) -> DataFrame:
    """Return one row per failing assessed line, with the fields and row number of its last (largest) match."""
    largest_line_columns = (F.col("largest")[name].alias(name) for name in LINE_FIELDS)
    failures = assessed.filter("fails").select(
        "*", *largest_line_columns, F.col("max_gl_row_count").alias("gl_row_count")
    )
    return tag_unsplit_postings(failures, VARIANCE)


def passing_rows(assessed: DataFrame, credits: MemoCredits) -> DataFrame:
    """Match passing lines to their credit lines and apply `split_ledger_amount`. ``assessed`` should be materialized."""
    return split_ledger_amount(get_matched_rows(assessed.filter("NOT fails"), credits))


def split_ledger_amount(matches: DataFrame) -> DataFrame:
    """Split each assessed ledger line's amount across its matches.

    The line's difference is added to the last match, so the split amounts sum to the booked amount.
    A match without a credit falls back to the full ledger amount.
    """
    is_last = F.col("gl_row_count") == F.col("max_gl_row_count")
    split_amount = net_credit() + zero_if_null(F.when(is_last, F.col("difference")))
    return matches.withColumn(
        "rounded_gl_amount", F.coalesce(split_amount.cast(AMOUNT_TYPE), ENTRY_AMOUNT)
    )


def tag_unsplit_postings(postings: DataFrame, row_type: int) -> DataFrame:
    """Set ``type`` on postings that report their full ledger amount, and set their credit and adjustment to null."""
    return postings.withColumns(
        {
            "type": F.lit(row_type),
            "rounded_gl_amount": F.col(ENTRY_AMOUNT),
            "so_rtdtl_crmoamt": F.lit(None).cast(CENTS_TYPE),
            "rounded_allocated_adjustment": F.lit(None).cast(CENTS_TYPE),
        }
    )


def _with_return_line(transactions: DataFrame, *amount_columns: str) -> DataFrame:
    return transactions.select(
        entry_id(),
        F.col("gl_row_count").cast("int"),
        "type",
        F.col("gl_cmp_key").alias("return_company"),
        F.col("in_brnch_key").alias("return_branch"),
        *LINE_FIELDS,
        *amount_columns,
        "rounded_gl_amount",
    )
