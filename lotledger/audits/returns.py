"""Audits of return lines against the memos that settle them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import is_non_empty
from lotledger.functions.money import (
    AMOUNT_TYPE,
    AMOUNT_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    total,
)
from lotledger.operators.joins import flag_match, lookup_join
from lotledger.plans.adjustments import is_credit, may_be_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.ledger import select_memo_postings
from lotledger.plans.return_lines import get_settled_lines
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ACCOUNT_MASKS,
    BRANCH_PRODUCT_KEY,
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_DETAIL_KEY,
    MEMO_DETAILS,
    ORDER_LINE_KEY,
    PRODUCT_KEY,
    PRODUCTS,
    RETURN_KEY,
    RETURN_HEADERS,
    RETURN_LINE_KEY,
    RETURN_LINES,
    SETTLING_MEMO_KEY,
)


def return_line_fallout(spark: SparkSession, source: Source) -> DataFrame:
    """Find return lines excluded from allocation, each with the first reason that applies."""
    erp = open_extract(spark, source)
    join_columns = {
        "is_tied": F.col("ar_dbcrdtl_key").isNotNull(),
        "tie": F.coalesce("ar_dbcrdtl_key", "so_prod_key"),
    }
    lines = lookup_join(
        erp[RETURN_LINES].withColumns(join_columns),
        _candidate_join_keys(erp),
        [*SETTLING_MEMO_KEY, *join_columns],
    )
    lines = flag_match(
        lines,
        select_credit_headers(erp).toDF(*SETTLING_MEMO_KEY),
        SETTLING_MEMO_KEY,
        "has_memo",
    )
    lines = flag_match(lines, erp.once(RETURN_HEADERS), RETURN_KEY, "has_header")
    reason = (
        F.when(F.col("ar_dbcrm_key").isNull(), "open")
        .when(~F.col("has_memo"), "no_credit_memo")
        .when(F.col("has_product").isNull(), "no_detail")
        .when(F.col("is_tied") & ~F.col("has_header"), "no_return_header")
        .when(~F.col("has_product"), "no_product")
        .when(~F.col("has_masks"), "no_masks")
    )
    credit = F.col("so_rtdtl_crmoamt").cast(AMOUNT_TYPE)
    return lines.select(*RETURN_LINE_KEY, reason.alias("reason"), credit).filter(
        "reason IS NOT NULL"
    )


def multi_return_memos(spark: SparkSession, source: Source) -> DataFrame:
    """Find memo numbers shared by multiple returns, whose postings fan out in the reconciliation."""
    erp = open_extract(spark, source)
    shared_memos = (
        get_settled_lines(erp)
        .groupBy(*MEMO_KEY)
        .agg(
            F.count_distinct("so_rthdr_key").alias("return_count"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("ar_dbcrm_type") == "D").alias("debit_memo_lines"),
        )
        .filter("return_count > 1")
    )
    postings = select_memo_postings(erp[LEDGER], *LEDGER_LINE_KEY)
    posting_counts = postings.groupBy(*MEMO_KEY).agg(
        F.count_distinct(*LEDGER_LINE_KEY).alias("ledger_lines")
    )
    memos = shared_memos.join(posting_counts, list(MEMO_KEY), "left").fillna(
        {"ledger_lines": 0}
    )
    return memos.withColumnRenamed("in_brnch_key", "so_brnch_key")


def repeated_lot_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible duplicate credits: lots of an order line that were credited on more than one return."""
    lines = open_extract(spark, source)[RETURN_LINES].filter(
        may_be_credit() & is_non_empty("in_lot_key")
    )
    lines = lines.filter("so_rtdtl_crmoamt > 0").dropna(
        subset=["ar_dbcrm_key", "so_hdr_key", "so_dtl_key"]
    )
    lot_key = [*ORDER_LINE_KEY, "in_lot_key"]
    # The grouping sets yield one row per (lot, return) and one per (lot, memo), with the other document key null.
    by_return = [*lot_key, "so_rthdr_key"]
    by_memo = [*lot_key, "ar_dbcrm_key"]
    document_credits = lines.groupingSets(
        [by_return, by_memo], *by_return, "ar_dbcrm_key"
    )
    document_credits = document_credits.agg(F.sum("so_rtdtl_crmoamt").alias("credit"))
    total_credit = total(F.when(F.col("so_rthdr_key").isNotNull(), F.col("credit")))
    return (
        document_credits.groupBy(*lot_key)
        .agg(
            F.count("so_rthdr_key").alias("return_count"),
            F.count("ar_dbcrm_key").alias("memo_count"),
            total_credit.alias("total_credit"),
            F.min("so_rthdr_key").alias("first_return"),
            (total_credit - F.min_by("credit", "so_rthdr_key"))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("later_credit"),
        )
        .filter("return_count > 1")
    )


def memo_quantity_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find credit memo details whose stock quantity differs from the total of their tied return lines."""
    erp = open_extract(spark, source)
    lines = get_settled_lines(erp).filter(may_be_credit())
    returned_quantities = lines.groupBy(*MEMO_DETAIL_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum("so_rtdtl_skuqty").cast(QUANTITY_TOTAL_TYPE).alias("returned_quantity"),
    )
    excess_quantity = (F.col("ar_dbcrm_skuqty") - F.col("returned_quantity")).cast(
        QUANTITY_TOTAL_TYPE
    )
    return (
        returned_quantities.join(
            erp[MEMO_DETAILS].filter(is_credit()), list(MEMO_DETAIL_KEY)
        )
        .filter(excess_quantity != 0)
        .select(
            *MEMO_DETAIL_KEY,
            "line_count",
            F.col("ar_dbcrm_skuqty").alias("memo_quantity"),
            "returned_quantity",
            excess_quantity.alias("excess_quantity"),
        )
    )


def _candidate_join_keys(erp: Extract) -> DataFrame:
    """Return the detail and product keys that can join a line to a credit memo, with product and mask match flags."""
    details = (
        erp[MEMO_DETAILS]
        .filter(is_credit())
        .withColumnRenamed("in_brnch_key", "so_brnch_key")
    )
    details = flag_match(details, erp.once(PRODUCTS), PRODUCT_KEY, "has_product")
    details = flag_match(
        details, erp.once(ACCOUNT_MASKS), BRANCH_PRODUCT_KEY, "has_masks"
    )
    unpivot_expr = (
        "stack(2, true, ar_dbcrdtl_key, false, so_prod_key) AS (is_tied, tie)"
    )
    return details.selectExpr(
        *SETTLING_MEMO_KEY, unpivot_expr, "has_product", "has_masks"
    ).distinct()
