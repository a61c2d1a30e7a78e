"""Aggregate memo adjustments to the grain at which they are allocated.

The ERP stores an adjustment that lowers a credit as a positive amount, so totals here have the
opposite sign and can be added to a credit. Identical adjustment rows are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE, QUANTITY_TOTAL_TYPE, total
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ADJUSTMENTS,
    MEMO_DETAIL_KEY,
    MEMO_DETAILS,
    MEMO_PRODUCT_KEY,
    SETTLING_DETAIL_KEY,
    reorder_key_for_sort,
)

# The memo type of a credit, and the adjustment key type that the reconciliation allocates.
CREDIT_MEMO = "C"
ALLOCATABLE_KEY_TYPE = 1


def adjustment_by_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount to allocate per adjusted credit memo detail, even if the detail row is missing."""
    return detail_adjustments(open_extract(spark, source))


def adjustment_by_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount to allocate per credit memo and product, or 0 if there are no adjustments."""
    details = adjusted_details(open_extract(spark, source))
    return details.groupBy(*MEMO_PRODUCT_KEY).agg(
        total("adjustment", AMOUNT_TYPE).alias("adjustment")
    )


def memo_adjustment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total adjustment, total quantities and maximum UOM codes per adjusted credit or debit memo.

    A detail's quantities are counted once for each of its adjustments.
    """
    erp = open_extract(spark, source)
    detail_totals = (
        _get_allocatable_adjustments(erp)
        .groupBy(*ADJUSTMENTS.key)
        .agg(adjustment_total(), F.count("*").alias("adjustments"))
        .withColumnRenamed("so_brnch_key", "in_brnch_key")
    )
    adjustment_count = F.col("adjustments")
    return (
        lookup_join(erp[MEMO_DETAILS], detail_totals, MEMO_DETAILS.key, "inner")
        .groupBy("gl_cmp_key", "in_brnch_key", "ar_dbcrm_type", "ar_dbcrm_key")
        .agg(
            total("adjustment", AMOUNT_TYPE).alias("adjustment"),
            F.sum(F.col("ar_dbcrm_skuqty") * adjustment_count)
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("total_memo_stock_quantity"),
            F.sum(F.col("ar_dbcrm_afill") * adjustment_count)
            .cast(QUANTITY_TOTAL_TYPE)
            .alias("total_memo_fill_quantity"),
            F.max("ar_dbcrm_skuuom").alias("memo_stock_uom_code"),
            F.max("en_uom_afill").alias("memo_fill_uom_code"),
        )
    )


def is_credit() -> Column:
    """Return whether a header, detail or adjustment belongs to a credit memo."""
    return F.col("ar_dbcrm_type") == CREDIT_MEMO


def may_be_credit() -> Column:
    """Return whether a return line's memo type is credit or null."""
    return is_credit() | F.col("ar_dbcrm_type").isNull()


def adjustment_total() -> Column:
    """Return an aggregate expression that sums the negated adjustment amounts as ``adjustment``."""
    return total(-F.col("ar_dcmadj_examtc"), AMOUNT_TYPE).alias("adjustment")


def detail_adjustments(erp: Extract) -> DataFrame:
    """Compute `adjustment_by_detail` from an open extract."""
    return (
        _get_allocatable_adjustments(erp)
        .filter(is_credit())
        .groupBy(*SETTLING_DETAIL_KEY)
        .agg(adjustment_total())
    )


def adjusted_details(erp: Extract) -> DataFrame:
    """Return every credit memo detail with its ``product_key`` and total ``adjustment``."""
    details = (
        erp[MEMO_DETAILS]
        .filter(is_credit())
        .withColumnRenamed("so_prod_key", "product_key")
    )
    amounts = (
        _get_allocatable_adjustments(erp)
        .filter(is_credit())
        .select(*SETTLING_DETAIL_KEY, "ar_dcmadj_examtc")
    )
    # Details are unique per key, so they can be unioned into the adjustment aggregation and share its shuffle.
    detail_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in details.columns
        if name not in MEMO_DETAIL_KEY
    )
    combined = union_by_name(
        [details, amounts.withColumnRenamed("so_brnch_key", "in_brnch_key")]
    )
    return (
        combined.groupBy(*reorder_key_for_sort(MEMO_DETAIL_KEY))
        .agg(*detail_aggs, adjustment_total())
        .filter(is_credit())
    )


def _get_allocatable_adjustments(erp: Extract) -> DataFrame:
    return (
        erp[ADJUSTMENTS]
        .filter(F.col("ar_dcmadj_keytyp") == ALLOCATABLE_KEY_TYPE)
        .distinct()
    )
