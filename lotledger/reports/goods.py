"""Reports on returned goods by warehouse and production lot. Lot keys are compared without normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import NO_UNIT, is_non_empty, stock_unit
from lotledger.functions.money import CENTS_TOTAL_TYPE, QUANTITY_TOTAL_TYPE, total
from lotledger.operators.joins import lookup_join
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    ORDER_LINE_KEY,
    ORDER_LINES,
    RETURN_KEY,
    RETURN_LINES,
)

LOT_KEY = ("so_prod_key", "in_lot_key")


def warehouse_return_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returned stock by shipping and receiving warehouse. An unknown warehouse is reported as 0."""
    erp = open_extract(spark, source)
    return (
        lookup_join(erp[RETURN_LINES], erp[ORDER_LINES], ORDER_LINE_KEY)
        .withColumn("stock_unit", stock_unit("so_rtdtl_skuuom", "in_prod_uom"))
        .fillna({"so_dtl_shpws": 0, "so_rtdtl_whstoretu": 0, "stock_unit": NO_UNIT})
        .groupBy("gl_cmp_key", "so_dtl_shpws", "so_rtdtl_whstoretu", "stock_unit")
        .agg(
            F.count("*").alias("line_count"),
            total("so_rtdtl_skuqty", QUANTITY_TOTAL_TYPE).alias("stock_quantity"),
            total("so_rtdtl_crmoamt").alias("credit_amount"),
        )
    )


def lot_return_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize return and customer counts, date range and net credit per production lot, across companies."""
    erp = open_extract(spark, source)
    returns = (
        _filter_lines_with_lot(erp[RETURN_LINES])
        .groupBy(*LOT_KEY, *RETURN_KEY)
        .agg(F.count("*").alias("lines"))
    )
    lot_stats = (
        with_return_header(erp, returns, "en_cust_key", "so_rthdr_rtdt")
        .groupBy(*LOT_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("return_count"),
            F.count_distinct("en_cust_key").alias("customer_count"),
            F.min("so_rthdr_rtdt").alias("first_return"),
            F.max("so_rthdr_rtdt").alias("last_return"),
        )
    )
    credits = (
        allocated_lines(erp, carry=LOT_KEY)
        .groupBy(*LOT_KEY)
        .agg(total(net_credit(), CENTS_TOTAL_TYPE).alias("net_credit"))
    )
    return lot_stats.join(credits, list(LOT_KEY), "left").fillna({"net_credit": 0})


def frequent_returned_lots(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find lots that appear on at least one in ``one_in`` return lines, an early indicator of a recall.

    A heavy-hitters pass yields at most ``2 * one_in`` candidates with no false negatives. Only the
    candidates are then counted, so the many rare lots are never shuffled and the counts are exact.
    """
    lot_lines = _filter_lines_with_lot(
        open_extract(spark, source)[RETURN_LINES]
    ).withColumn("lot_hash", F.xxhash64(*LOT_KEY))
    (candidate_hashes,) = lot_lines.freqItems(
        ["lot_hash"], support=0.5 / one_in
    ).first()
    return (
        lot_lines.filter(F.col("lot_hash").isin(candidate_hashes))
        .groupBy(*LOT_KEY)
        .agg(F.count("*").alias("estimated_lines"))
        .filter(
            F.col("estimated_lines") * one_in >= lot_lines.agg(F.count("*")).scalar()
        )
    )


def _filter_lines_with_lot(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("so_prod_key").isNotNull() & is_non_empty("in_lot_key"))
