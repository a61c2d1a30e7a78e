"""Enrich return lines with header, order and customer site attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import stock_unit
from lotledger.operators.joins import flag_match, lookup_join
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    MEMO_KEY,
    ORDER_KEY,
    ORDER_HEADERS,
    ORDER_LINE_KEY,
    ORDER_LINES,
    RETURN_KEY,
    RETURN_HEADERS,
    RETURN_LINE_KEY,
    RETURN_LINES,
    SITES,
    reorder_key_for_sort,
)

LINE_TABLES = (RETURN_LINES, RETURN_HEADERS, ORDER_LINES, ORDER_HEADERS, SITES)

# Output aliases for return line columns.
LINE_COLUMN_ALIASES = {
    "so_dtl_sltyp": "sales_type_code",
    "so_rtdtl_rmaqty": "return_order_quantity",
    "so_rtdtl_rmauom": "order_uom_code",
    "so_rtdtl_skuqty": "return_stock_order_quantity",
    "so_rtdtl_skuuom": "order_stock_uom_code",
    "so_rtdtl_rtfllqty": "return_order_fill_quantity",
    "en_uom_filluom": "order_fill_uom_code",
}

# The customer id column for each customer role.
CUSTOMER_ROLES = {
    "billing": "billing_customer_code",
    "ordering": "ordering_customer_id",
    "receiving": "receiving_customer_id",
}

ORDER_ATTRIBUTES = ("so_dtl_shpws", "sales_order_number", "sales_order_detail_sequence")


def return_line_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each return line with its quantities, units, order, warehouses and three customers.

    Unmatched foreign keys produce nulls; no return line is dropped.
    """
    return enrich_return_lines(open_extract(spark, source))


def enrich_return_lines(erp: Extract, *extra_columns: str) -> DataFrame:
    """Compute `return_line_attributes` from an open extract, passing through any extra return line columns."""
    erp.open(*LINE_TABLES)
    return (
        with_order_and_customers(erp, erp[RETURN_LINES])
        .withColumn("so_rtdtl_skuuom", stock_unit("so_rtdtl_skuuom", "in_prod_uom"))
        .withColumnsRenamed(LINE_COLUMN_ALIASES)
        .select(
            *RETURN_LINE_KEY,
            "so_resn_code",
            "so_rtdtl_whstoretu",
            *LINE_COLUMN_ALIASES.values(),
            *CUSTOMER_ROLES.values(),
            *ORDER_ATTRIBUTES,
            *extra_columns,
        )
    )


def with_order_and_customers(erp: Extract, df: DataFrame) -> DataFrame:
    """Add the `ORDER_ATTRIBUTES`, `CUSTOMER_ROLES` and ``has_header`` to rows that reference a return and an order line.

    ``df`` is wide, so returns and orders are enriched with their customers first and then joined to it once each.
    Orders far outnumber returns, so only the orders referenced by ``df`` are enriched.
    """
    headers = erp.once(RETURN_HEADERS, "ar_bill_key").withColumn(
        "has_header", F.lit(True)
    )
    headers = _with_site_customer(
        erp, headers, "BILL", "ar_bill_key", "billing_customer_code"
    )
    # An order has few lines regardless of its return volume, so both joins share one shuffle of the order lines.
    order_key = list(reorder_key_for_sort(ORDER_KEY))
    order_lines = erp[ORDER_LINES].join(
        df.select(*order_key).distinct(), order_key, "left_semi"
    )
    # An order header is matched only if the referenced order line exists.
    order_headers = erp[ORDER_HEADERS].selectExpr(
        *order_key, "true AS has_order", "en_cust_key AS ordering_customer_id"
    )
    order_lines = order_lines.join(order_headers, order_key, "left").fillna(
        {"has_order": False}
    )
    order_lines = _with_site_customer(
        erp, order_lines, "SHIP", "ar_ship_key", "receiving_customer_id"
    )
    order_number_columns = {
        "sales_order_detail_sequence": F.when(
            F.col("has_order").isNotNull(), F.col("so_dtl_key")
        ),
        "sales_order_number": F.when(F.col("has_order"), F.col("so_hdr_key")),
    }
    return (
        lookup_join(lookup_join(df, headers, RETURN_KEY), order_lines, ORDER_LINE_KEY)
        .withColumns(order_number_columns)
        .drop("has_order")
    )


def with_return_header(erp: Extract, df: DataFrame, *columns: str) -> DataFrame:
    """Add columns from each row's return header; they are null if the header is missing."""
    return lookup_join(df, erp.once(RETURN_HEADERS, *columns), RETURN_KEY)


def with_return_date(erp: Extract, returns: DataFrame) -> DataFrame:
    """Add ``so_rthdr_rtdt`` to rows grouped by return. There is no key skew, so the join reuses both shuffles."""
    dates = (
        erp[RETURN_HEADERS]
        .groupBy(*RETURN_KEY)
        .agg(F.max("so_rthdr_rtdt").alias("so_rthdr_rtdt"))
    )
    return returns.join(dates, list(RETURN_KEY), "left")


def with_header_flag(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``has_header`` to return lines; ``headers`` must have one row per return."""
    return flag_match(lines, headers, RETURN_KEY, "has_header")


def filter_settled_lines(lines: DataFrame) -> DataFrame:
    """Keep the return lines that reference a memo, and rename the branch column to match the receivables tables."""
    return lines.filter("ar_dbcrm_key IS NOT NULL").withColumnRenamed(
        "so_brnch_key", "in_brnch_key"
    )


def get_settled_lines(erp: Extract) -> DataFrame:
    """Apply `filter_settled_lines` to all return lines in the extract."""
    return filter_settled_lines(erp[RETURN_LINES])


def count_returns_per_memo(erp: Extract) -> DataFrame:
    """Count the distinct returns that reference each memo number, regardless of memo type, as ``return_count``."""
    return (
        get_settled_lines(erp)
        .groupBy(*MEMO_KEY)
        .agg(F.count_distinct("so_rthdr_key").alias("return_count"))
    )


def _with_site_customer(
    erp: Extract, df: DataFrame, role: str, site_column: str, output_column: str
) -> DataFrame:
    # Include the role in the join key so the lookups for both roles reuse one shuffle of the sites table.
    join_key = F.struct("en_site_key", "site_role").alias("site")
    keyed = df.withColumn(
        "site",
        F.struct(
            F.col(site_column).alias("en_site_key"), F.lit(role).alias("site_role")
        ),
    )
    joined = lookup_join(
        keyed,
        erp[SITES].select(join_key, F.col("en_cust_key").alias("site_customer")),
        ["site"],
    )
    return joined.withColumnRenamed("site_customer", output_column).drop("site")
