"""Build credit lines: return lines joined to the credit memo detail or product that settles them.

A tied line references a memo detail and shares that detail's adjustment (type 2). An untied line references
only the memo and shares the adjustment of all the memo's details for its product (type 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE, round_to_cents, total
from lotledger.operators.groups import with_row_number
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.plans.adjustments import adjusted_details, is_credit
from lotledger.plans.products import get_product_account_masks, with_account
from lotledger.plans.return_lines import filter_settled_lines, with_header_flag
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ACCOUNT_MASKS,
    ADJUSTMENTS,
    CODES,
    MEMO_KEY,
    MEMO_DETAIL_KEY,
    MEMO_DETAILS,
    MEMO_HEADERS,
    MEMO_PRODUCT_KEY,
    PRODUCTS,
    RETURN_HEADERS,
    RETURN_LINE_KEY,
    RETURN_LINES,
)
from lotledger.sources.scratch import materialize

CREDIT_TABLES = (
    MEMO_HEADERS,
    MEMO_DETAILS,
    ADJUSTMENTS,
    RETURN_LINES,
    RETURN_HEADERS,
    ACCOUNT_MASKS,
    PRODUCTS,
    CODES,
)

UNTIED, TIED = 1, 2

# Grouping key for credit lines that share an adjustment, and their sort order (ascending by credit).
CREDIT_GROUP_KEY = (*MEMO_DETAIL_KEY, "product_key")
CREDIT_SORT_COLUMNS = ("unrounded_credit", "so_rthdr_key", "so_rtdtl_key")

# Output aliases for a memo detail's quantity and unit columns.
MEMO_QUANTITIES = {
    "ar_dbcrm_skuqty": "memo_stock_quantity",
    "ar_dbcrm_skuuom": "memo_stock_uom_code",
    "ar_dbcrm_afill": "memo_fill_quantity",
    "en_uom_afill": "memo_fill_uom_code",
}

CREDIT_LINE_COLUMNS = (
    "type",
    *CREDIT_GROUP_KEY,
    "so_rthdr_key",
    "so_rtdtl_key",
    "gl_acct_key",
    "so_rtdtl_crmoamt",
    "adjustment",
    *MEMO_QUANTITIES.values(),
)

# Return line columns required for the join to memo details.
PAIRING_COLUMNS = (
    *RETURN_LINE_KEY,
    "ar_dbcrm_key",
    "ar_dbcrdtl_key",
    "so_prod_key",
    "so_dtl_sltyp",
    "so_rtdtl_crmoamt",
)


def memo_with_rma_tie(spark: SparkSession, source: Source) -> DataFrame:
    """Join credit memo details to their tied return lines, numbered by credit within each detail."""
    return _number_credit_lines(open_extract(spark, source), TIED)


def memo_without_rma_tie(spark: SparkSession, source: Source) -> DataFrame:
    """Join credit memo products to their untied return lines, numbered by credit within each product.

    A memo with any untied line contributes all its products; a product with no matching untied line
    appears once, with null return line columns.
    """
    return _number_credit_lines(open_extract(spark, source), UNTIED).drop(
        "ar_dbcrdtl_key", *MEMO_QUANTITIES.values()
    )


def build_credit_lines(erp: Extract, carry: Sequence[str] = ()) -> DataFrame:
    """Build and materialize all credit lines, passing through the return line columns in ``carry``."""
    return materialize(_get_credit_lines_by_type(erp, carry), "credit-lines")


def select_credit_headers(erp: Extract, *columns: str) -> DataFrame:
    """Select the key and the given columns of every credit memo header."""
    return erp[MEMO_HEADERS].filter(is_credit()).select(*MEMO_KEY, *columns)


def get_listed_product_details(erp: Extract) -> DataFrame:
    """Return credit memo details for products listed by their company and branch, with adjustment and account mask."""
    erp.open(*CREDIT_TABLES)
    masks = get_product_account_masks(erp).withColumnsRenamed(
        {"so_brnch_key": "in_brnch_key", "so_prod_key": "product_key"}
    )
    return (
        lookup_join(
            adjusted_details(erp),
            masks,
            ["gl_cmp_key", "in_brnch_key", "product_key"],
            "inner",
        )
        .select(*CREDIT_GROUP_KEY, "account_mask", "adjustment", *MEMO_QUANTITIES)
        .withColumnsRenamed(MEMO_QUANTITIES)
    )


def get_settling_details(
    details: DataFrame, headers: DataFrame, return_lines: DataFrame
) -> DataFrame:
    """Filter `get_listed_product_details` rows to memos that are in ``headers`` and referenced by a return line.

    Adds ``has_untied`` (whether the memo has untied lines) and ``return_count`` (distinct returns referencing it).
    """
    lines = filter_settled_lines(return_lines).select(
        *MEMO_KEY, "so_rthdr_key", F.isnull("ar_dbcrdtl_key").alias("is_untied")
    )
    memos = union_by_name(
        [lines, headers.select(*MEMO_KEY, F.lit(True).alias("is_header"))]
    ).groupBy(*MEMO_KEY)
    memos = memos.agg(
        F.max("is_header").alias("is_credit"),
        F.max("is_untied").alias("has_untied"),
        F.count_distinct("so_rthdr_key").alias("return_count"),
    )
    referenced_memos = memos.filter("is_credit AND return_count > 0").drop("is_credit")
    return lookup_join(details, referenced_memos, MEMO_KEY, "inner")


def join_lines_to_details(
    erp: Extract, return_lines: DataFrame, details: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Build credit lines by joining return lines, which must include ``has_header``, to `get_settling_details` rows.

    ``details`` is read for both tied and untied lines, so it should be materialized.
    """
    line_exprs = (
        "so_dtl_sltyp",
        "so_prod_key AS product_key",
        "so_rtdtl_crmoamt AS unrounded_credit",
        "has_header",
    )
    lines = filter_settled_lines(return_lines).selectExpr(
        *MEMO_DETAIL_KEY, "so_rthdr_key", "so_rtdtl_key", *line_exprs, *carry
    )
    products = _get_untied_products(details, lines).withColumn("type", F.lit(UNTIED))

    # The join key is the detail number for tied lines and the product key for untied lines, so one join handles both.
    is_tied = F.col("ar_dbcrdtl_key").isNotNull()
    join_key_exprs = {
        "type": F.when(is_tied, TIED).otherwise(UNTIED),
        "tie": F.coalesce("ar_dbcrdtl_key", "product_key"),
    }
    keyed_lines = (
        lines.filter(~is_tied | F.col("has_header"))
        .withColumns(join_key_exprs)
        .drop("ar_dbcrdtl_key", "product_key")
    )
    matched = lookup_join(
        keyed_lines,
        union_by_name([details, products.filter("is_returned")]).withColumns(
            join_key_exprs
        ),
        [*MEMO_KEY, *join_key_exprs],
        "inner",
    )
    # An outer join would also keep the unmatched products, but Spark cannot split a skewed key on its nullable side.
    combined = union_by_name([matched, products.filter("NOT is_returned")]).drop(
        "tie", "has_header", "has_untied", "is_returned"
    )
    return with_account(erp, combined).withColumn(
        "so_rtdtl_crmoamt", round_to_cents("unrounded_credit")
    )


def _get_untied_products(details: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the products of memos with untied lines; ``is_returned`` flags those that match an untied line."""
    returned_products = lines.filter("ar_dbcrdtl_key IS NULL").select(*MEMO_PRODUCT_KEY)
    # Apply the join's implied not-null filter explicitly so both consumers of the result reuse one shuffle.
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in MEMO_PRODUCT_KEY)
    combined = union_by_name([details.filter("has_untied"), returned_products]).filter(
        keys_not_null
    )
    products = combined.groupBy(*MEMO_PRODUCT_KEY).agg(
        total("adjustment", AMOUNT_TYPE).alias("adjustment"),
        F.max("account_mask").alias("account_mask"),
        F.max("return_count").alias("return_count"),
        F.max(F.isnull("return_count")).alias("is_returned"),
    )
    return products.filter("return_count IS NOT NULL")


def _get_credit_lines_by_type(
    erp: Extract, carry: Sequence[str] = (), only_type: int | None = None
) -> DataFrame:
    details = get_settling_details(
        get_listed_product_details(erp), select_credit_headers(erp), erp[RETURN_LINES]
    )
    lines = with_header_flag(erp[RETURN_LINES], erp.once(RETURN_HEADERS))
    if only_type is None:
        return join_lines_to_details(erp, lines, materialize(details, "details"), carry)
    return join_lines_to_details(erp, lines, details, carry).filter(
        F.col("type") == only_type
    )


def _number_credit_lines(erp: Extract, line_type: int) -> DataFrame:
    lines = materialize(
        _get_credit_lines_by_type(erp, only_type=line_type), "credit-lines"
    )
    numbered = with_row_number(
        lines, CREDIT_GROUP_KEY, CREDIT_SORT_COLUMNS, "row_count"
    )
    return numbered.select(*CREDIT_LINE_COLUMNS, F.col("row_count").cast("int"))
