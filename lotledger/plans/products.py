"""Look up products and derive the revenue accounts to which their returns are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.codes import account_mask, material_id, revenue_account
from lotledger.operators.joins import lookup_join, union_by_name, semi_join
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ACCOUNT_MASKS,
    BRANCH_PRODUCT_KEY,
    MEMO_DETAILS,
    PRODUCT_KEY,
    PRODUCTS,
    RETURN_LINE_KEY,
    RETURN_LINES,
)

SALES_TYPE_CODE_LIST = "SLTYP"


def derive_gl_account(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the revenue account of every return line, credited or not, whose product is listed by its branch."""
    erp = open_extract(spark, source)
    lines = lookup_join(
        erp[RETURN_LINES], get_product_account_masks(erp), BRANCH_PRODUCT_KEY, "inner"
    )
    return with_account(erp, lines).select(
        *RETURN_LINE_KEY, "so_prod_key", "gl_acct_key"
    )


def memo_product_materials(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that appear on any memo, with their material id."""
    material = material_id("en_item_key", "im_pack_key").alias("material_id")
    products = get_memo_products(open_extract(spark, source))
    return products.select(*PRODUCT_KEY, "so_prod_desc", "so_prod_shipf", material)


def get_memo_products(erp: Extract) -> DataFrame:
    """Return the distinct products referenced by any memo detail."""
    return semi_join(erp[PRODUCTS].distinct(), erp[MEMO_DETAILS], PRODUCT_KEY)


def get_product_account_masks(erp: Extract) -> DataFrame:
    """Return the ``account_mask`` of each product listed by both its company and its branch."""
    products = erp[PRODUCTS].select(
        *PRODUCT_KEY, "so_prod_shipf", F.lit(True).alias("is_listed")
    )
    # After deduplication a product has one master row plus one per branch, so the window needs no skew handling.
    product_attributes = {
        name: F.max(name).over(Window.partitionBy(*PRODUCT_KEY))
        for name in ("so_prod_shipf", "is_listed")
    }
    listed_products = (
        union_by_name([erp[ACCOUNT_MASKS], products])
        .distinct()
        .withColumns(product_attributes)
    )
    listed_products = listed_products.filter("is_listed AND so_brnch_key IS NOT NULL")
    mask = account_mask("so_prod_shipf", "so_brprd_sales", "so_brprd_serv")
    return listed_products.select(*BRANCH_PRODUCT_KEY, mask.alias("account_mask"))


def with_account(erp: Extract, df: DataFrame) -> DataFrame:
    """Replace ``account_mask`` and ``so_dtl_sltyp`` with the ``gl_acct_key`` derived from them."""
    sales_types = erp.codes.filter(F.col("code_list") == SALES_TYPE_CODE_LIST)
    ledger_ids = sales_types.select(
        F.col("code_key").alias("so_dtl_sltyp"), "en_sltyp_glid"
    )
    return (
        df.join(ledger_ids, "so_dtl_sltyp", "left")
        .withColumn("gl_acct_key", revenue_account("account_mask", "en_sltyp_glid"))
        .drop("account_mask", "so_dtl_sltyp", "en_sltyp_glid")
    )
