"""Reports on returns by customer. An unknown customer is reported as customer 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TOTAL_TYPE, zero_if_null, total
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.return_lines import CUSTOMER_ROLES, enrich_return_lines
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    ORDER_KEY,
    ORDER_HEADERS,
    ORDER_LINE_KEY,
    ORDER_LINES,
    RETURN_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
)


def customer_role_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate net return credits by customer and role (billing, ordering, receiving) across companies."""
    erp = open_extract(spark, source)
    credited_lines = allocated_lines(erp).withColumnRenamed(
        "in_brnch_key", "so_brnch_key"
    )
    role_columns = (
        zero_if_null(column).alias(role) for role, column in CUSTOMER_ROLES.items()
    )
    lines = credited_lines.join(
        enrich_return_lines(erp).select(*RETURN_LINE_KEY, *role_columns),
        list(RETURN_LINE_KEY),
    )
    return (
        lines.withColumn("net", net_credit())
        .unpivot([*RETURN_KEY, "net"], list(CUSTOMER_ROLES), "role", "customer_key")
        .groupBy("role", "customer_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(*RETURN_KEY).alias("return_count"),
            total("net", CENTS_TOTAL_TYPE).alias("net_credit"),
        )
    )


def customer_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each customer's order lines that were returned, and their total credit."""
    erp = open_extract(spark, source)
    returned_lines = (
        erp[RETURN_LINES]
        .groupBy(*ORDER_LINE_KEY)
        .agg(total("so_rtdtl_crmoamt").alias("credit"))
    )
    order_totals = (
        erp[ORDER_LINES]
        .join(returned_lines, list(ORDER_LINE_KEY), "left")
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("ordered"),
            F.count("credit").alias("returned"),
            F.sum("credit").alias("credit"),
        )
    )
    return (
        order_totals.join(erp[ORDER_HEADERS], list(ORDER_KEY), "left")
        .groupBy("gl_cmp_key", zero_if_null("en_cust_key").alias("customer_key"))
        .agg(
            F.sum("ordered").alias("order_lines"),
            F.sum("returned").alias("returned_lines"),
            (F.sum("returned") / F.sum("ordered")).alias("return_rate"),
            total("credit").alias("credit_amount"),
        )
    )
