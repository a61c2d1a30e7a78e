"""Reports on connected components of documents and of customers linked by return lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import total
from lotledger.operators.components import with_component
from lotledger.operators.joins import lookup_join
from lotledger.plans.adjustments import may_be_credit
from lotledger.plans.return_lines import (
    CUSTOMER_ROLES,
    LINE_TABLES,
    with_order_and_customers,
)
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    BRANCH_KEY,
    ORDER_LINE_KEY,
    RETURN_KEY,
    RETURN_LINES,
    SETTLING_MEMO_KEY,
)
from lotledger.sources.scratch import materialize


def settlement_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each credited return to the connected component of returns and memos that must be reconciled together."""
    lines = open_extract(spark, source)[RETURN_LINES].filter(
        may_be_credit() & F.col("ar_dbcrm_key").isNotNull()
    )
    return_memos = lines.groupBy(*RETURN_KEY, "ar_dbcrm_key").agg(
        F.sum("so_rtdtl_crmoamt").alias("credit")
    )
    # A memo is represented by its lowest return key, so only memos with multiple returns connect distinct nodes.
    memos = lines.groupBy(*SETTLING_MEMO_KEY).agg(
        F.min("so_rthdr_key").alias("first_return")
    )
    return_memos = materialize(
        lookup_join(return_memos, memos, SETTLING_MEMO_KEY, "inner"), "ties"
    )
    edges = return_memos.select(
        F.struct(*RETURN_KEY),
        F.struct(*BRANCH_KEY, F.col("first_return").alias("so_rthdr_key")),
    )

    returns = return_memos.groupBy(*RETURN_KEY).agg(
        F.count_if(F.col("so_rthdr_key") == F.col("first_return")).alias("memos"),
        F.sum("credit").alias("credit"),
    )
    members = materialize(
        with_component(
            returns.withColumn("node", F.struct(*RETURN_KEY)), "node", edges
        ),
        "members",
    )
    component_stats = members.groupBy("component").agg(
        F.min("so_rthdr_key").alias("group_return"),
        F.count("*").alias("group_returns"),
        F.sum("memos").alias("group_memos"),
        total("credit").alias("group_credit"),
    )
    return lookup_join(
        members.select("component", *RETURN_KEY),
        component_stats,
        ["component"],
        "inner",
    ).drop("component")


def customer_trading_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to the connected component of customers who pay, order or receive for one another."""
    erp = open_extract(spark, source)
    erp.open(*LINE_TABLES)
    customer_keys = F.array_distinct(
        F.sort_array(F.array_compact(F.array(*CUSTOMER_ROLES.values())))
    )
    sales = with_order_and_customers(
        erp, erp[RETURN_LINES].groupBy(*ORDER_LINE_KEY, "so_rthdr_key").count()
    )
    customer_sets = (
        sales.groupBy(*CUSTOMER_ROLES.values())
        .agg(F.sum("count").alias("lines"))
        .withColumn("parties", customer_keys)
    )
    # Link a line's customers (up to three) to the one with the lowest key, and count the line only for that customer.
    edges = customer_sets.select(
        F.explode("parties").alias("customer_key"),
        F.get("parties", 0).alias("lowest"),
        "lines",
    )
    edges = materialize(edges, "ties")

    line_count = total(
        F.when(F.col("customer_key") == F.col("lowest"), F.col("lines")), "long"
    )
    customers = edges.groupBy("customer_key").agg(line_count.alias("lines"))
    members = materialize(
        with_component(
            customers, "customer_key", edges.select("customer_key", "lowest")
        ),
        "members",
    )
    component_stats = members.groupBy("component").agg(
        F.min("customer_key").alias("group_key"),
        F.count("*").alias("group_customers"),
        F.sum("lines").alias("group_lines"),
    )
    return lookup_join(
        members.select("component", "customer_key"),
        component_stats,
        ["component"],
        "inner",
    ).drop("component")
