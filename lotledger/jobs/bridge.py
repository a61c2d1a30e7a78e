"""Month-end bridge that reconciles return credits granted with those booked in the ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_month
from lotledger.functions.money import (
    AMOUNT_TOTAL_TYPE,
    CENTS_TOTAL_TYPE,
    zero_if_null,
    total,
)
from lotledger.functions.postings import net_amount
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.plans.allocation import allocated_lines, net_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.ledger import select_memo_postings
from lotledger.plans.matching import DEFAULT_RULES
from lotledger.sources import scratch
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
)
from lotledger.sources.target import Target

BRIDGE_TABLE = "credit_bridge"
ITEMS_TABLE = "credit_bridge_items"

NOT_BOOKED, SMALL_GAPS, LARGE_GAPS = GAP_KINDS = (
    "not_booked",
    "small_gaps",
    "large_gaps",
)

_BRANCH_KEY = ("gl_cmp_key", "in_brnch_key")


def month_end_credit_bridge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tolerance: Decimal = DEFAULT_RULES.tolerance,
) -> DataFrame:
    """Write and return the bridge from memo credits to the net ledger amount, per branch and month.

    ``ledger_net`` equals ``memo_credit`` plus the three gap categories, plus this month's postings for
    other months' memos (``moved_in``), minus other months' postings for this month's memos (``moved_out``).
    Undated memos and postings have a null month. The underlying items are also written.
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    with scratch.scope(spark):
        items_df = target_tables.write(
            ITEMS_TABLE, _build_bridge_items(extract, tolerance)
        )

    postings_df = items_df.select(*_BRANCH_KEY, "month", F.inline("postings"))
    cross_month_net = F.when(
        ~F.col("booked_in").eqNullSafe(F.col("month")), F.col("net")
    )
    gap_cols = (
        F.when(F.col("gap_kind") == gap_kind, F.col("gap")).alias(gap_kind)
        for gap_kind in GAP_KINDS
    )
    component_dfs = [
        items_df.select(*_BRANCH_KEY, "month", "credit", *gap_cols),
        postings_df.select(*_BRANCH_KEY, "month", cross_month_net.alias("moved_out")),
        postings_df.select(
            *_BRANCH_KEY,
            F.col("booked_in").alias("month"),
            cross_month_net.alias("moved_in"),
            "net",
        ),
    ]
    bridge_df = union_by_name(component_dfs).groupBy(*_BRANCH_KEY, "month")
    bridge_df = bridge_df.agg(
        total("credit", CENTS_TOTAL_TYPE).alias("memo_credit"),
        *(
            total(column).alias(column)
            for column in (*GAP_KINDS, "moved_out", "moved_in")
        ),
        total("net").alias("ledger_net"),
    )
    return target_tables.write(BRIDGE_TABLE, bridge_df)


def _build_bridge_items(extract: Extract, tolerance: Decimal) -> DataFrame:
    """Build one row per memo and account with its month, credit, gap, gap category and monthly net ``postings``."""
    credits_df = (
        allocated_lines(extract)
        .groupBy(*MEMO_ACCOUNT_KEY)
        .agg(total(net_credit(), CENTS_TOTAL_TYPE).alias("credit"))
    )
    posting_month = utc_month("gl_interface_date").alias("booked_in")
    booked_df = (
        select_memo_postings(
            extract[LEDGER],
            *LEDGER_LINE_KEY,
            "gl_acct_key",
            posting_month,
            net_amount().alias("net"),
        )
        .distinct()
        .groupBy(*MEMO_ACCOUNT_KEY, "booked_in")
        .agg(total("net").alias("net"))
        .groupBy(*MEMO_ACCOUNT_KEY)
        .agg(
            total("net").alias("booked"),
            F.sort_array(F.collect_list(F.struct("booked_in", "net"))).alias(
                "postings"
            ),
        )
    )
    gap = (zero_if_null("booked") - F.col("credit")).cast(AMOUNT_TOTAL_TYPE)
    gap_kind = (
        F.when(F.col("booked").isNull(), NOT_BOOKED)
        .when(F.abs(gap) < F.abs("booked") * tolerance, SMALL_GAPS)
        .otherwise(LARGE_GAPS)
    )
    items_df = lookup_join(
        credits_df.join(booked_df, list(MEMO_ACCOUNT_KEY), "left"),
        select_credit_headers(extract, "tran_date_key"),
        MEMO_KEY,
    )
    memo_month = utc_month("tran_date_key").alias("month")
    return items_df.select(
        *MEMO_ACCOUNT_KEY,
        memo_month,
        "credit",
        gap.alias("gap"),
        gap_kind.alias("gap_kind"),
        "postings",
    )
