"""Reports on return settlement times and outstanding credit accruals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day
from lotledger.functions.money import AMOUNT_TOTAL_TYPE, total
from lotledger.operators.joins import lookup_join
from lotledger.plans.adjustments import may_be_credit
from lotledger.plans.credit_lines import select_credit_headers
from lotledger.plans.ledger import select_memo_postings
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    BRANCH_KEY,
    LEDGER,
    MEMO_KEY,
    RETURN_KEY,
    RETURN_LINES,
    SETTLING_MEMO_KEY,
)


def return_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize days from return to credit memo and to its first ledger entry, by branch and return month.

    A claim groups the lines of a dated return that share a memo, or that have no memo yet.
    """
    erp = open_extract(spark, source)
    first_entries = (
        select_memo_postings(erp[LEDGER], "gl_interface_crtdt")
        .groupBy(*MEMO_KEY)
        .agg(F.min(utc_day("gl_interface_crtdt")))
    )
    days_to_memo = F.datediff("credited_on", "returned_on")
    days_to_ledger = F.datediff("booked_on", "returned_on")
    claims = _build_claims(erp).filter("returned_on IS NOT NULL")
    return (
        lookup_join(
            claims,
            first_entries.toDF(*SETTLING_MEMO_KEY, "booked_on"),
            SETTLING_MEMO_KEY,
        )
        .groupBy(*BRANCH_KEY, F.trunc("returned_on", "month").alias("month"))
        .agg(
            F.count("*").alias("claims"),
            F.count(days_to_memo).alias("credited_claims"),
            F.count(days_to_ledger).alias("booked_claims"),
            F.avg(days_to_memo).alias("mean_days_to_memo"),
            F.max(days_to_memo).alias("max_days_to_memo"),
            F.avg(days_to_ledger).alias("mean_days_to_ledger"),
            F.max(days_to_ledger).alias("max_days_to_ledger"),
        )
    )


def return_accrual_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Roll forward outstanding return credit from opening to closing balance, per branch and month with activity.

    A credit accrues in the return month and is released in the memo month, but never before it
    accrues. Without a dated credit memo it remains outstanding. Returns without a date or header
    accrue in a null month that sorts first, so they are in the first dated month's opening balance.
    """
    accrual_month = F.trunc("returned_on", "month")
    release_month = F.when(
        F.col("credited_on").isNotNull(),
        F.greatest(accrual_month, F.trunc("credited_on", "month")),
    )
    claims = _build_claims(open_extract(spark, source)).withColumns(
        {"accrual": accrual_month, "release": release_month}
    )
    is_accrual = F.col("movement") == "accrual"
    monthly_totals = (
        claims.unpivot(
            [*BRANCH_KEY, "credit"], ["accrual", "release"], "movement", "month"
        )
        .filter(is_accrual | F.col("month").isNotNull())
        .groupBy(*BRANCH_KEY, "month")
        .agg(
            total(F.when(is_accrual, F.col("credit"))).alias("accrued"),
            total(F.when(~is_accrual, F.col("credit"))).alias("released"),
        )
    )
    net_change = F.col("accrued") - F.col("released")
    closing_balance = (
        F.sum(net_change)
        .over(Window.partitionBy(*BRANCH_KEY).orderBy("month"))
        .cast(AMOUNT_TOTAL_TYPE)
    )
    opening_balance = (closing_balance - net_change).cast(AMOUNT_TOTAL_TYPE)
    return monthly_totals.select(
        *BRANCH_KEY,
        "month",
        opening_balance.alias("opening_owed"),
        "accrued",
        "released",
        closing_balance.alias("closing_owed"),
    )


def _build_claims(erp: Extract) -> DataFrame:
    lines = erp[RETURN_LINES].filter(may_be_credit())
    claims = lines.groupBy(*RETURN_KEY, "ar_dbcrm_key").agg(
        F.sum("so_rtdtl_crmoamt").alias("credit")
    )
    memos = select_credit_headers(erp, "tran_date_key").withColumnRenamed(
        "in_brnch_key", "so_brnch_key"
    )
    date_columns = {
        "returned_on": utc_day("so_rthdr_rtdt"),
        "credited_on": utc_day("tran_date_key"),
    }
    return lookup_join(
        with_return_header(erp, claims, "so_rthdr_rtdt"), memos, SETTLING_MEMO_KEY
    ).withColumns(date_columns)
