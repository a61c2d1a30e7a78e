"""Reports that allocate additional amounts to return lines using the memo adjustment allocation rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import RECEIVABLES_PREFIX
from lotledger.functions.money import AMOUNT_TYPE, round_to_cents, total
from lotledger.functions.postings import net_amount
from lotledger.operators.allocation import allocate
from lotledger.operators.joins import lookup_join, anti_join
from lotledger.plans.adjustments import adjustment_total, is_credit, may_be_credit
from lotledger.plans.credit_lines import build_credit_lines
from lotledger.plans.ledger import select_memo_postings
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import (
    ADJUSTMENTS,
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
    SETTLING_DETAIL_KEY,
)
from lotledger.sources.scratch import materialize

_CREDIT_SORT_COLUMNS = ("so_rtdtl_crmoamt", "so_rthdr_key", "so_rtdtl_key")


def allocate_memo_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each credit memo's tax, freight and other charges across its credited return lines.

    A charge is a posting that is neither on a receivables account nor on a credit line's account.
    """
    erp = open_extract(spark, source)
    lines = build_credit_lines(erp)
    is_receivable = F.col("gl_acct_key").startswith(RECEIVABLES_PREFIX).eqNullSafe(True)
    postings = select_memo_postings(
        erp[LEDGER].filter(~is_receivable),
        *LEDGER_LINE_KEY,
        "gl_acct_key",
        net_amount().alias("net"),
    )
    unmatched = anti_join(postings, lines, MEMO_ACCOUNT_KEY).distinct()
    charges = unmatched.groupBy(*MEMO_KEY).agg(
        total("net", AMOUNT_TYPE).alias("memo_charge")
    )

    credited_lines = lines.filter("so_rtdtl_crmoamt IS NOT NULL").select(
        *MEMO_KEY, *_CREDIT_SORT_COLUMNS
    )
    charged_lines = materialize(
        lookup_join(credited_lines, charges, MEMO_KEY, "inner"), "charged-lines"
    )
    return allocate(
        charged_lines, MEMO_KEY, "memo_charge", "so_rtdtl_crmoamt", _CREDIT_SORT_COLUMNS
    ).select(
        *MEMO_KEY,
        "so_rthdr_key",
        "so_rtdtl_key",
        "so_rtdtl_crmoamt",
        "memo_charge",
        F.col("balanced_share").alias("allocated_charge"),
    )


def adjustment_kinds_by_lot(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate every adjustment type to its linked return lines, including types the reconciliation ignores."""
    erp = open_extract(spark, source)
    adjustment_key = [*SETTLING_DETAIL_KEY, "ar_dcmadj_keytyp"]
    adjustments = (
        erp[ADJUSTMENTS]
        .filter(is_credit() & F.col("ar_dcmadj_keytyp").isNotNull())
        .distinct()
    )
    totals = adjustments.groupBy(*adjustment_key).agg(adjustment_total())
    lines = erp[RETURN_LINES].filter(
        may_be_credit() & F.col("so_rtdtl_crmoamt").isNotNull()
    )
    lines = lines.select(
        *SETTLING_DETAIL_KEY,
        *_CREDIT_SORT_COLUMNS,
        round_to_cents("so_rtdtl_crmoamt").alias("rounded_credit"),
    )
    adjusted_lines = materialize(
        lookup_join(lines, totals, SETTLING_DETAIL_KEY, "inner"), "adjusted-lines"
    )
    return allocate(
        adjusted_lines,
        adjustment_key,
        "adjustment",
        "rounded_credit",
        _CREDIT_SORT_COLUMNS,
    ).select(
        *RETURN_LINE_KEY,
        "ar_dcmadj_keytyp",
        "ar_dbcrm_key",
        "ar_dbcrdtl_key",
        "adjustment",
        F.col("balanced_share").alias("allocated_adjustment"),
    )
