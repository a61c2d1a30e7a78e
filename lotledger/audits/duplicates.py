"""Detect duplicate credit memo postings that were never reversed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import RECEIVABLES_PREFIX
from lotledger.functions.money import total
from lotledger.functions.postings import net_amount
from lotledger.operators.groups import Groups, apply_per_group
from lotledger.plans.ledger import select_memo_postings
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    LEDGER,
    LEDGER_LINE_KEY,
    LEDGER_SUPPLEMENT,
    MEMO_KEY,
)
from lotledger.sources.scratch import materialize

_POSTING_SORT_COLUMNS = ("entered_at", "gl_tran_key")


def duplicate_memo_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return journals that duplicate a credit memo's receivables posting, each with the original posting.

    Among a memo's postings with the same absolute amount, the k-th entered offsets the k-th of the opposite
    sign. The first unreversed one is the original, so a post, reverse, repost sequence is not reported. The
    reconciliation misses these duplicates because it tests each ledger line independently, and both pass.
    """
    is_positive = F.col("amount") > 0
    positive_count = F.col("positives")
    negative_count = F.col("negatives")
    rank_within_sign = F.when(is_positive, F.col("positives_so_far")).otherwise(
        F.col("negatives_so_far")
    )
    unreversed_rank = rank_within_sign - F.least(positive_count, negative_count)

    def with_original(postings: DataFrame, groups: Groups) -> DataFrame:
        postings = groups.running_sum(
            postings,
            _POSTING_SORT_COLUMNS,
            is_positive.cast("long"),
            "positives_so_far",
        )
        postings = groups.running_sum(
            postings,
            _POSTING_SORT_COLUMNS,
            (~is_positive).cast("long"),
            "negatives_so_far",
        )
        postings = groups.totals(
            postings,
            positives=F.count_if(is_positive),
            negatives=F.count_if(~is_positive),
        )
        return groups.totals(
            postings,
            original=F.max(
                F.when(unreversed_rank == 1, F.struct(*_POSTING_SORT_COLUMNS))
            ),
        )

    postings = materialize(
        _receivable_credits_by_journal(open_extract(spark, source)).withColumn(
            "size", F.abs("amount")
        ),
        "bookings",
    )
    return (
        apply_per_group(postings, [*MEMO_KEY, "size"], with_original)
        .filter(unreversed_rank > 1)
        .select(
            *MEMO_KEY,
            "gl_tran_key",
            "amount",
            "entered_at",
            F.col("original.gl_tran_key").alias("original_tran_key"),
            F.col("original.entered_at").alias("original_entered_at"),
        )
    )


def _receivable_credits_by_journal(erp: Extract) -> DataFrame:
    """Sum receivables credits by memo and journal over both ledger extracts, preferring the main one on key conflicts."""

    def select_receivables(ledger: DataFrame) -> DataFrame:
        lines = ledger.filter(
            F.col("gl_acct_key").startswith(RECEIVABLES_PREFIX)
            & F.col("gl_tran_key").isNotNull()
        )
        return select_memo_postings(
            lines,
            *LEDGER_LINE_KEY,
            "gl_tran_key",
            "gl_interface_crtdt",
            (-net_amount()).alias("credited"),
        )

    supplement_only = (
        select_receivables(erp[LEDGER_SUPPLEMENT])
        .distinct()
        .join(erp.once(LEDGER), list(LEDGER_LINE_KEY), "left_anti")
    )
    return (
        select_receivables(erp[LEDGER])
        .distinct()
        .unionByName(supplement_only)
        .groupBy(*MEMO_KEY, "gl_tran_key")
        .agg(
            total("credited").alias("amount"),
            F.min("gl_interface_crtdt").alias("entered_at"),
        )
        .filter("amount <> 0")
    )
