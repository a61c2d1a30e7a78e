"""Streaming jobs over the ledger feed.

The feed contains duplicate, late and undated rows, so no watermark can tell when a line is final.
The streams instead deduplicate by tracking the key of every line that they have processed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day
from lotledger.functions.money import AMOUNT_TOTAL_TYPE, zero_if_null
from lotledger.functions.postings import is_credit_memo, is_posted
from lotledger.plans.ledger import ENTRY_KEY, enrich_entries, entry_fields
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.transactions import Reconciler, has_amount, is_reconcilable
from lotledger.sources import scratch
from lotledger.sources.batches import AppendTable, AggregateTable
from lotledger.sources.extract import Source
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY
from lotledger.streaming.runner import AVAILABLE_NOW, Pace, StreamingJob


def stream_ledger_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the ledger feed into a table of enriched entries, writing each ledger line exactly once."""
    job = StreamingJob(spark, "streamed_entries", source, target, pace)
    table = AppendTable(job.target, job.name)
    entries_df = job.feed(LEDGER, lambda ledger_df: ledger_df.select(*entry_fields()))
    codes_df = job.erp.codes
    job.run_once_per_key(
        entries_df,
        ENTRY_KEY,
        lambda batch_df, batch_id: table.append(
            enrich_entries(batch_df, codes_df), batch_id
        ),
    )
    return table.read()


def stream_return_accounting_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each incoming ledger line once against a snapshot of the returns taken at startup."""
    job = StreamingJob(spark, "streamed_transactions", source, target, pace)
    table = AppendTable(job.target, job.name)
    reconcilable_df = job.feed(
        LEDGER, lambda ledger_df: ledger_df.filter(is_reconcilable() & has_amount())
    )

    with scratch.scope(spark):
        reconciler = Reconciler.of(job.erp, rules).stored()

        def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(reconciler.transactions(batch_df), batch_id)

        job.run_once_per_key(
            reconcilable_df, LEDGER_LINE_KEY, reconcile_batch, wide=True
        )
    return table.read()


def stream_daily_account_totals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain totals of credit memo postings per account and accounting day, including late entries."""
    job = StreamingJob(spark, "daily_account_totals", source, target, pace)
    metrics = {
        "line_count": F.lit(1).cast("long"),
        "unposted_lines": (~is_posted()).cast("long"),
        **debit_credit_columns(),
    }
    group_key = ["gl_cmp_key", "gl_acct_key", "day"]
    table = AggregateTable(
        job.target, job.name, group_key, dict.fromkeys(metrics, F.sum)
    )

    def select_postings(ledger_df: DataFrame) -> DataFrame:
        postings_df = ledger_df.filter(is_credit_memo()).withColumns(
            {"day": utc_day("gl_interface_date"), **metrics}
        )
        return postings_df.select(*LEDGER_LINE_KEY, *group_key, *metrics)

    job.run_once_per_key(
        job.feed(LEDGER, select_postings), LEDGER_LINE_KEY, table.append
    )
    return table.read()


def debit_credit_columns() -> dict[str, Column]:
    """Return ``debit_amount`` and ``credit_amount`` expressions, with nulls as zero and cast for summing."""
    source_cols = {
        "debit_amount": "gl_interface_dbamt",
        "credit_amount": "gl_interface_cramt",
    }
    return {
        name: zero_if_null(source_col).cast(AMOUNT_TOTAL_TYPE)
        for name, source_col in source_cols.items()
    }
