"""Audits that use only the ledger. Duplicate rows of a ledger line are counted once."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TOTAL_TYPE, zero_if_null, total
from lotledger.functions.postings import booked_amount, is_credit_memo, net_amount
from lotledger.operators.groups import Groups, apply_per_group
from lotledger.plans.ledger import select_memo_postings
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY, MEMO_ACCOUNT_KEY

SAMPLING_INTERVAL = Decimal(10_000)


def unbalanced_journals(spark: SparkSession, source: Source) -> DataFrame:
    """Return journals whose debits and credits differ by any amount. Unposted lines are included."""
    erp = open_extract(spark, source)
    lines = erp.once(
        LEDGER,
        "gl_tran_key",
        "gl_interface_dbamt",
        "gl_interface_cramt",
        "gl_interface_date",
    )
    return (
        lines.filter("gl_tran_key IS NOT NULL")
        .groupBy("gl_tran_key")
        .agg(
            F.count("*").alias("line_count"),
            total("gl_interface_dbamt").alias("debit_amount"),
            total("gl_interface_cramt").alias("credit_amount"),
            (total("gl_interface_dbamt") - total("gl_interface_cramt"))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("imbalance"),
            F.min("gl_interface_date").alias("first_date"),
        )
        .filter("imbalance <> 0")
    )


def ledger_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return ranges of missing sequence numbers within posting batches, a sign of an incomplete extract."""

    def with_previous_seqno(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.previous(groups.distinct(df), "gl_interface_seqno", "previous")

    line_keys = open_extract(spark, source)[LEDGER].select(*LEDGER_LINE_KEY)
    gap_start = F.col("previous") + 1
    gap_end = F.col("gl_interface_seqno") - 1
    return (
        apply_per_group(line_keys, ["gl_subpost_key"], with_previous_seqno)
        .filter(gap_start <= gap_end)
        .select(
            "gl_subpost_key",
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing_lines"),
        )
    )


def ledger_reversal_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Pair credit memo postings one-to-one with their reversals.

    Among postings with the same memo, account and amount, the k-th debit in entry order is paired with
    the k-th credit. Unpaired postings are omitted.
    """
    net = net_amount()
    ledger = open_extract(spark, source)[LEDGER].filter(
        F.col("gl_acct_key").isNotNull() & (net != 0)
    )
    sort_columns = ["gl_interface_crtdt", *LEDGER_LINE_KEY]
    postings = select_memo_postings(
        ledger,
        "gl_acct_key",
        F.abs(net).alias("amount"),
        (net > 0).alias("is_debit"),
        *sort_columns,
    )
    match_key = [*MEMO_ACCOUNT_KEY, "amount"]

    def with_row_number(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.number(groups.distinct(df), sort_columns, "turn")

    is_debit = F.col("is_debit")
    batch_key = F.col("gl_subpost_key")
    seqno = F.col("gl_interface_seqno")
    key_columns = {
        "debit_subpost_key": F.when(is_debit, batch_key),
        "debit_seqno": F.when(is_debit, seqno),
        "credit_subpost_key": F.when(~is_debit, batch_key),
        "credit_seqno": F.when(~is_debit, seqno),
    }
    return (
        apply_per_group(postings, [*match_key, "is_debit"], with_row_number)
        .groupBy(*match_key, "turn")
        .agg(
            F.count("*").alias("sides"),
            *(F.max(column).alias(name) for name, column in key_columns.items()),
        )
        .filter("sides = 2")
        .select(*key_columns, "gl_acct_key", "amount")
    )


def ledger_audit_sample(
    spark: SparkSession, source: Source, interval: Decimal = SAMPLING_INTERVAL
) -> DataFrame:
    """Return a deterministic monetary-unit sample of each company's credit memo postings.

    A posting is selected when the running total of absolute amounts, in key order, reaches or crosses
    a multiple of ``interval``. A posting at least as large as the interval is therefore always selected.
    """
    absolute_amount = F.abs(zero_if_null(booked_amount())).alias("absolute_amount")
    postings = (
        open_extract(spark, source)[LEDGER]
        .filter(is_credit_memo())
        .select(*LEDGER_LINE_KEY, "gl_cmp_key", absolute_amount)
    )

    def with_running_total(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.running_sum(
            groups.distinct(df), LEDGER_LINE_KEY, F.col("absolute_amount"), "end"
        )

    running_total = F.col("end").cast(AMOUNT_TOTAL_TYPE)
    previous_total = running_total - F.col("absolute_amount")
    hits = F.call_function("div", running_total, F.lit(interval)) - F.call_function(
        "div", previous_total, F.lit(interval)
    )
    return (
        apply_per_group(postings, ["gl_cmp_key"], with_running_total)
        .select(
            *postings.columns,
            running_total.alias("cumulative_amount"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )
