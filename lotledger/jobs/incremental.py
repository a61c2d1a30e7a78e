"""Incremental loads that upsert newly entered ledger rows into the transaction table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import timestamp_literal
from lotledger.functions.postings import is_credit_memo
from lotledger.plans.ledger import ENTRY_KEY
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.scope import scope_to_postings
from lotledger.plans.transactions import Reconciler, is_reconcilable
from lotledger.sources import scratch
from lotledger.sources.batches import AppendTable, UpsertTable
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY
from lotledger.sources.target import Target

MAINTAINED_TABLE = "maintained_transactions"


@dataclass(frozen=True)
class Load:
    """A half-open interval ``[start, end)`` that selects ledger rows by entry time, not accounting date.

    Rows with a null entry time are included only in windows without a start.
    """

    start: datetime | None = None
    end: datetime | None = None

    def of(self, ledger_df: DataFrame) -> DataFrame:
        """Filter the ledger to the rows in this window."""
        return ledger_df.filter(self.covers(F.col("gl_interface_crtdt")))

    def covers(self, entered_at: Column) -> Column:
        """Check whether an entry timestamp falls within this window."""
        in_window = F.lit(True)
        if self.start is not None:
            in_window &= entered_at >= timestamp_literal(self.start)
        if self.end is not None:
            in_window &= entered_at.isNull() | (
                entered_at < timestamp_literal(self.end)
            )
        return in_window


FULL_LOAD = Load()

# The catch-up load overlaps the initial load by one month so that no entries are missed.
HISTORICAL_LOAD = Load(end=datetime(2016, 4, 1, tzinfo=timezone.utc))
CATCH_UP_LOAD = Load(start=datetime(2016, 3, 1, tzinfo=timezone.utc))


def transactions_incremental_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_windows: Sequence[Load] = (HISTORICAL_LOAD, CATCH_UP_LOAD, CATCH_UP_LOAD),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge a sequence of load windows as `merge_load` does, reusing one allocation of all returns.

    The default windows cover the whole ledger and repeat the catch-up load, which must be idempotent.
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    with scratch.scope(spark):
        reconciler = Reconciler.of(extract, rules).stored(by_key=False)
        for load_window in load_windows:
            _upsert_transactions(
                target_tables, reconciler, load_window.of(extract[LEDGER])
            )
    return maintained_table(target_tables).read()


def merge_load(
    spark: SparkSession,
    source: Source,
    target: str,
    load_window: Load,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert one load window into the target's `maintained_table` and return the updated table.

    Only documents referenced by the load are allocated, and only rows for its ledger lines are
    replaced. Loads can therefore safely overlap, be repeated or be retried after an interruption.
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    with scratch.scope(spark):
        if load_window != FULL_LOAD:
            extract = scope_to_postings(extract, load_window.of(extract[LEDGER]))
        _upsert_transactions(
            target_tables, Reconciler.of(extract, rules), extract[LEDGER]
        )
    return maintained_table(target_tables).read()


def maintained_table(target: Target) -> UpsertTable:
    """Return the transaction table that loads and restatements upsert into, keyed by ledger line."""
    return UpsertTable(target, MAINTAINED_TABLE, ENTRY_KEY)


def loaded_memo_lines(target: Target) -> AppendTable:
    """Return the table of loaded credit memo line keys, including lines that produced no transaction."""
    return AppendTable(target, f"{MAINTAINED_TABLE}.memo_lines")


def select_entry_keys(ledger_df: DataFrame) -> DataFrame:
    """Select the ledger line key columns, renamed to match the transaction schema."""
    return ledger_df.select(*LEDGER_LINE_KEY).toDF(*ENTRY_KEY)


def _upsert_transactions(
    target: Target, reconciler: Reconciler, ledger_df: DataFrame
) -> None:
    maintained_table(target).merge(
        reconciler.transactions(ledger_df),
        clear=select_entry_keys(ledger_df.filter(is_reconcilable())),
    )
    loaded_memo_lines(target).append(
        ledger_df.filter(is_credit_memo()).select(*LEDGER_LINE_KEY)
    )
