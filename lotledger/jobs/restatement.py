"""Restate published transactions for late-arriving memo adjustments."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import timestamp_literal
from lotledger.functions.postings import is_credit_memo
from lotledger.jobs.incremental import (
    FULL_LOAD,
    select_entry_keys,
    loaded_memo_lines,
    maintained_table,
    merge_load,
)
from lotledger.operators.compare import compare_row_counts
from lotledger.operators.joins import lookup_join, semi_join
from lotledger.operators.sieve import candidates
from lotledger.plans.adjustments import is_credit
from lotledger.plans.branches import INVENTORY
from lotledger.plans.ledger import ENTRY_ID, ENTRY_KEY, POSTED_MEMO_KEY
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.scope import scope_to_postings
from lotledger.plans.transactions import TRANSACTION_COLUMNS, Reconciler
from lotledger.sources.batches import UpsertTable
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ADJUSTMENTS,
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    MEMO_HEADERS,
    SETTLING_MEMO_KEY,
    TABLES,
)
from lotledger.sources.scratch import materialize
from lotledger.sources.target import Target

# Default period close. An adjustment is late if its memo was not completed before this timestamp.
YEAR_END_CLOSE = datetime(2016, 1, 1, tzinfo=timezone.utc)

CHANGE_COLUMNS = (
    "change",
    ENTRY_ID,
    "type",
    "gl_acct_key",
    "so_rthdr_key",
    "so_rtdtl_key",
    "product_key",
    "gl_row_count",
    "rounded_gl_amount",
)


def transactions_restatement(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    period_close: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Publish the transactions without the late-arriving adjustments, then `restate` them."""
    erp = open_extract(spark, source)
    folder = Target(spark, target).folder
    erp.open(*TABLES)
    late_memos = _get_open_memos(erp, period_close).withColumnRenamed(
        "in_brnch_key", "so_brnch_key"
    )
    on_time_adjustments = lookup_join(
        erp[ADJUSTMENTS], late_memos, [*SETTLING_MEMO_KEY, "ar_dbcrm_type"], "left_anti"
    )
    merge_load(
        spark, erp.replacing({ADJUSTMENTS: on_time_adjustments}), folder, FULL_LOAD
    )
    return restate(spark, erp, folder, period_close)


def restate(
    spark: SparkSession,
    source: Source,
    target: str,
    period_close: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the target's `maintained_table` for the memos that were open at ``period_close``.

    Only the previously loaded ledger lines of these memos are reconciled again. Returns the
    deleted and inserted rows; an update appears as one delete and one insert.
    """
    erp = open_extract(spark, source)
    table = maintained_table(Target(spark, target))
    memo_keys = (
        _get_open_memos(erp, period_close)
        .filter(is_credit())
        .select(*MEMO_KEY)
        .toDF(*POSTED_MEMO_KEY)
    )
    postings = candidates(
        erp[LEDGER].filter(is_credit_memo()), memo_keys, POSTED_MEMO_KEY
    )
    postings = lookup_join(postings, memo_keys, POSTED_MEMO_KEY, "left_semi")
    postings = semi_join(
        postings, loaded_memo_lines(Target(spark, target)).read(), LEDGER_LINE_KEY
    )
    changes = find_changes(
        scope_to_postings(erp, materialize(postings, "late-postings")),
        table.read(),
        rules,
    )
    apply_changes(table, changes)
    return changes.select(*CHANGE_COLUMNS)


def find_changes(
    erp: Extract, published: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the 'delete' and 'insert' rows that sync ``published`` with the extract's memo postings."""
    postings = erp[LEDGER].filter(is_credit_memo())
    existing = _filter_by_posting_keys(published, select_entry_keys(postings))
    restated = Reconciler.of(erp, rules).transactions(postings)
    # gl_row_count is unique within a memo posting, so each row occurs at most once on either side.
    diff = compare_row_counts(existing, restated).filter("left_rows <> right_rows")
    change_type = (
        F.when(F.col("right_rows") == 0, "delete").otherwise("insert").alias("change")
    )
    return materialize(diff.select(change_type, *TRANSACTION_COLUMNS), "changes")


def apply_changes(table: UpsertTable, changes: DataFrame) -> None:
    """Merge the result of `find_changes` into the table as a single batch. The merge is idempotent."""
    unchanged = _filter_by_posting_keys(table.read(), changes).subtract(
        changes.drop("change")
    )
    table.merge(
        unchanged.unionByName(changes.filter("change = 'insert'").drop("change")),
        clear=changes,
    )


def _filter_by_posting_keys(transactions: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter transactions to the given memo postings. The scan skips inventory rows, which are most of the table."""
    return semi_join(
        candidates(transactions.filter(F.col("type") != INVENTORY), keys, ENTRY_KEY),
        keys,
        ENTRY_KEY,
    )


def _get_open_memos(erp: Extract, period_close: datetime) -> DataFrame:
    completed_at = F.col("comp_date_key")
    return erp[MEMO_HEADERS].filter(
        completed_at.isNull() | (completed_at >= timestamp_literal(period_close))
    )
