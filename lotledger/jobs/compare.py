"""Compare the output of two versions of the reconciliation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.postings import is_credit_memo, is_stock_movement
from lotledger.operators.compare import compare_row_counts
from lotledger.operators.joins import lookup_join, union_by_name, semi_join
from lotledger.plans.ledger import ENTRY_KEY, select_memo_postings
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.return_lines import count_returns_per_memo
from lotledger.plans.scope import scope_to_postings
from lotledger.plans.transactions import Reconciler
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY, MEMO_KEY
from lotledger.sources.scratch import materialize

DEDUPLICATED_RULES = Rules(count_repeats=False, copy_per_return=False)


def transactions_version_compare(
    spark: SparkSession,
    source: Source,
    rules_a: Rules = DEFAULT_RULES,
    rules_b: Rules = DEDUPLICATED_RULES,
) -> DataFrame:
    """Reconcile one extract under two rule sets and compare the results with `diff_ledger_lines`."""
    full_extract = open_extract(spark, source)
    scoped_extract = scope_to_postings(
        full_extract,
        materialize(_filter_affected_rows(full_extract, rules_a, rules_b), "postings"),
    )
    reconciler = Reconciler.of(
        scoped_extract,
        Rules(include_passing=rules_a.include_passing or rules_b.include_passing),
    ).stored()
    version_dfs = (
        replace(reconciler, rules=rules).transactions(scoped_extract[LEDGER])
        for rules in (rules_a, rules_b)
    )
    return diff_ledger_lines(*version_dfs)


def diff_ledger_lines(version_a_df: DataFrame, version_b_df: DataFrame) -> DataFrame:
    """Return the ledger lines whose transactions differ in any column or in row count.

    Includes each version's type, row count and number of rows without a one-to-one match in the other.
    """
    count_a = F.col("left_rows")
    count_b = F.col("right_rows")
    matched_count = F.least(count_a, count_b)
    return (
        compare_row_counts(version_a_df, version_b_df)
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min(F.when(count_a > 0, F.col("type"))).alias("type_a"),
            F.min(F.when(count_b > 0, F.col("type"))).alias("type_b"),
            F.sum(count_a).alias("rows_a"),
            F.sum(count_b).alias("rows_b"),
            F.sum(count_a - matched_count).alias("only_a"),
            F.sum(count_b - matched_count).alias("only_b"),
        )
        .filter("only_a + only_b > 0")
    )


def _filter_affected_rows(
    extract: Extract, rules_a: Rules, rules_b: Rules
) -> DataFrame:
    """Filter the ledger to the rows whose results can differ between the two rule sets.

    ``count_repeats`` and ``copy_per_return`` affect only duplicate lines and memos with multiple
    returns. The other rules can affect any memo posting.
    """
    ledger_df = extract[LEDGER].filter(is_credit_memo() | is_stock_movement())
    duplicate_keys_df = ledger_df.groupBy(*LEDGER_LINE_KEY).count().filter("count > 1")
    postings_df = select_memo_postings(ledger_df, *LEDGER_LINE_KEY)
    if (
        replace(
            rules_a,
            count_repeats=rules_b.count_repeats,
            copy_per_return=rules_b.copy_per_return,
        )
        == rules_b
    ):
        postings_df = lookup_join(
            postings_df,
            count_returns_per_memo(extract).filter("return_count > 1"),
            MEMO_KEY,
            "left_semi",
        )
    return semi_join(
        ledger_df, union_by_name([duplicate_keys_df, postings_df]), LEDGER_LINE_KEY
    )
