"""Run the reconciliation in checkpointed stages that can be inspected and resumed after an interruption."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TYPE, total
from lotledger.jobs.reconcile import TRANSACTIONS_TABLE
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.operators.sieve import candidates
from lotledger.plans.allocation import compute_allocation_breakdown, net_credit
from lotledger.plans.branches import (
    UNMATCHED,
    VARIANCE,
    split_ledger_amount,
    tag_unsplit_postings,
)
from lotledger.plans.credit_lines import build_credit_lines
from lotledger.plans.ledger import ENTRY_AMOUNT, ENTRY_ID, entry_id
from lotledger.plans.matching import (
    DEFAULT_RULES,
    MemoCredits,
    Rules,
    select_variance_failures,
    build_match_results,
    with_variance,
)
from lotledger.plans.return_lines import count_returns_per_memo
from lotledger.plans.transactions import (
    assemble_transactions,
    has_amount,
    get_inventory_entries,
    get_memo_entries,
    get_reported_lines,
)
from lotledger.sources import scratch
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import LEDGER, MEMO_KEY, TABLES, SourceTable
from lotledger.sources.target import Target

ALLOCATION = "round_allocation"
MATCHES = "match_gl_to_returns"
FAILURES = "variance_failures"
RUN_METADATA_TABLE = "run_origin"


@dataclass(frozen=True)
class Stage:
    """A checkpointed stage: its table name, build function and the column summed for its control total."""

    name: str
    build: Callable[[Extract, Target, Rules], DataFrame]
    control_column: str


def _build_allocation(extract: Extract, run: Target, rules: Rules) -> DataFrame:
    return compute_allocation_breakdown(build_credit_lines(extract))


def _build_matches(extract: Extract, run: Target, rules: Rules) -> DataFrame:
    lines_df = lookup_join(
        run.read(ALLOCATION), count_returns_per_memo(extract), MEMO_KEY
    )
    return build_match_results(
        extract[LEDGER], MemoCredits.from_lines(lines_df, itemized=True), rules
    )


def _build_failures(extract: Extract, run: Target, rules: Rules) -> DataFrame:
    return select_variance_failures(
        _compute_line_variances(run, rules), F.col(ENTRY_ID)
    )


def _build_transactions(extract: Extract, run: Target, rules: Rules) -> DataFrame:
    matches_df = run.read(MATCHES)
    failure_keys_df = run.read(FAILURES).select(
        ENTRY_ID, F.col("max_gl_row_count").alias("gl_row_count")
    )
    join_keys = [ENTRY_ID, "gl_row_count"]
    failing_df = lookup_join(
        candidates(matches_df, failure_keys_df, join_keys),
        failure_keys_df,
        join_keys,
        "left_semi",
    )
    branch_dfs = [
        tag_unsplit_postings(matches_df.filter("type IS NULL"), UNMATCHED),
        tag_unsplit_postings(failing_df, VARIANCE),
    ]
    if rules.include_passing:
        passing_df = (
            _compute_line_variances(run, rules).filter("NOT fails").drop(ENTRY_AMOUNT)
        )
        branch_dfs.append(
            split_ledger_amount(
                lookup_join(matches_df, passing_df, [ENTRY_ID], "inner")
            )
        )

    ledger_df = extract[LEDGER].filter(has_amount())
    entries_df = get_memo_entries(ledger_df, matches_df.columns).withColumn(
        ENTRY_ID, entry_id()
    )
    postings_df = scratch.materialize(
        lookup_join(union_by_name(branch_dfs), entries_df, [ENTRY_ID], "inner"),
        "postings",
    )
    missing_line_df = postings_df.filter(
        F.col("so_rtdtl_key").isNull() & F.col("type").isin(UNMATCHED, VARIANCE)
    )
    return assemble_transactions(
        [get_inventory_entries(ledger_df, rules), postings_df],
        [missing_line_df],
        get_reported_lines(extract),
        extract.codes,
    )


def _compute_line_variances(run: Target, rules: Rules) -> DataFrame:
    matched_df = run.read(MATCHES).filter("type IS NOT NULL")
    line_totals_df = matched_df.groupBy(ENTRY_ID, ENTRY_AMOUNT).agg(
        F.sum(net_credit()).cast(CENTS_TYPE).alias("calculated_amount"),
        F.max("gl_row_count").alias("max_gl_row_count"),
    )
    return with_variance(line_totals_df, rules.tolerance)


STAGES = (
    Stage(ALLOCATION, _build_allocation, "rounded_allocated_adjustment"),
    Stage(MATCHES, _build_matches, ENTRY_AMOUNT),
    Stage(FAILURES, _build_failures, "difference"),
    Stage(TRANSACTIONS_TABLE, _build_transactions, ENTRY_AMOUNT),
)


def transactions_staged_restart(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pause_after: str = MATCHES,
) -> DataFrame:
    """Simulate a restart with two calls to `run_stages` that share only the checkpointed tables."""
    run = Target(spark, target)
    run_stages(spark, source, run.folder, stop_after=pause_after)
    return run_stages(spark, source, run.folder)


def run_stages(
    spark: SparkSession,
    source: Source,
    target: str,
    stop_after: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Start or resume the run in ``target`` and return its `control_totals`.

    Completed stages are reused up to the first missing or partially written one; it and all later stages
    are rebuilt. Each target holds one run, so different source data or rules raise ``ValueError``.
    """
    stage_names = [stage.name for stage in STAGES]
    if stop_after not in (None, *stage_names):
        raise ValueError(
            f"There is no stage {stop_after!r}; the stages are {', '.join(stage_names)}."
        )
    stages = STAGES[: stage_names.index(stop_after) + 1] if stop_after else STAGES
    extract = open_extract(spark, source)
    run = Target(spark, target)
    _record_or_validate_inputs(extract, run, rules)
    can_reuse = True
    for stage in stages:
        can_reuse = can_reuse and run.has(stage.name)
        if not can_reuse:
            with scratch.scope(spark):
                run.write(stage.name, stage.build(extract, run, rules))
    return union_by_name(control_totals(run, stage) for stage in stages)


def control_totals(run: Target, stage: Stage) -> DataFrame:
    """Return a checkpointed stage's row count and the sum of its control column."""
    return run.read(stage.name).agg(
        F.lit(stage.name).alias("stage"),
        F.count("*").alias("stage_rows"),
        total(stage.control_column).alias("control_amount"),
    )


def _record_or_validate_inputs(extract: Extract, run: Target, rules: Rules) -> None:
    """Record the rules and source table checksums for a new run, or verify they are unchanged on resume."""
    extract.open(*TABLES)
    checksum_dfs = [
        extract[table].agg(
            F.lit(table.name).alias("part"), _checksum(table).alias("value")
        )
        for table in TABLES
    ]
    rules_repr = repr(replace(rules, tolerance=rules.tolerance.normalize()))
    metadata_df = union_by_name(
        [
            *checksum_dfs,
            run.spark.sql("SELECT 'rules' AS part, ? AS value", [rules_repr]),
        ]
    )
    if run.has(RUN_METADATA_TABLE):
        changed_inputs = sorted(
            row.part
            for row in set(metadata_df.collect())
            - set(run.read(RUN_METADATA_TABLE).collect())
        )
        if changed_inputs:
            raise ValueError(
                f"The run in {run.folder} began with other {', '.join(changed_inputs)}; choose a new target."
            )
    elif any(run.has(stage.name) for stage in STAGES):
        raise ValueError(
            f"{run.folder} holds stages of unknown origin; choose a new target."
        )
    else:
        run.write(RUN_METADATA_TABLE, metadata_df)


def _checksum(table: SourceTable) -> Column:
    """Build an order-independent checksum aggregate. Null flags are included because xxhash64 skips nulls."""
    row_hash = F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in table.columns)})"
    )
    return F.sum(row_hash.cast("decimal(20,0)")).cast("string")
