"""Streaming jobs that consume the return lines feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import zero_if_null
from lotledger.operators.joins import lookup_join, union_by_name, semi_join
from lotledger.plans.allocation import (
    compute_allocation_breakdown,
    with_int_row_numbers,
)
from lotledger.plans.credit_lines import (
    PAIRING_COLUMNS,
    select_credit_headers,
    get_listed_product_details,
    join_lines_to_details,
    get_settling_details,
)
from lotledger.plans.ledger import select_inventory_postings
from lotledger.plans.return_lines import with_header_flag
from lotledger.sources import scratch
from lotledger.sources.batches import AppendTable, UpsertTable, AggregateTable
from lotledger.sources.extract import Source
from lotledger.sources.ranges import near_keys, materialize_by_key
from lotledger.sources.schemas import (
    LEDGER,
    LEDGER_LINE_KEY,
    MEMO_KEY,
    RETURN_HEADERS,
    RETURN_LINE_KEY,
    RETURN_LINES,
    SETTLING_MEMO_KEY,
)
from lotledger.streaming.ledger import debit_credit_columns
from lotledger.streaming.runner import AVAILABLE_NOW, Pace, StreamingJob


def stream_allocation_upkeep(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the allocation of memo adjustments as returned lots arrive.

    A new line changes the shares of its memo's earlier lines, so each micro-batch reallocates the
    affected memos from all their lines so far. Those lines are stored in a table rather than in
    streaming state, where all of a recall's lines would share one key. Lines, details and return
    headers are sorted by document number, so a batch reads only the key ranges it needs.
    """
    job = StreamingJob(spark, "allocation", source, target, pace)
    line_history = AppendTable(
        job.target, f"{job.name}.lines", sorted_by="ar_dbcrm_key"
    )
    allocation = UpsertTable(job.target, job.name, MEMO_KEY)
    erp = job.erp
    settled_lines = job.feed(
        RETURN_LINES,
        lambda lines: lines.filter("ar_dbcrm_key IS NOT NULL").select(*PAIRING_COLUMNS),
    )

    with scratch.scope(spark):
        details_with_header = lookup_join(
            get_listed_product_details(erp),
            select_credit_headers(erp),
            MEMO_KEY,
            "left_semi",
        )
        details = materialize_by_key(details_with_header, "ar_dbcrm_key", "details")
        return_headers = materialize_by_key(
            erp.once(RETURN_HEADERS), "so_rthdr_key", "returns"
        )

        def reallocate_memos(new_lines: DataFrame, batch_id: int) -> None:
            line_history.append(
                with_header_flag(
                    new_lines,
                    return_headers.filter(near_keys(new_lines, "so_rthdr_key")),
                ),
                batch_id,
            )
            memo_range_filter = near_keys(new_lines, "ar_dbcrm_key")
            affected_lines = semi_join(
                line_history.read().filter(memo_range_filter),
                new_lines,
                SETTLING_MEMO_KEY,
            )
            lines = scratch.materialize(affected_lines.distinct(), "memo-lines")
            details_in_range = details.filter(memo_range_filter)
            # Every materialized detail has a header, so the details can also be passed as the headers.
            settling_details = scratch.materialize(
                get_settling_details(details_in_range, details_in_range, lines),
                "details",
            )
            credit_lines = scratch.materialize(
                join_lines_to_details(erp, lines, settling_details), "credit-lines"
            )
            allocation.merge(compute_allocation_breakdown(credit_lines), batch_id)

        job.run(settled_lines, reallocate_memos)
    return with_int_row_numbers(allocation.read())


def stream_return_stock_match(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each return line's inventory posting status, regardless of which feed arrives first.

    Both feeds are unioned into one running aggregate per return line. Unlike a stream-stream join,
    this stores only a few values per line, no matter how many postings reference it.
    """
    job = StreamingJob(spark, "return_stock_status", source, target, pace)
    sum_columns = {"posting_count": F.lit(1).cast("long"), **debit_credit_columns()}
    aggregations = {
        **dict.fromkeys(sum_columns, F.sum),
        "last_entry": F.max,
        "line_arrived": F.max,
    }
    status_table = AggregateTable(job.target, job.name, RETURN_LINE_KEY, aggregations)

    posting_columns = [
        *LEDGER_LINE_KEY,
        *(column.alias(name) for name, column in sum_columns.items()),
    ]
    entry_time = F.col("gl_interface_crtdt").alias("last_entry")
    postings = job.feed(
        LEDGER,
        lambda ledger: select_inventory_postings(ledger, *posting_columns, entry_time),
    )
    lines = job.feed(
        RETURN_LINES,
        lambda df: df.select(*RETURN_LINE_KEY, F.lit(True).alias("line_arrived")),
    )
    job.run_once_per_key(
        union_by_name([postings, lines]), LEDGER_LINE_KEY, status_table.append
    )
    return (
        status_table.read()
        .filter("line_arrived")
        .drop("line_arrived")
        .withColumns({name: zero_if_null(name) for name in sum_columns})
    )
