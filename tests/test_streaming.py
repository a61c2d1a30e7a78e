"""Streams that are fed in several sittings, in any order, and that lose their last commit in between."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger import streaming
from lotledger.session import settings
from lotledger.sources.batches import AppendTable
from lotledger.sources.ranges import near_keys
from lotledger.sources.schemas import LEDGER, RETURN_LINES, TABLES, SchemaError
from lotledger.sources.target import Target
from lotledger.streaming import returns, runner
from lotledger.streaming.runner import Pace
from tests.extracts import ExtractBuilder, generate_adversarial_tables, write_table
from tests.support import (
    assert_matches_definition,
    bag,
    record_plans,
    count_scanned_rows,
    count_shuffles_with_column,
)

# The tables that each stream follows; it takes all others as they stand.
FEEDS = {
    "stream_allocation_upkeep": [RETURN_LINES],
    "stream_daily_account_totals": [LEDGER],
    "stream_ledger_ingest": [LEDGER],
    "stream_return_accounting_transactions": [LEDGER],
    "stream_return_stock_match": [LEDGER, RETURN_LINES],
}
NUM_DELIVERIES = 3


def list_commits(target):
    return sorted(
        path
        for path in Path(target).glob("*.checkpoint/commits/*")
        if path.name.isdigit()
    )


@pytest.mark.parametrize("name", streaming.__all__)
def test_a_restart_loses_and_doubles_nothing(spark, tmp_path, name):
    tables = generate_adversarial_tables(seed=2)
    source = tmp_path / "source"
    target = tmp_path / "target"
    for table in set(TABLES) - set(FEEDS[name]):
        write_table(source / table.file_name, table, tables[table])

    def deliver(part):
        """The rows are shuffled, so a line's repeats and a memo's lines fall into different parts."""
        for table in FEEDS[name]:
            write_table(
                source / table.file_name / f"delivery-{part}.parquet",
                table,
                tables[table][part::NUM_DELIVERIES],
            )

    def catch_up():
        result = getattr(streaming, name)(
            spark, str(source), str(target), Pace(files_per_batch=1)
        )
        assert_matches_definition(result, name, source)

    deliver(0)
    deliver(1)
    catch_up()
    # As if the stream had died after storing its second batch but before recording it as done.
    for record in list(list_commits(target)[-1].parent.iterdir()):
        if record.name.lstrip(".").startswith("1"):
            record.unlink()
    deliver(2)
    catch_up()
    assert len(list_commits(target)) == NUM_DELIVERIES


def test_a_single_file_is_replayed_in_several_batches_and_only_once(
    spark, small_extract, tmp_path
):
    before = spark.conf.getAll
    first = bag(
        streaming.stream_daily_account_totals(spark, small_extract, str(tmp_path))
    )
    assert (
        bag(streaming.stream_daily_account_totals(spark, small_extract, str(tmp_path)))
        == first
    )
    assert len(list_commits(tmp_path)) == 3
    assert spark.conf.getAll == before


def test_a_changed_export_is_taken_in_without_python_or_a_shuffle_of_copies(
    spark, tmp_path, monkeypatch
):
    rows = generate_adversarial_tables(seed=3)[LEDGER]
    source = tmp_path / "source"
    recorded = record_plans(spark, monkeypatch)
    for export in (rows[::2], rows):
        write_table(source / LEDGER.file_name, LEDGER, export)
        totals = streaming.stream_daily_account_totals(
            spark, str(source), str(tmp_path), Pace(files_per_batch=3)
        )
        assert_matches_definition(totals, "stream_daily_account_totals", source)
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in recorded)
    batches = [plan for plan in recorded if "Scan ExistingRDD" in plan]
    assert batches and all(
        re.search(r"Exchange.*\n.*HashAggregate.*\n.*Scan ExistingRDD", plan)
        for plan in batches
    )


@pytest.mark.parametrize(
    ("name", "module", "history", "key"),
    [
        (
            "stream_daily_account_totals",
            runner,
            "daily_account_totals.keys",
            "gl_subpost_key",
        ),
        ("stream_allocation_upkeep", returns, "allocation.lines", "ar_dbcrm_key"),
    ],
)
def test_a_late_small_batch_reads_a_small_part_of_the_history(
    spark, tmp_path, monkeypatch, name, module, history, key
):
    books, (feed,), source, conditions = (
        ExtractBuilder(),
        FEEDS[name],
        tmp_path / "source",
        {},
    )
    for memo in range(3000):
        books.memo(memo, [1])
        books.post(memo, 1)
    for table in set(TABLES) - {feed}:
        write_table(source / table.file_name, table, books.tables[table])
    late = books.post(1500, 2, place=2) if feed is LEDGER else books.line(1500, 2, 2)
    for number, rows in enumerate([books.tables[feed][:-1], [late]]):
        write_table(source / feed.file_name / f"{number}.parquet", feed, rows)
        os.utime(
            source / feed.file_name / f"{number}.parquet", (1e9 + number, 1e9 + number)
        )

    def recorded_condition(batch, column):
        conditions[column] = near_keys(batch, column)
        return conditions[column]

    monkeypatch.setattr(module, "near_keys", recorded_condition)
    # Small pages stand in for a long history.
    with settings(spark, {"parquet.page.row.count.limit": 100}):
        result = getattr(streaming, name)(
            spark, str(source), str(tmp_path), Pace(files_per_batch=1)
        )
    assert_matches_definition(result, name, source)
    assert (
        0
        < count_scanned_rows(
            AppendTable(Target(spark, str(tmp_path)), history)
            .read()
            .where(conditions[key])
        )
        < 500
    )


def test_a_running_stream_takes_in_files_as_they_land(spark, tmp_path):
    tables = generate_adversarial_tables(seed=3)
    source = tmp_path / "source"
    target = tmp_path / "target"
    for table in set(TABLES) - {LEDGER}:
        write_table(source / table.file_name, table, tables[table])
    (source / LEDGER.file_name).mkdir()

    with ThreadPoolExecutor() as pool:
        pace = Pace(interval="200 milliseconds")
        running = pool.submit(
            streaming.stream_daily_account_totals, spark, str(source), str(target), pace
        )
        try:
            for part in range(2):
                # The file is written elsewhere first, so that the stream never sees half of it.
                write_table(
                    tmp_path / "landing.parquet", LEDGER, tables[LEDGER][part::2]
                )
                (tmp_path / "landing.parquet").rename(
                    source / LEDGER.file_name / f"{part}.parquet"
                )
                deadline = time.monotonic() + 180
                while (
                    len(list_commits(target)) <= part
                    and not running.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
                assert not running.done(), running.exception()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_definition(running.result(), "stream_daily_account_totals", source)


def test_a_feed_with_the_wrong_columns_is_refused(spark, tmp_path):
    pq.write_table(pa.table({"gl_subpost_key": [1]}), tmp_path / LEDGER.file_name)
    with pytest.raises(SchemaError):
        streaming.stream_daily_account_totals(spark, str(tmp_path))


def test_wide_rows_are_taken_once_without_shuffling_the_whole_batch(
    spark, hostile_extract, monkeypatch
):
    recorded = record_plans(spark, monkeypatch)
    name = "stream_return_accounting_transactions"
    transactions = getattr(streaming, name)(
        spark, hostile_extract, pace=Pace(files_per_batch=3)
    )
    assert_matches_definition(transactions, name, hostile_extract)
    batches = [plan for plan in recorded if "Scan ExistingRDD" in plan]
    assert batches and count_shuffles_with_column("gl_interface_desc", batches) == 0
