"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from lotledger import audits, jobs, plans, reports
from lotledger.jobs.incremental import CATCH_UP_LOAD
from lotledger.operators.groups import HOT_GROUP_ROWS_CONF
from lotledger.plans.allocation import allocated_lines
from lotledger.session import settings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import LEDGER, RETURN_LINES
from tests.support import (
    STATIC_SHUFFLE_CONF,
    get_physical_plan,
    record_plans,
    count_shuffles_with_column,
)


def find_plan_nodes(recorded_plans, node_type):
    """Return the descriptions of all nodes of the given type in the recorded plans."""
    return [
        node
        for plan in recorded_plans
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


def test_main_job_limits_shuffles_and_scans(spark, small_extract, monkeypatch):
    recorded_plans = record_plans(spark, monkeypatch)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        jobs.return_accounting_transactions(spark, small_extract)
    shuffles = find_plan_nodes(recorded_plans, "Exchange")
    assert 20 < len(shuffles) <= 35
    assert (
        sum("accounting_transaction_detail_description" in node for node in shuffles)
        <= 2
    )
    assert (
        sum(
            RETURN_LINES.file_name in node
            for node in find_plan_nodes(recorded_plans, "Scan")
        )
        == 2
    )


def test_main_job_prunes_staged_ledger_partitions(
    spark, small_extract, tmp_path, monkeypatch
):
    jobs.stage_sources(spark, small_extract, str(tmp_path))
    recorded_plans = record_plans(spark, monkeypatch)
    jobs.return_accounting_transactions(spark, str(tmp_path))
    scans = [
        node
        for node in find_plan_nodes(recorded_plans, "Scan")
        if LEDGER.file_name in node
    ]
    assert scans and all(
        re.search("PartitionFilters: .*source#.*document_type#", node) for node in scans
    )
    assert not any("upper(" in plan for plan in recorded_plans)


def test_variance_check_prunes_description_column_and_avoids_explode(
    spark, small_extract
):
    plan = get_physical_plan(plans.variance_failures(spark, small_extract))
    assert "gl_interface_desc" not in plan and "Generate" not in plan


def test_load_filter_is_pushed_down_to_scan(spark, small_extract):
    plan = get_physical_plan(
        CATCH_UP_LOAD.of(Extract.from_folder(spark, small_extract)[LEDGER])
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(gl_interface_crtdt", plan)


@pytest.mark.parametrize(
    "query", [reports.account_running_balance, audits.ledger_sequence_gaps]
)
def test_deduplication_and_window_share_one_shuffle(spark, small_extract, query):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_physical_plan(query(spark, small_extract))
            )
        )
        == 1
    )


def test_skewed_memo_allocation_uses_broadcast_join(spark, small_extract):
    with settings(
        spark, {HOT_GROUP_ROWS_CONF: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        plan = get_physical_plan(
            allocated_lines(Extract.from_folder(spark, small_extract))
        )
    assert (
        "BroadcastHashJoin" in plan
        and "SortMergeJoin" not in plan
        and "slices" not in plan
    )


def test_top_products_applies_partial_limit_before_shuffle(spark, small_extract):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(reports.top_returned_products(spark, small_extract)),
    )


def test_full_report_limits_return_line_shuffles(spark, hostile_extract, monkeypatch):
    recorded_plans = record_plans(spark, monkeypatch)
    with settings(spark, STATIC_SHUFFLE_CONF):
        jobs.return_accounting_transactions_full(spark, hostile_extract)
    assert count_shuffles_with_column("so_rtdtl_whstoretu", recorded_plans) == 3
    assert not any("lotledger-passing" in plan for plan in recorded_plans)
