"""Cross-query invariants, checked on the edge-case extract independently of the SQL definitions."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lotledger import audits, jobs, plans, reports
from lotledger.jobs.bridge import GAP_KINDS, ITEMS_TABLE
from lotledger.plans.ledger import ENTRY_KEY
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import RETURN_LINE_KEY, RETURN_LINES
from lotledger.sources.target import Target
from tests.support import bag


@pytest.fixture(scope="module")
def erp(spark, hostile_extract):
    return Extract.from_folder(spark, hostile_extract)


@pytest.fixture(scope="module")
def allocation(spark, erp):
    return plans.round_allocation(spark, erp).collect()


def net_credit(allocation):
    return sum(
        row.so_rtdtl_crmoamt + row.rounded_allocated_adjustment
        for row in allocation
        if row[-1] is not None
    )


def sum_by_key(rows, key_column, value_column):
    totals = defaultdict(int)
    for row in rows:
        totals[row[key_column]] += row[value_column]
    return totals


def test_disposition_row_counts_match_transactions(spark, erp):
    expected_counts = {
        row[:2]: row.output_rows
        for row in audits.ledger_line_disposition(spark, erp).collect()
    }
    assert +Counter(expected_counts) == bag(
        jobs.return_accounting_transactions(spark, erp), *ENTRY_KEY
    )


def test_each_return_line_is_in_either_allocation_or_fallout(spark, erp, allocation):
    allocation_counts = Counter(
        (row.gl_cmp_key, row.in_brnch_key, row.so_rthdr_key, row.so_rtdtl_key)
        for row in allocation
    )
    allocated_keys = Counter(
        {key: count for key, count in allocation_counts.items() if key[-1] is not None}
    )
    fallout_keys = bag(audits.return_line_fallout(spark, erp), *RETURN_LINE_KEY)
    assert (
        allocated_keys
        and fallout_keys
        and allocated_keys + fallout_keys == bag(erp[RETURN_LINES], *RETURN_LINE_KEY)
    )


def test_threshold_sweep_matches_variance_failures_at_default_tolerance(spark, erp):
    sweep_rows = reports.variance_threshold_sweep(spark, erp).collect()
    failures = plans.variance_failures(spark, erp).collect()
    tolerance = Decimal("0.005")
    assert (
        sum_by_key(sweep_rows, "threshold", "failing_lines")[tolerance]
        == len(failures)
        > 0
    )
    assert sum_by_key(sweep_rows, "threshold", "failing_amount")[tolerance] == sum(
        row.ledger_amount for row in failures
    )


def test_each_role_and_rollup_level_sums_to_net_credit(spark, erp, allocation):
    role_totals = sum_by_key(
        reports.customer_role_credits(spark, erp).collect(), "role", "net_credit"
    )
    level_totals = sum_by_key(
        reports.credit_account_rollup(spark, erp).collect(), "level", "net_credit"
    )
    assert [*role_totals.values(), *level_totals.values()] == [
        net_credit(allocation)
    ] * 7


def test_credit_bridge_reconciles_net_credit_to_ledger(
    spark, erp, allocation, tmp_path
):
    monthly_rows = jobs.month_end_credit_bridge(spark, erp, str(tmp_path)).collect()
    for row in monthly_rows:
        assert (
            row.ledger_net
            == row.memo_credit
            + sum(row[kind] for kind in GAP_KINDS)
            + row.moved_in
            - row.moved_out
        )
    assert sum(row.memo_credit for row in monthly_rows) == net_credit(allocation)
    gap_totals = sum_by_key(
        Target(spark, str(tmp_path)).read(ITEMS_TABLE).collect(), "gap_kind", "gap"
    )
    assert all(
        gap_totals[kind] == sum(row[kind] for row in monthly_rows) for kind in GAP_KINDS
    )


def test_accruals_sum_to_total_credit_excluding_debit_memo_lines(spark, erp):
    lines = erp[RETURN_LINES].collect()
    expected_credit = sum(
        row.so_rtdtl_crmoamt or 0 for row in lines if row.ar_dbcrm_type in ("C", None)
    )
    assert (
        sum(
            row.accrued
            for row in reports.return_accrual_rollforward(spark, erp).collect()
        )
        == expected_credit
    )
