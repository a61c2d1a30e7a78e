"""Test every query against its SQL definition.

Each query runs on an adversarial extract with nearly all groups treated as hot keys. The main steps
also run on a sample extract, and queries with specific empty-input handling run on an empty one.
Use ``--exhaustive`` to run every query on both.
"""

import pytest

from lotledger import audits, jobs, models, plans, reports, streaming
from lotledger.definitions import has_sql_definition
from lotledger.operators.groups import HOT_GROUP_ROWS_CONF
from lotledger.session import settings
from tests.support import assert_matches_definition

QUERIES = {
    name: getattr(package, name)
    for package in (plans, jobs, audits, reports, models, streaming)
    for name in package.__all__
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


def mark_exhaustive_except(names, *always_run):
    return [
        pytest.param(name, marks=() if name in always_run else pytest.mark.exhaustive)
        for name in names
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_hostile_extract_with_hot_groups(spark, hostile_extract, name):
    with settings(spark, {HOT_GROUP_ROWS_CONF: 2}):
        assert (
            assert_matches_definition(
                QUERIES[name](spark, hostile_extract), name, hostile_extract
            )
            > 0
        )


@pytest.mark.parametrize(
    "name",
    mark_exhaustive_except(
        QUERIES_WITH_SQL,
        "return_accounting_transactions",
        "return_accounting_transactions_full",
        "round_allocation",
        "match_gl_to_returns",
        "account_running_balance",
        "frequent_returned_lots",
        "settlement_groups",
        "top_returned_products",
    ),
)
def test_sample_extract(spark, small_extract, name):
    assert_matches_definition(QUERIES[name](spark, small_extract), name, small_extract)


@pytest.mark.parametrize(
    "name",
    mark_exhaustive_except(
        QUERIES,
        "credit_account_rollup",
        "customer_return_segments",
        "return_credit_forecast",
        "source_key_audit",
        "source_reference_audit",
        "stage_sources",
        "stream_daily_account_totals",
        "transactions_staged_restart",
    ),
)
def test_empty_extract(spark, empty_extract, name):
    result_df = QUERIES[name](spark, empty_extract)
    if name in QUERIES_WITH_SQL:
        assert_matches_definition(result_df, name, empty_extract)
    else:
        assert result_df.collect() == []
