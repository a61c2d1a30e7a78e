"""Tests for filtering an extract to the documents referenced by a set of ledger rows."""

from collections import Counter

from lotledger.plans.scope import scope_to_postings
from lotledger.session import settings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import LEDGER, MEMO_DETAILS, RETURN_LINES
from tests.extracts import ExtractBuilder
from tests.support import (
    STATIC_SHUFFLE_CONF,
    bag,
    get_physical_plan,
    record_plans,
    count_shuffles_with_column,
)


def test_scope_to_postings_filters_documents_without_full_table_shuffles(
    spark, tmp_path, monkeypatch
):
    builder = ExtractBuilder()
    for memo in range(1, 50):
        builder.memo(memo, [100])
    builder.post(7, 100)
    erp = Extract.from_folder(spark, builder.write(tmp_path))
    recorded_plans = record_plans(spark, monkeypatch)
    with settings(spark, STATIC_SHUFFLE_CONF):
        scoped_erp = scope_to_postings(erp, erp[LEDGER])
        assert (
            count_shuffles_with_column(
                "ar_dbcrm_skuqty", [get_physical_plan(scoped_erp[MEMO_DETAILS])]
            )
            == 0
        )
    assert count_shuffles_with_column("so_rtdtl_rmaqty", recorded_plans) == 1
    assert (
        bag(scoped_erp[MEMO_DETAILS], "ar_dbcrm_key")
        == bag(scoped_erp[RETURN_LINES], "ar_dbcrm_key")
        == Counter([(7,)])
    )
