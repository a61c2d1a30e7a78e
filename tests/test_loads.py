"""Tests for the shuffle cost of loads that share materialized returns data."""

from lotledger.plans.transactions import Reconciler
from lotledger.session import settings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import LEDGER
from tests.extracts import ExtractBuilder
from tests.support import STATIC_SHUFFLE_CONF, measure_shuffle_bytes


def test_sparse_load_shuffles_only_matching_return_lines(spark, tmp_path):
    builder = ExtractBuilder()
    for memo in range(1, 4001):
        builder.memo(memo, [100])
        builder.restock(memo, 1, 5, memo)
    erp = Extract.from_folder(spark, builder.write(tmp_path))
    reconciler = Reconciler.of(erp).stored()
    with settings(spark, STATIC_SHUFFLE_CONF):
        full_df = reconciler.transactions(erp[LEDGER])
        subset_df = reconciler.transactions(
            erp[LEDGER].filter("gl_intface_origdoc % 20 = 0")
        )
        assert measure_shuffle_bytes(subset_df) < measure_shuffle_bytes(full_df) / 10
    assert len(subset_df.collect()) == 200
