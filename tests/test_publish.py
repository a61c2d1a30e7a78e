"""Tests for shuffle behavior and file compression when publishing by period."""

import pyarrow.parquet as pq

from lotledger import jobs
from lotledger.jobs.publish import PUBLISHED_TABLE
from tests.extracts import ExtractBuilder, utc
from tests.support import bag, list_data_files, record_plans


def test_publish_avoids_global_sort_and_uses_zstd_compression(
    spark, tmp_path, monkeypatch
):
    builder = ExtractBuilder()
    recorded_plans = record_plans(spark, monkeypatch)
    builder.memo(1, [1])
    for month in (3, 4):
        builder.restock(1, 1, 5, month, gl_interface_date=utc(2016, month, 1))
    manifest_df = jobs.transactions_period_publish(
        spark, builder.write(tmp_path / "source"), str(tmp_path)
    )
    assert bag(manifest_df, "period", "transaction_rows") == {
        ("2016-03", 1): 1,
        ("2016-04", 1): 1,
    }
    assert not any("rangepartitioning" in plan for plan in recorded_plans)
    published_files = list_data_files(tmp_path / PUBLISHED_TABLE)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in published_files
    } == {"ZSTD"}
