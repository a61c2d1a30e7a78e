"""Tests for extract loading, schema validation and safe table storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lotledger import jobs, plans
from lotledger.session import settings
from lotledger.sources import batches, scratch
from lotledger.sources.batches import AppendTable, UpsertTable, AggregateTable
from lotledger.sources.catalog import cast_to_declared_types
from lotledger.sources.extract import Extract
from lotledger.sources.ranges import near_keys, materialize_by_key
from lotledger.sources.schemas import ADJUSTMENTS, CODES, LEDGER, SchemaError
from lotledger.sources.target import Target
from tests.support import bag, list_data_files, get_physical_plan, count_scanned_rows


def test_missing_or_mistyped_column_fails_before_write(spark, small_extract, tmp_path):
    def read_table(table):
        df = spark.read.parquet(f"{small_extract}/{table.file_name}")
        if table is LEDGER:
            return df.drop("gl_acct_key").withColumn("gl_interface_dbamt", F.lit(1.0))
        return df

    with pytest.raises(
        SchemaError,
        match="gl_acct_key is missing; gl_interface_dbamt is double, not decimal",
    ):
        jobs.return_accounting_transactions(
            spark, Extract(spark, read_table), str(tmp_path)
        )
    assert not list_data_files(tmp_path)


def test_catalog_extract_accepts_extra_columns(spark, small_extract):
    source_df = spark.read.parquet(f"{small_extract}/{ADJUSTMENTS.file_name}")
    source_df.select(
        F.monotonically_increasing_id().alias("load_id"), "*"
    ).createOrReplaceGlobalTempView(ADJUSTMENTS.name)
    catalog_df = plans.adjustment_by_detail(
        spark, Extract.from_catalog(spark, "global_temp")
    )
    assert bag(catalog_df) == bag(plans.adjustment_by_detail(spark, small_extract))


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("ar_dcmadj_examtc", "10000000000.0000"),
        ("ar_dcmadj_examtc", "0.00001"),
        ("ar_dcmadj_keytyp", "3000000000"),
    ],
)
def test_casts_numeric_types_and_rejects_lossy_casts(
    spark, small_extract, column, value
):
    expected_df = spark.read.parquet(f"{small_extract}/{ADJUSTMENTS.file_name}")
    source_types = {
        "gl_cmp_key": "smallint",
        "ar_dbcrm_key": "decimal(9,0)",
        "ar_dcmadj_examtc": "decimal(19,4)",
    }
    source_df = expected_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in source_types.items()}
    )
    assert cast_to_declared_types(
        source_df, ADJUSTMENTS
    ).dtypes == expected_df.dtypes and bag(
        cast_to_declared_types(source_df, ADJUSTMENTS)
    ) == bag(
        expected_df
    )
    with pytest.raises(SchemaError, match=f"{column} {value} does not fit"):
        cast_to_declared_types(source_df.withColumn(column, F.expr(value)), ADJUSTMENTS)


@pytest.mark.parametrize(("rows", "broadcast"), [(10_000, True), (10_001, False)])
def test_code_lookups_are_broadcast_only_within_row_limit(
    spark, small_extract, rows, broadcast
):
    codes_df = spark.range(rows).selectExpr(
        *(f"string(id) AS {name}" for name in CODES.columns)
    )
    erp = Extract.from_folder(spark, small_extract).replacing({CODES: codes_df})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            "BroadcastHashJoin" in get_physical_plan(plans.ledger_entries(spark, erp))
        ) == broadcast


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    Target(spark, str(tmp_path)).write("numbers", spark.range(5))
    assert Target(spark, str(tmp_path)).write("numbers", spark.range(2)).count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_does_not_overwrite_externally_written_directory(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "numbers"))
    original_files = list_data_files(tmp_path)
    with pytest.raises(FileExistsError):
        Target(spark, str(tmp_path)).write("numbers", spark.range(2))
    assert list_data_files(tmp_path) == original_files


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: tmp_path}):
            outer_df = scratch.materialize(spark.range(3), "outer")
            with scratch.scope(spark):
                scratch.materialize(spark.range(3), "inner")
                assert len(list(tmp_path.iterdir())) == 2
    assert [folder.name.split("-")[1] for folder in tmp_path.iterdir()] == ["outer"]
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_folder(session, "any")


def test_upsert_table_replaces_deletes_and_retains_rows_by_key(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, value string")

    table = UpsertTable(Target(spark, str(tmp_path)), "table", ["key"])
    table.merge(make_df((1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    initial_df = table.read()
    table.merge(make_df((2, "x"), (2, "y"), (None, "z")), clear=make_df((3, "")))
    assert bag(table.read()) == Counter(
        [(1, "a"), (1, "a"), (2, "x"), (2, "y"), (None, "z")]
    )
    table.merge(make_df((3, "back")))
    assert bag(table.read().filter("key = 3")) == Counter([(3, "back")])
    assert initial_df.filter("value = 'c'").count() == 1


def test_compaction_preserves_rows_and_skips_superseded_batches(spark, tmp_path):
    table = UpsertTable(Target(spark, str(tmp_path)), "table", ["id"])
    for size in (3, 2):
        table.merge(spark.range(size).withColumn("size", F.lit(size)))
        table.compact()
    table.compact()
    table.merge(spark.range(1).withColumn("size", F.lit(1)))
    assert bag(table.read()) == Counter([(0, 1), (1, 2), (2, 3)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "snapshot-00000001",
        "batch-00000002",
    }


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(Target(spark, str(tmp_path)), "table")
    table.append(spark.range(2))
    table.append(spark.range(100))
    Path(table.path, "batch-00000001", "_SUCCESS").unlink()
    assert table.read().count() == 2
    table.append(spark.range(3))
    assert (table.last_batch(), table.read().count()) == (1, 5)


def test_auto_compaction_preserves_deletes_and_aggregates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    target = Target(spark, str(tmp_path))
    upsert_table = UpsertTable(target, "keyed", ["id"])
    agg_table = AggregateTable(target, "totals", ["odd"], {"id": F.sum})
    for batch_id in [*range(7), 6]:
        upsert_table.merge(
            spark.range(batch_id, batch_id + 1),
            batch_id,
            clear=spark.range(1 if batch_id == 4 else 0),
        )
        agg_table.append(
            spark.range(batch_id, batch_id + 1).withColumn("odd", F.col("id") % 2),
            batch_id,
        )
    assert bag(upsert_table.read()) == Counter((key,) for key in range(1, 7))
    assert bag(agg_table.read()) == Counter([(0, 12), (1, 9)]) and bag(
        agg_table.read(before=6)
    ) == Counter([(0, 6), (1, 9)])
    input_dirs = {Path(file).parent.name for file in upsert_table.read().inputFiles()}
    assert input_dirs == {
        "snapshot-00000003",
        "batches-00000004-00000005",
        "batch-00000006",
    }


def test_key_range_filter_matches_all_non_null_keys_and_prunes_scan(spark):
    for keys in (
        [],
        [None],
        [-(2**63), -1, 0, 2**63 - 1],
        [n**3 for n in range(-3000, 3000)],
    ):
        batch_df = spark.createDataFrame([(key,) for key in keys], "id long")
        assert batch_df.filter(near_keys(batch_df, "id")).count() == len(
            set(keys) - {None}
        )
    stored_df = materialize_by_key(
        spark.range(400_000).selectExpr("pmod(id * 7919, 400000) AS id"),
        "id",
        "numbers",
    )
    assert (
        count_scanned_rows(
            stored_df.filter(near_keys(spark.range(5, 400_000, 390_000), "id"))
        )
        <= 50_000
    )
