"""Tests for batch job output, including reruns and recovery from partial runs."""

from collections import Counter

import pytest

from lotledger import audits, jobs
from lotledger.audits.validation import CLEAN_TABLE, QUARANTINE_TABLE
from lotledger.jobs.incremental import (
    CATCH_UP_LOAD,
    HISTORICAL_LOAD,
    FULL_LOAD,
    maintained_table,
    merge_load,
)
from lotledger.jobs.publish import MANIFEST_TABLE, PUBLISHED_TABLE, publish
from lotledger.jobs.restart import ALLOCATION, FAILURES, MATCHES, STAGES, run_stages
from lotledger.jobs.restatement import apply_changes, find_changes, restate
from lotledger.plans.matching import Rules
from lotledger.session import settings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY, RETURN_LINES
from lotledger.sources.target import Target
from tests.extracts import ExtractBuilder, utc
from tests.support import (
    STATIC_SHUFFLE_CONF,
    assert_matches_definition,
    bag,
    list_data_files,
    record_plans,
    count_shuffles_with_column,
)

MAIN_JOB = "return_accounting_transactions"


def test_staged_extract_reconciles_the_same_as_source(spark, hostile_extract, tmp_path):
    jobs.stage_sources(spark, hostile_extract, str(tmp_path))
    assert_matches_definition(
        jobs.return_accounting_transactions(spark, str(tmp_path)),
        MAIN_JOB,
        hostile_extract,
    )


def test_staging_preserves_special_partition_values(spark, tmp_path):
    builder = ExtractBuilder()
    for sequence, code in enumerate([None, "", " ", "empty", "007", "a/b=%+ é", "ar "]):
        builder.post(
            1, 5, place=sequence, gl_interface_srce=code, gl_interface_docty=code
        )
    source = builder.write(tmp_path / "source")
    target = str(tmp_path / "staged")
    jobs.stage_sources(spark, source, target)
    assert bag(Extract.from_folder(spark, target)[LEDGER]) == bag(
        Extract.from_folder(spark, source)[LEDGER]
    )


def test_staging_rejects_source_path_as_target(spark, tmp_path):
    source = ExtractBuilder().write(tmp_path)
    with pytest.raises(FileExistsError):
        jobs.stage_sources(spark, source, source)
    assert (tmp_path / LEDGER.file_name).is_file()


def test_restart_reuses_completed_stages_and_rebuilds_incomplete_stage(
    spark, hostile_extract, tmp_path
):
    assert (
        run_stages(spark, hostile_extract, str(tmp_path), stop_after=MATCHES).count()
        == 2
    )
    assert not (tmp_path / FAILURES).exists()
    allocation_files = list_data_files(tmp_path / ALLOCATION)
    (tmp_path / MATCHES / "_SUCCESS").unlink()
    min(list_data_files(tmp_path / MATCHES)).unlink()

    run_stages(spark, hostile_extract, str(tmp_path))
    assert list_data_files(tmp_path / ALLOCATION) == allocation_files
    for stage in STAGES:
        assert_matches_definition(
            Target(spark, str(tmp_path)).read(stage.name), stage.name, hostile_extract
        )


def test_run_stages_supports_include_passing_and_rejects_changed_source_or_rules(
    spark, hostile_extract, tmp_path
):
    rules = Rules(include_passing=True)
    erp = Extract.from_folder(spark, hostile_extract)
    run_stages(spark, erp, str(tmp_path), rules=rules)
    assert_matches_definition(
        Target(spark, str(tmp_path)).read(MAIN_JOB), f"{MAIN_JOB}_full", hostile_extract
    )
    filtered_erp = erp.replacing(
        {RETURN_LINES: erp[RETURN_LINES].filter("so_rtdtl_key > 0")}
    )
    with pytest.raises(ValueError, match="other rules, so_rtdtl_tbl;"):
        run_stages(spark, filtered_erp, str(tmp_path))


def test_overlapping_loads_match_full_run_without_rewriting_files(
    spark, hostile_extract, tmp_path
):
    merge_load(spark, hostile_extract, str(tmp_path), CATCH_UP_LOAD)
    first_load_files = list_data_files(tmp_path)
    assert_matches_definition(
        merge_load(spark, hostile_extract, str(tmp_path), HISTORICAL_LOAD),
        MAIN_JOB,
        hostile_extract,
    )
    assert first_load_files < list_data_files(tmp_path)


@pytest.fixture
def before_and_after_adjustments(tmp_path):
    """Return extracts before and after adjustments: memo 1 fails only before, memo 2 only after, memo 3 in both."""
    builder = ExtractBuilder()
    for memo, posted_amount in [(1, 90), (2, 100), (3, 50)]:
        builder.memo(memo, [100])
        builder.post(memo, posted_amount)
    before_path = builder.write(tmp_path / "before")
    builder.adjust(1, -10)
    builder.adjust(2, -10)
    return before_path, builder.write(tmp_path / "after")


def test_merge_load_deletes_stale_rows(spark, before_and_after_adjustments, tmp_path):
    load_results = [
        merge_load(spark, source, str(tmp_path), FULL_LOAD)
        for source in before_and_after_adjustments
    ]
    assert [bag(df, "subpost_number") for df in load_results] == [
        Counter([(1,), (3,)]),
        Counter([(2,), (3,)]),
    ]


def test_apply_changes_is_idempotent(spark, before_and_after_adjustments, tmp_path):
    before_path, after_path = before_and_after_adjustments
    published_df = merge_load(spark, before_path, str(tmp_path), FULL_LOAD)
    changes_df = find_changes(Extract.from_folder(spark, after_path), published_df)
    assert bag(changes_df, "change", "subpost_number") == Counter(
        [("delete", 1), ("insert", 2)]
    )
    table = maintained_table(Target(spark, str(tmp_path)))
    for _ in range(2):
        apply_changes(table, changes_df)
        assert_matches_definition(table.read(), MAIN_JOB, after_path)


def test_restated_table_matches_run_with_all_adjustments(
    spark, hostile_extract, tmp_path
):
    jobs.transactions_restatement(spark, hostile_extract, str(tmp_path))
    assert_matches_definition(
        maintained_table(Target(spark, str(tmp_path))).read(), MAIN_JOB, hostile_extract
    )


def test_restatement_skips_lines_not_yet_loaded(spark, hostile_extract, tmp_path):
    merge_load(spark, hostile_extract, str(tmp_path), HISTORICAL_LOAD)
    assert (
        restate(spark, hostile_extract, str(tmp_path), utc(2016, 1, 1)).collect() == []
    )


def test_republishing_overwrites_only_target_period_partitions(spark, tmp_path):
    def write_extract(name, *postings):
        builder = ExtractBuilder()
        builder.memo(1, [1])
        for sequence, (company, posting_date, amount) in enumerate(postings):
            builder.restock(
                1,
                1,
                amount,
                sequence,
                gl_cmp_key=company,
                gl_interface_date=posting_date,
            )
        return builder.write(tmp_path / name)

    march = utc(2016, 3, 31, 23, 59, 59)
    april = utc(2016, 4, 1)
    first_source = write_extract(
        "first", (1, march, 5), (None, march, 7), (1, april, 8), (None, None, 9)
    )
    second_source = write_extract(
        "second", (1, march, 50), (None, march, 70), (3, march, 60), (1, april, 80)
    )
    publish(spark, first_source, str(tmp_path))
    other_period_files = {
        path
        for path in list_data_files(tmp_path / PUBLISHED_TABLE)
        if "period=2016-03" not in path.parts
    }

    manifest_df = publish(spark, second_source, str(tmp_path), "2016-03")
    expected = [
        (1, "2016-03", 50),
        (None, "2016-03", 70),
        (3, "2016-03", 60),
        (1, "2016-04", 8),
        (None, "unknown", 9),
    ]
    assert bag(manifest_df, "company_number", "period", "debit_amount") == Counter(
        expected
    )
    published_files = list_data_files(tmp_path / PUBLISHED_TABLE)
    assert len(other_period_files) == 2 and other_period_files < published_files

    publish(spark, write_extract("third", (1, march, 6)), str(tmp_path), "2016-03")
    manifest_df = Target(spark, str(tmp_path)).read(MANIFEST_TABLE)
    assert bag(manifest_df, "company_number", "period", "debit_amount") == Counter(
        [(1, "2016-03", 6), *expected[3:]]
    )
    assert other_period_files < list_data_files(tmp_path / PUBLISHED_TABLE)
    assert len(spark.read.parquet(str(tmp_path / PUBLISHED_TABLE)).columns) == 47


@pytest.mark.parametrize("period", ["2016-3", "../2016-03", "March"])
def test_publish_rejects_malformed_period(spark, empty_extract, tmp_path, period):
    with pytest.raises(ValueError):
        publish(spark, empty_extract, str(tmp_path), period)


def test_validation_routes_all_rows_of_a_line_to_either_clean_or_quarantine(
    spark, hostile_extract, tmp_path
):
    violations_df = audits.ledger_validation(spark, hostile_extract, str(tmp_path))
    clean_df, quarantined_df = (
        Target(spark, str(tmp_path)).read(name)
        for name in (CLEAN_TABLE, QUARANTINE_TABLE)
    )
    ledger_df = Extract.from_folder(spark, hostile_extract)[LEDGER].distinct()
    assert bag(clean_df) and bag(clean_df) + bag(
        quarantined_df.drop("broken_rules")
    ) == bag(ledger_df)
    assert (
        bag(quarantined_df, *LEDGER_LINE_KEY).keys()
        == bag(violations_df, *LEDGER_LINE_KEY).keys()
    )


def test_final_stage_prefilters_matches_and_limits_return_line_shuffles(
    spark, tmp_path, monkeypatch
):
    builder = ExtractBuilder()
    recorded_plans = record_plans(spark, monkeypatch)
    for memo, posted_amount in [(1, 100), (2, 50)]:
        builder.memo(memo, [100])
        builder.post(memo, posted_amount)
    with settings(spark, STATIC_SHUFFLE_CONF):
        run_stages(spark, builder.write(tmp_path / "source"), str(tmp_path))
    assert bag(
        Target(spark, str(tmp_path)).read(MAIN_JOB), "subpost_number", "type"
    ) == Counter([(2, 5)])
    assert any(
        "BroadcastHashJoin LeftSemi" in plan and "max_gl_row_count" in plan
        for plan in recorded_plans
    )
    assert count_shuffles_with_column("so_rtdtl_whstoretu", recorded_plans) == 3
