"""Tests for every CLI command, using an extract with one failing and one passing memo."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotledger.cli import main
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import CODES, RETURN_HEADERS, SITES, TABLES
from lotledger.sources.target import Target
from tests.extracts import ExtractBuilder, utc
from tests.support import bag


def build_sample_extract():
    builder = ExtractBuilder()
    for memo_id, posted_amount in [(1, 90), (2, 100)]:
        builder.memo(memo_id, [100])
        builder.post(
            memo_id,
            posted_amount,
            gl_interface_date=utc(2016, 3, 1),
            gl_interface_crtdt=utc(2016, 3, memo_id),
        )
    return builder


@pytest.fixture
def run(spark, tmp_path, capsys):
    source_dir = build_sample_extract().write(tmp_path / "source")

    def run_command(command_line):
        """Run a CLI command and return the rows of its printed summary."""
        main(
            [
                *command_line.split(),
                *([] if "--database" in command_line else ["--source", source_dir]),
                "--target",
                str(tmp_path),
            ],
            spark,
        )
        table = [
            row for row in capsys.readouterr().out.splitlines() if row.startswith("|")
        ]
        return [row.replace("|", " ").split() for row in table[1:]]

    return run_command


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Save the sample data as sixteen ERP tables (int keys, decimal(19,4) amounts) and return the CLI options to read them."""
    catalog_dir = tmp_path_factory.mktemp("catalog")
    extract = Extract.from_folder(
        spark, build_sample_extract().write(catalog_dir / "extract")
    )
    erp_types = {"id": "int", "money": "decimal(19,4)"}
    tables = {
        table.name: extract[table]
        .withColumns(
            {
                name: F.col(name).cast(erp_types[kind])
                for name, kind in table.columns.items()
                if kind in erp_types
            }
        )
        .drop("en_item_key", "im_pack_key")
        for table in set(TABLES) - {SITES, CODES}
    }
    tables[RETURN_HEADERS.name] = tables[RETURN_HEADERS.name].withColumn(
        "ar_bill_key", F.lit(5)
    )
    lookup_tables = {
        "en_bill_tbl": "5 AS en_bill_key, 77 AS en_cust_key",
        "en_ship_tbl": "5L AS en_ship_key, 88 AS en_cust_key",
        "en_sltyp_tbl": "'std ' AS en_sltyp_key, 'Standard' AS en_sltyp_desc, '01' AS en_sltyp_glid",
        "gl_appcd_tbl": "'ar' AS gl_appcd_key, 'Receivables' AS gl_appcd_desc",
        "gl_appdoc_tbl": "'AR' AS gl_appcd_key, 'c' AS gl_appdoc_key, 'Credit memo' AS gl_appdoc_desc",
        "en_prod_tbl": "1 AS en_prod_key, 'bolt ' AS en_item_key, 'box' AS im_pack_key",
    }
    spark.sql(f"CREATE DATABASE erp LOCATION '{catalog_dir}/tables'")
    for name, df in (
        tables
        | {
            name: spark.sql(f"SELECT {select_list}")
            for name, select_list in lookup_tables.items()
        }
    ).items():
        df.write.saveAsTable(f"erp.{name}")
    return "--catalog spark_catalog --database erp"


def test_catalog_source_produces_transactions_with_material_ids(
    spark, run, catalog, tmp_path
):
    assert run(f"reconcile --with-materials {catalog}") == [["5", "1"]]
    stored_df = Target(spark, str(tmp_path)).read("transactions_with_materials")
    actual = bag(
        stored_df,
        "material_id",
        "billing_customer_code",
        "source_name",
        "document_type_name",
    )
    assert actual == Counter([("BOLT-BOX", 77, "Receivables", "Credit memo")])
    run(f"report memo_product_materials {catalog}")
    assert bag(
        Target(spark, str(tmp_path)).read("memo_product_materials"), "material_id"
    ) == Counter([("BOLT-BOX",)])


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("resume", "return_accounting_transactions"),
        (
            "stream stream_return_accounting_transactions",
            "streamed_transactions/batch-*",
        ),
    ],
)
def test_resume_and_stream_accept_catalog_and_rule_options(
    spark, run, catalog, tmp_path, line, table
):
    run(f"{line} {catalog} --tolerance 0.5 --include-passing")
    assert bag(
        Target(spark, str(tmp_path)).read(table), "type", "rounded_gl_amount"
    ) == Counter([(2, 90), (2, 100)])


def test_report_and_stream_accept_only_supported_parameters(spark, run, tmp_path):
    run("report variance_threshold_sweep --set thresholds=0.1,0.2")
    assert bag(
        Target(spark, str(tmp_path)).read("variance_threshold_sweep"), "failing_lines"
    ) == Counter([(1,), (0,)])
    assert run("report open_return_aging --set as_of=2016-03-31") == [["0"]]
    for command_line in (
        "report late_postings --set as_of=2016-03-31",
        "stream stream_ledger_ingest --tolerance 0.5",
    ):
        with pytest.raises(SystemExit):
            run(command_line)


def test_reconcile_applies_options_and_overwrites_output_table(spark, run, tmp_path):
    assert run("reconcile --include-passing") == [["2", "1"], ["5", "1"]]
    assert run("reconcile --since 2015-01-01") == []
    stored_df = Target(spark, str(tmp_path)).read("return_accounting_transactions")
    assert (len(stored_df.columns), stored_df.count()) == (46, 0)


def test_merge_and_restate_share_a_table(run):
    assert run("merge --entered-before 2016-03-02") == [["5", "1"]]
    assert run("restate --close 2016-01-01 --tolerance 0.5") == [["delete", "1"]]


@pytest.mark.parametrize(
    ("line", "row"),
    [
        ("stage", ["so_rthdr_tbl", "2", "2"]),
        ("stage --memos-since 2015-01-01", ["so_rthdr_tbl", "2", "0"]),
        ("resume --stop-after round_allocation", ["round_allocation", "2", "0.0000"]),
        ("publish --period 2016-03", ["1", "2016-03", "1", "1", "90.0000", "0.0000"]),
        ("stream stream_ledger_ingest", ["2"]),
        ("star --entered-before 2016-03-02", ["5", "1"]),
        (
            "bridge --tolerance 0.5",
            "1 10 NULL 200.00 0.0000 -10.0000 0.0000 190.0000 0.0000 0.0000".split(),
        ),
    ],
)
def test_commands_print_output_summary(run, line, row):
    assert row in run(line)


def test_validate_reports_no_violations_for_clean_ledger(run):
    assert run("validate") == []


def test_report_is_written_to_table_of_same_name(spark, run, tmp_path):
    run("report late_postings")
    assert bag(
        Target(spark, str(tmp_path)).read("late_postings"), "line_count", "max_lag_days"
    ) == Counter([(2, 1)])
