"""Test helpers for comparing results and inspecting query plans."""

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from lotledger.definitions import sql_definition

# Disable automatic broadcast joins and AQE to get static plans that shuffle as they would for large tables.
STATIC_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


def run_sql(sql, extract_dir):
    """Run DuckDB SQL over the tables in an extract directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(extract_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_definition(result_df, query_name, extract_dir):
    """Assert that a result's schema and rows, including duplicates, match the named SQL definition.

    Returns the number of rows compared.
    """
    actual, expected = result_df.toArrow(), run_sql(
        sql_definition(query_name), extract_dir
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in expected.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (column, "ascending")
        for column in expected.column_names
        if column not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for column in float_columns:
        assert actual[column].is_null() == expected[column].is_null()
        actual_values, expected_values = (
            table[column].drop_null().to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9, abs=1e-9)
    return expected.num_rows


def bag(rows, *columns):
    """Collect a DataFrame, or only the given columns, as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def list_data_files(directory):
    """Return the Parquet files under a directory. Spark never reuses a file name, so equal sets mean no rewrite."""
    return set(Path(directory).rglob("part-*.parquet"))


def get_physical_plan(rows):
    """Return the formatted physical plan of a DataFrame."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(rows):
    """Run a filtered scan and return the number of rows read from files after data skipping."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def record_plans(spark, monkeypatch):
    """Return a list that captures the physical plan of every subsequent Parquet write and ``take`` call."""
    plans = []
    dataframe_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    original_take = dataframe_cls.take
    original_parquet = writer_cls.parquet

    def spy_take(rows, count):
        plans.append(get_physical_plan(rows))
        return original_take(rows, count)

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "take", spy_take)
    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    return plans


def count_shuffles_with_column(column_pattern, plans):
    """Count the shuffles in the given plans that include a column whose name matches the pattern."""
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return sum(
        bool(
            re.match(r"\s*\(\d+\) Exchange\b", node) and re.search(column_pattern, node)
        )
        for node in nodes
    )


def measure_shuffle_bytes(rows):
    """Execute a DataFrame and return its uncompressed shuffle size in bytes. Requires `STATIC_SHUFFLE_CONF`."""
    rows.collect()
    total_bytes = 0
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total_bytes
