"""Tests that corpus queries expressible in SQL match their SQL definitions."""

import duckdb
import pytest

from lotledger.definitions import sql_definition
from lotledger.llm import queries


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.benchmark_contamination]
)
def test_query_matches_sql_definition(spark, medium_extract, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{medium_extract}/{name}.parquet").create_view(name)
    expected = connection.sql(sql_definition(query.__name__))
    actual = query(spark, medium_extract)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
