"""Read and write staged extracts, which have pre-normalised codes and a partitioned ledger.

Filters on codes are pushed down to the scan of a staged table, and filters on the ledger's source
and document type prune partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources import files
from lotledger.sources.schemas import LEDGER, SourceTable
from lotledger.sources.target import Target, write_with_success_marker

# For each table, maps the code columns it is partitioned by to their partition column names.
PARTITION_COLUMNS = {
    LEDGER: {"gl_interface_srce": "source", "gl_interface_docty": "document_type"}
}

# Spark writes empty strings to the null partition. This lowercase sentinel can't collide with a normalised code.
EMPTY_CODE = "empty"

_MARKER = "_STAGED"


def write_table(target: Target, table: SourceTable, df: DataFrame) -> DataFrame:
    """Overwrite the target's staged table with already normalised rows, and return that table."""
    path = target.claim(table.file_name)
    partition_cols = PARTITION_COLUMNS.get(table, {})
    partition_exprs = (
        _encode_partition_value(code_col).alias(name)
        for code_col, name in partition_cols.items()
    )
    write_with_success_marker(
        df.select(*table.columns, *partition_exprs), path, *partition_cols.values()
    )
    files.touch(target.spark, f"{path}/{_MARKER}")
    return read_table(target.spark, target.folder, table)


def is_staged(spark: SparkSession, directory: str, table: SourceTable) -> bool:
    """Return whether the table in this directory was written by `write_table`."""
    return files.exists(spark, f"{directory}/{table.file_name}/{_MARKER}")


def read_table(spark: SparkSession, directory: str, table: SourceTable) -> DataFrame:
    """Read a staged table, deriving codes from their partition columns so that filters on them prune partitions."""
    schema = table.schema
    partition_cols = PARTITION_COLUMNS.get(table, {})
    for name in partition_cols.values():
        schema.add(name, "string")
    df = spark.read.schema(schema).parquet(f"{directory}/{table.file_name}")
    return df.withColumns(
        {
            code_col: _decode_partition_value(name)
            for code_col, name in partition_cols.items()
        }
    ).select(*table.columns)


def _encode_partition_value(code_col: str) -> Column:
    return F.when(F.col(code_col) == "", EMPTY_CODE).otherwise(F.url_encode(code_col))


def _decode_partition_value(partition_col: str) -> Column:
    return F.when(F.col(partition_col) == EMPTY_CODE, "").otherwise(
        F.url_decode(partition_col)
    )
