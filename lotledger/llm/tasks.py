"""Helpers for running NumPy code inside Spark tasks on size-limited batches of rows."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotledger.sources import files, scratch

MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 2048

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[list], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing existing columns with the same names.

    ``compute`` maps a list of ``source`` values to one tuple per value. Only that column is sent
    to the Python worker, where it is processed in batches from `iter_batches`.
    """
    distribute_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_batches(batch):
                yield pa.array(list(compute(values.to_pylist())), arrow_type)

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter on its result and again for the output.
    compute_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    temp_column = "_" * (1 + max(map(len, df.columns)))
    computed = df.withColumn(temp_column, compute_udf(source))
    return computed.withColumns(
        {name: F.col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def iter_batches(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches within `MAX_BATCH_ROWS` and `MAX_BATCH_BYTES`; an oversized row gets its own batch."""
    if len(values) > 1 and (
        len(values) > MAX_BATCH_ROWS or values.nbytes > MAX_BATCH_BYTES
    ):
        yield from iter_batches(values[: len(values) // 2])
        yield from iter_batches(values[len(values) // 2 :])
    elif len(values):
        yield values


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including executors added later."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    # A package loaded from an archive was shipped with --py-files, so the executors already have it.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Use a fresh context to keep the folder out of any open scratch scope, since it must outlive them all.
        path = f"{Context().run(scratch.new_folder, spark, 'code')}/lotledger.zip"
        files.write_bytes(spark, path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
