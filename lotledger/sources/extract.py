"""Load the ERP extract's tables, validating their schemas and normalising their codes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import normalize_code
from lotledger.session import run_concurrently
from lotledger.sources import catalog, staged
from lotledger.sources.schemas import CODES, SourceTable

# Broadcast the code lookup table up to this many rows; use a shuffle join above that.
BROADCAST_CODE_ROWS = 10_000


class Extract:
    """The source tables of one run; ``erp[LEDGER]`` returns a table's rows, including duplicates.

    Tables are opened lazily, so a job needs only the tables that it reads.
    ``reader`` returns a raw table, so an extract can be backed by any source that Spark can read.
    """

    def __init__(self, spark: SparkSession, reader: Callable[[SourceTable], DataFrame]):
        self._spark = spark
        self._read = reader
        self._tables: dict[SourceTable, DataFrame] = {}
        self.folder: str | None = None
        self.database: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, directory: str) -> Extract:
        """Create an extract from ``<directory>/<table name>.parquet`` paths, each a file or a directory."""
        extract = cls(
            spark, lambda table: spark.read.parquet(f"{directory}/{table.file_name}")
        )
        extract.folder = directory
        return extract

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Extract:
        """Create an extract from ``database`` or ``catalog.database``, in a layout `catalog.read_table` supports."""
        extract = cls(spark, partial(catalog.read_table, spark, database))
        extract.database = database
        return extract

    def __getitem__(self, table: SourceTable) -> DataFrame:
        if table not in self._tables:
            if self.folder is not None and staged.is_staged(
                self._spark, self.folder, table
            ):
                self._tables[table] = staged.read_table(self._spark, self.folder, table)
            else:
                self._tables[table] = conform_to_schema(self._read(table), table)
        return self._tables[table]

    def open(self, *tables: SourceTable) -> None:
        """Open several tables concurrently, so that their file listings and schema lookups overlap."""
        run_concurrently(
            self._spark,
            (
                partial(self.__getitem__, table)
                for table in tables
                if table not in self._tables
            ),
        )

    def replacing(self, overrides: Mapping[SourceTable, DataFrame]) -> Extract:
        """Return a copy with some tables replaced by DataFrames already passed through `conform_to_schema`."""
        extract = Extract(self._spark, self._read)
        extract.folder, extract.database = self.folder, self.database
        extract._tables = {**self._tables, **overrides}
        return extract

    def once(self, table: SourceTable, *columns: str) -> DataFrame:
        """Select the table's key and the given columns, and remove duplicate rows."""
        return self[table].select(*table.key, *columns).distinct()

    @cached_property
    def codes(self) -> DataFrame:
        """The code lookup table, with a broadcast hint if it has at most `BROADCAST_CODE_ROWS` rows."""
        codes_df = self[CODES]
        return (
            F.broadcast(codes_df)
            if codes_df.offset(BROADCAST_CODE_ROWS).isEmpty()
            else codes_df
        )


Source = str | Extract


def open_extract(spark: SparkSession, source: Source) -> Extract:
    """Open the extract at a directory path, or return ``source`` unchanged if it is already an `Extract`."""
    return source if isinstance(source, Extract) else Extract.from_folder(spark, source)


def conform_to_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Validate a DataFrame against the table's schema, select the declared columns and normalise codes."""
    table.check(df.schema)
    if df.columns != list(table.columns):
        df = df.select(*table.columns)
    return df.withColumns({name: normalize_code(name) for name in table.codes})
