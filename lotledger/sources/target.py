"""The output directory for a job's result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources import files, scratch


class Target:
    """A directory of named Parquet tables. Defaults to a temporary one that does not outlive the application.

    The directory itself is never overwritten. A table is overwritten only if this library created it,
    so a mistyped target path cannot destroy a source table or unrelated data.
    """

    def __init__(self, spark: SparkSession, directory: str | None = None):
        self.spark = spark
        self.folder = directory or scratch.new_folder(spark, "target")

    def claim(self, name: str) -> str:
        """Mark the table as owned by this library, and return its path."""
        path = f"{self.folder}/{name}"
        marker = f"{self.folder}/_lotledger/{name}"
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by lotledger; choose another target."
                )
            files.touch(self.spark, marker)
        return path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with the DataFrame, and return the stored table."""
        path = self.claim(name)
        write_with_success_marker(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """Read a table stored by `write`."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table exists and was fully written."""
        return is_complete(self.spark, f"{self.folder}/{name}")


def write_with_success_marker(
    df: DataFrame, path: str, *partition_cols: str, **options: str | int
) -> None:
    """Overwrite a path from `Target.claim` and add ``_SUCCESS``, even on clusters that disable success markers."""
    df.write.mode("overwrite").options(**scratch.ZSTD_OPTIONS | options).parquet(
        path, partitionBy=list(partition_cols) or None
    )
    files.touch(df.sparkSession, f"{path}/_SUCCESS")


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `write_with_success_marker` completed for the path."""
    return files.exists(spark, f"{path}/_SUCCESS")
