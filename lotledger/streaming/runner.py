"""Shared source, checkpoint and execution logic for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.joins import union_by_name
from lotledger.operators.sieve import split_join_candidates
from lotledger.session import run_concurrently
from lotledger.sources import catalog, files, scratch
from lotledger.sources.batches import AppendTable
from lotledger.sources.extract import Source, conform_to_schema, open_extract
from lotledger.sources.ranges import near_keys
from lotledger.sources.schemas import SourceTable
from lotledger.sources.target import Target, is_complete, write_with_success_marker

# By default, a stream splits its backlog of files into this many micro-batches, subject to a size cap.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    files_per_batch: the maximum number of files that a micro-batch reads from a feed.
    interval: run indefinitely and poll for new files at this interval, e.g. '1 minute'. If
        unset, the stream stops after processing the data that was available at startup.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamingJob:
    """A streaming job, named after the table that it maintains in its target."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Source,
        target: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self.name = name
        self.erp = open_extract(spark, source)
        self.target = Target(spark, target)
        self.pace = pace
        if self.erp.folder is None and self.erp.database is None:
            raise ValueError(
                "A stream follows the tables of a folder or of a catalog's database."
            )

    def feed(
        self, table: SourceTable, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Stream a table with normalised codes, applying ``transform`` to filter and project it.

        A catalog table or folder is streamed in place as files arrive. A single file is treated as an
        export: each run replays its transformed rows as a few part files, unless it is unchanged.
        """
        if self.erp.database is not None:
            name = f"{self.erp.database}.{table.name}"
            stream_df = self.spark.readStream.options(
                **self._options(self.spark.table(name))
            ).table(name)
            return transform(
                conform_to_schema(
                    catalog.cast_to_declared_types(stream_df, table), table
                )
            )
        path = f"{self.erp.folder}/{table.file_name}"
        if files.is_file(self.spark, path):
            return self._replayed(transform(self.erp[table]), table, path)
        backlog_df = self.spark.read.schema(table.schema).parquet(path)
        if backlog_df.inputFiles():
            table.check(self.spark.read.parquet(path).schema)
        stream_df = (
            self.spark.readStream.schema(backlog_df.schema)
            .options(**self._options(backlog_df))
            .parquet(path)
        )
        return transform(conform_to_schema(stream_df, table))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        keep_repeats: bool = False,
    ) -> None:
        """Call ``process_batch`` on each micro-batch, using this job's checkpoint and trigger settings.

        On restart, an interrupted batch is replayed with the same rows and batch ID. Each batch is
        materialized first, so it can be read several times. Unless ``keep_repeats`` is set, rows are
        deduplicated by partial aggregation, so even heavy duplication cannot overload a single task.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(self.spark):
                batch_df = batch_df if keep_repeats else batch_df.distinct()
                process_batch(
                    scratch.materialize(
                        batch_df, "batch", self.spark, **scratch.ZSTD_OPTIONS
                    ),
                    batch_id,
                )

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.target.claim(f"{self.name}.checkpoint")
        )
        query = writer.foreachBatch(on_batch).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_once_per_key(
        self,
        stream_df: DataFrame,
        key: Sequence[str],
        process_batch: Callable[[DataFrame, int], None],
        wide: bool = False,
    ) -> None:
        """Like `run`, but drop rows whose key appeared in any earlier batch. Null keys never count as seen.

        Seen keys are stored in a table sorted by the first key column, so a batch reads only the
        key ranges it needs. Set ``wide`` for wide rows: duplicates are then detected by key, so
        only rows with duplicate keys are shuffled.
        """
        seen_keys_table = AppendTable(
            self.target, f"{self.name}.keys", sorted_by=key[0]
        )

        def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
            seen_keys = None
            if seen_keys_table.last_batch(before=batch_id) >= 0:
                seen_keys = seen_keys_table.read(before=batch_id).filter(
                    near_keys(batch_df, key[0])
                )
            if wide:
                batch_df = _deduplicate_batch(batch_df, key, seen_keys)
            elif seen_keys is not None:
                batch_df = batch_df.join(seen_keys, list(key), "left_anti")
            steps = [
                lambda: process_batch(batch_df, batch_id),
                lambda: seen_keys_table.append(
                    batch_df.select(*key).dropna(), batch_id
                ),
            ]
            run_concurrently(self.spark, steps)

        self.run(stream_df, process_new_rows, keep_repeats=wide)

    def _replayed(self, df: DataFrame, table: SourceTable, path: str) -> DataFrame:
        if self.pace.interval:
            raise ValueError(
                f"{path} is a single file, which a running stream cannot follow; deliver to a folder."
            )
        staging_dir = self.target.claim(f"{self.name}.{table.name}")
        version_dir = f"{staging_dir}/{files.get_file_version(self.spark, path)}"
        if not is_complete(self.spark, version_dir):
            write_with_success_marker(
                df, version_dir, maxRecordsPerFile=ceil(df.count() / BACKLOG_BATCHES)
            )
        options = self._options(self.spark.read.schema(df.schema).parquet(version_dir))
        return (
            self.spark.readStream.schema(df.schema)
            .options(**options)
            .parquet(f"{staging_dir}/*")
        )

    def _options(self, backlog_df: DataFrame) -> dict[str, str | int]:
        default_max_files = min(
            ceil(len(backlog_df.inputFiles()) / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
        )
        # With the default maxFileAge, Spark skips files over a week older than the newest one it has seen.
        return {
            "maxFilesPerTrigger": self.pace.files_per_batch
            or default_max_files
            or MAX_FILES_PER_BATCH,
            "maxFileAge": "36500d",
        }


def _deduplicate_batch(
    batch_df: DataFrame, key: Sequence[str], seen_keys: DataFrame | None
) -> DataFrame:
    """Return a materialized batch's distinct rows whose key is not in ``seen_keys``. The result is cheap to reread."""
    keys = batch_df.select(*key, F.lit(False).alias("_taken"))
    if seen_keys is not None:
        keys = union_by_name([keys, seen_keys.withColumn("_taken", F.lit(True))])
    key_counts = keys.groupBy(*key).agg(
        F.count("*").alias("_rows"), F.max("_taken").alias("_taken")
    )
    duplicate_keys = scratch.materialize(
        key_counts.filter("_rows > 1"), "repeated-keys"
    )
    candidates_df, unique_df = split_join_candidates(batch_df, duplicate_keys, key)
    unseen_df = candidates_df.distinct().join(
        duplicate_keys.filter("_taken"), list(key), "left_anti"
    )
    return unique_df.unionByName(scratch.materialize(unseen_df, "new-rows"))
