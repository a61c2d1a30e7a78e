"""Parquet tables updated in batches, for incremental loads and streams.

Each batch is written to its own directory and becomes visible only once that write commits. Write
cost therefore scales with the batch size, readers never see a partial write, and rewriting the
last batch is idempotent.

Before a write, every `FAN_IN` directories with the same number of batches are compacted into one.
A table of n batches is thus read from about log n directories, and each row is rewritten about
log n times. Directories superseded by compaction are no longer read and can be cleaned up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import join_null_safe, union_by_name
from lotledger.operators.sieve import candidates, split_join_candidates
from lotledger.sources import files
from lotledger.sources.ranges import range_partition_by
from lotledger.sources.target import Target, is_complete, write_with_success_marker

FAN_IN = 8


class AppendTable:
    """An append-only table. Setting ``sorted_by`` enables data skipping for filters on that column."""

    def __init__(self, target: Target, name: str, sorted_by: str | None = None):
        self.spark = target.spark
        self.path = target.claim(name)
        self.sorted_by = sorted_by

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write the rows as ``batch_id``, which defaults to the ID after the last committed batch."""
        self._write(df.withColumn("_live", F.lit(True)), batch_id)

    def read(self, before: float = inf) -> DataFrame:
        """Read the table as of the last committed batch below ``before``. Later batches don't affect the result."""
        return (
            self._current(self._spans(before)).filter("_live").drop("_batch", "_live")
        )

    def last_batch(self, before: float = inf) -> int:
        """Return the ID of the last committed batch below ``before``, or -1 if there is none."""
        spans = self._spans(before)
        return spans[-1][-1] if spans else -1

    def compact(self) -> None:
        """Compact the table into one snapshot. Don't call this while a stream has an unfinished batch on it."""
        self._compact(self._spans())

    def _current(self, spans: Sequence[range]) -> DataFrame:
        """Read the given batch ranges, excluding rows superseded by later batches."""
        return self._stored(spans)

    def _write(self, df: DataFrame, batch_id: int | None) -> None:
        resolved_id = self.last_batch() + 1 if batch_id is None else batch_id
        while len(tail := self._spans(resolved_id)[-FAN_IN:]) == FAN_IN and len(
            tail[0]
        ) <= len(tail[-1]):
            self._compact(tail)
        if self.sorted_by:
            df = df.sortWithinPartitions(self.sorted_by)
        write_with_success_marker(
            df.withColumn("_batch", F.lit(resolved_id)),
            self._folder(range(resolved_id, resolved_id + 1)),
        )

    def _compact(self, spans: Sequence[range]) -> None:
        if len(spans) > 1:
            merged_span = range(spans[0].start, spans[-1].stop)
            df = self._current(spans)
            if merged_span.start == 0:
                df = df.filter("_live").withColumn("_batch", F.lit(0))
            write_with_success_marker(
                range_partition_by(df, self.sorted_by) if self.sorted_by else df,
                self._folder(merged_span),
            )

    def _stored(self, spans: Sequence[range]) -> DataFrame:
        if not spans:
            raise FileNotFoundError(f"{self.path} has no complete batch yet.")
        return self.spark.read.parquet(*map(self._folder, spans))

    def _spans(self, before: float = inf) -> list[range]:
        """Return the batch ID range of each directory that makes up the table, in order."""
        listed_spans = []
        for name in files.children(self.spark, self.path):
            if re.fullmatch(r"(batch|batches-\d+|snapshot)-\d+", name):
                prefix, *batch_ids = name.split("-")
                listed_spans.append(
                    range(
                        0 if prefix == "snapshot" else int(batch_ids[0]),
                        int(batch_ids[-1]) + 1,
                    )
                )
        spans = []
        for span in sorted(listed_spans, key=lambda span: (span.start, -span.stop)):
            is_next = (
                span.start >= (spans[-1].stop if spans else 0) and span[-1] < before
            )
            if is_next and is_complete(self.spark, self._folder(span)):
                spans.append(span)
        return spans

    def _folder(self, span: range) -> str:
        prefix = (
            "batch"
            if len(span) == 1
            else "snapshot" if span.start == 0 else f"batches-{span.start:08d}"
        )
        return f"{self.path}/{prefix}-{span[-1]:08d}"


class UpsertTable(AppendTable):
    """A table in which each batch replaces all existing rows for the keys it contains.

    A key can have any number of rows, and key matching is null-safe.
    """

    def __init__(self, target: Target, name: str, key: Sequence[str]):
        super().__init__(target, name)
        self.key = key

    def merge(
        self, df: DataFrame, batch_id: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert the rows by key, and also delete existing rows for the keys in ``clear``."""
        changes_df = df.withColumn("_live", F.lit(True))
        if clear is not None and self.last_batch() >= 0:
            tombstones_df = clear.select(*self.key, F.lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, batch_id)

    def _current(self, spans: Sequence[range]) -> DataFrame:
        # Rows in the last directory are never superseded, and rows in the first supersede nothing.
        last_span_df = self._stored(spans[-1:])
        if len(spans) == 1:
            return last_span_df
        updated_keys_df = self._stored(spans[1:]).select(*self.key, "_batch")
        latest_batch_df = updated_keys_df.groupBy(*self.key).agg(
            F.max("_batch").alias("_newest")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df,
                latest_batch_df,
                self.key,
                "left_anti",
                F.col("_batch") < F.col("_newest"),
            )

        # Prefiltering on keys keeps or drops most rows, so only the remaining candidates are shuffled with all columns.
        maybe_updated_df, unchanged_df = split_join_candidates(
            self._stored(spans[:-1]), updated_keys_df, self.key
        )
        maybe_current_df = candidates(
            maybe_updated_df,
            drop_superseded(maybe_updated_df.select(*self.key, "_batch")),
            self.key,
        )
        return union_by_name(
            [unchanged_df, drop_superseded(maybe_current_df), last_span_df]
        )


class AggregateTable(AppendTable):
    """A table with one row of metrics per key, to which each batch appends partial aggregates.

    ``aggregations`` maps each metric column to an aggregate function, such as ``F.sum``. The function
    must give the same result when it is reapplied to partial aggregates.
    """

    def __init__(
        self,
        target: Target,
        name: str,
        key: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(target, name)
        self.key = key
        self.figures = aggregations

    def _write(self, df: DataFrame, batch_id: int | None) -> None:
        super()._write(self._condensed(df), batch_id)

    def _current(self, spans: Sequence[range]) -> DataFrame:
        return self._condensed(self._stored(spans))

    def _condensed(self, df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        agg_exprs = (
            agg_func(name).cast(dtypes[name]).alias(name)
            for name, agg_func in self.figures.items()
        )
        return (
            df.groupBy(*self.key)
            .agg(*agg_exprs)
            .withColumns({"_live": F.lit(True), "_batch": F.lit(0)})
        )
