"""Publish transactions partitioned by company and month."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import timestamp_literal, utc_day
from lotledger.functions.money import total
from lotledger.plans.ledger import ENTRY_AMOUNT, ENTRY_KEY
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.scope import scope_to_postings
from lotledger.plans.transactions import Reconciler
from lotledger.sources import files, scratch
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER
from lotledger.sources.target import Target, write_with_success_marker

PUBLISHED_TABLE = "transactions_by_period"
MANIFEST_TABLE = "published_manifest"
PARTITION_COLUMNS = ("company_number", "period")
UNKNOWN_PERIOD = "unknown"

# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def transactions_period_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reload_period: str = "2016-03",
) -> DataFrame:
    """Publish all periods, republish ``reload_period``, then write and return the manifest."""
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    path = target_tables.claim(PUBLISHED_TABLE)
    with scratch.scope(spark):
        reconciler = Reconciler.of(extract).stored(by_key=False)
        _publish_all(reconciler, extract[LEDGER], path)
        return target_tables.write(
            MANIFEST_TABLE,
            build_manifest(
                _publish_period(reconciler, extract[LEDGER], path, reload_period)
            ),
        )


def publish(
    spark: SparkSession,
    source: Source,
    target: str,
    period: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the partitions of one period ('YYYY-MM' or 'unknown'), or of all periods by default.

    With ``period``, only its ledger rows are reconciled, and companies that no longer have rows in it
    get an empty partition. Writes and returns the manifest of all published data (see `build_manifest`).
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    path = target_tables.claim(PUBLISHED_TABLE)
    with scratch.scope(spark):
        if period is None:
            published_df = _publish_all(
                Reconciler.of(extract, rules), extract[LEDGER], path
            )
        else:
            reconciler = Reconciler.of(
                scope_to_postings(extract, _filter_by_period(extract[LEDGER], period)),
                rules,
            )
            published_df = _publish_period(reconciler, extract[LEDGER], path, period)
    return target_tables.write(MANIFEST_TABLE, build_manifest(published_df))


def build_manifest(published_df: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct ledger line counts, and debit and credit totals per company and period."""
    side = F.col("accounting_transaction_amount_type_name")
    return published_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("transaction_rows"),
        F.count_distinct(*ENTRY_KEY).alias("ledger_lines"),
        total(F.when(side == "debit", F.col(ENTRY_AMOUNT))).alias("debit_amount"),
        total(F.when(side == "credit", F.col(ENTRY_AMOUNT))).alias("credit_amount"),
    )


def _publish_all(reconciler: Reconciler, ledger_df: DataFrame, path: str) -> DataFrame:
    return _write(reconciler.transactions(ledger_df), path, "static")


def _publish_period(
    reconciler: Reconciler, ledger_df: DataFrame, path: str, period: str
) -> DataFrame:
    transactions_df = scratch.materialize(
        reconciler.transactions(_filter_by_period(ledger_df, period)), "period"
    )
    _clear_stale_partitions(transactions_df, path, period)
    return _write(transactions_df, path, "dynamic")


def _filter_by_period(ledger_df: DataFrame, period: str) -> DataFrame:
    """Filter the ledger to one period, using a range predicate that can be pushed down to the Parquet scan."""
    posting_date = F.col("gl_interface_date")
    if period == UNKNOWN_PERIOD:
        return ledger_df.filter(posting_date.isNull())
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", period):
        raise ValueError(
            f"A period is 'YYYY-MM' or {UNKNOWN_PERIOD!r}, not {period!r}."
        )
    start = datetime.strptime(period, "%Y-%m")
    end = (start + timedelta(days=31)).replace(day=1)
    return ledger_df.filter(
        (posting_date >= timestamp_literal(start))
        & (posting_date < timestamp_literal(end))
    )


def _write(transactions_df: DataFrame, path: str, overwrite_mode: str) -> DataFrame:
    month = F.date_format(utc_day("accounting_transaction_datetime"), "yyyy-MM")
    output_df = transactions_df.withColumn(
        "period", F.coalesce(month, F.lit(UNKNOWN_PERIOD))
    )
    # Rebalance so that small partitions get a single file and large ones are split across tasks.
    writer = (
        output_df.hint("rebalance", *PARTITION_COLUMNS)
        .write.options(**scratch.ZSTD_OPTIONS)
        .partitionBy(*PARTITION_COLUMNS)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
    return output_df.sparkSession.read.schema(output_df.schema).parquet(path)


def _clear_stale_partitions(transactions_df: DataFrame, path: str, period: str) -> None:
    """Write an empty partition for each company that no longer has rows in the period.

    Dynamic partition overwrite replaces only partitions present in the new data, so these would go stale.
    """
    spark = transactions_df.sparkSession
    existing_partitions = [
        name
        for name in files.children(spark, path)
        if files.exists(spark, f"{path}/{name}/period={period}")
    ]
    company = F.coalesce(F.col("company_number").cast("string"), F.lit(NULL_PARTITION))
    incoming_partitions_df = transactions_df.select(
        F.concat(F.lit("company_number="), company).alias("folder")
    )
    active_partitions = {
        row.folder
        for row in incoming_partitions_df.filter(
            F.col("folder").isin(existing_partitions)
        )
        .distinct()
        .collect()
    }
    for partition in existing_partitions:
        if partition not in active_partitions and re.fullmatch(
            f"company_number=(-?[0-9]+|{NULL_PARTITION})", partition
        ):
            write_with_success_marker(
                transactions_df.drop("company_number").limit(0),
                f"{path}/{partition}/period={period}",
            )
