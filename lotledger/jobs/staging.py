"""Load the ERP tables into a staged extract that any other job can use as its source."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.postings import is_document
from lotledger.jobs.reconcile import HISTORY_CUTOFF
from lotledger.operators.joins import lookup_join, union_by_name, semi_join
from lotledger.plans.adjustments import ALLOCATABLE_KEY_TYPE
from lotledger.plans.products import get_memo_products
from lotledger.plans.scope import filter_returns_after
from lotledger.session import run_concurrently
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    ACCOUNT_MASKS,
    ADJUSTMENTS,
    BRANCH_PRODUCT_KEY,
    LEDGER,
    MEMO_DETAILS,
    MEMO_HEADERS,
    PRODUCTS,
    RETURN_KEY,
    RETURN_HEADERS,
    RETURN_LINES,
    TABLES,
    SourceTable,
)
from lotledger.sources.staged import write_table
from lotledger.sources.target import Target


def stage_sources(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each table after applying `clean_source_table`, and return its source and staged row counts."""
    erp = open_extract(spark, source)
    erp.open(*TABLES)
    return _write_staged_tables(erp, erp, Target(spark, target))


def stage_sources_scoped(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Like `stage_sources`, but stage only the rows selected by `filter_to_memo_scope`."""
    erp = open_extract(spark, source)
    erp.open(*TABLES)
    return _write_staged_tables(
        erp, filter_to_memo_scope(erp, since), Target(spark, target)
    )


def clean_source_table(erp: Extract, table: SourceTable) -> DataFrame:
    """Return a table with normalised codes, dropping duplicates and products that no memo references.

    The ledger is not deduplicated, because the reconciliation counts its duplicate rows.
    """
    if table is PRODUCTS:
        return get_memo_products(erp)
    return (
        erp[table].distinct()
        if table in (ADJUSTMENTS, RETURN_HEADERS, ACCOUNT_MASKS)
        else erp[table]
    )


def filter_to_memo_scope(erp: Extract, since: datetime) -> Extract:
    """Filter an extract to the rows needed for memo processing.

    Keeps memo details that have a header, their products, allocatable adjustments, the headers
    of returns with lines dated after ``since``, and credit and debit memo postings.
    """
    details = lookup_join(
        erp[MEMO_DETAILS], erp[MEMO_HEADERS], MEMO_HEADERS.key, "left_semi"
    )
    branch_products = details.withColumnRenamed("in_brnch_key", "so_brnch_key")
    return erp.replacing(
        {
            MEMO_DETAILS: details,
            ADJUSTMENTS: erp[ADJUSTMENTS].filter(
                F.col("ar_dcmadj_keytyp") == ALLOCATABLE_KEY_TYPE
            ),
            RETURN_HEADERS: semi_join(
                filter_returns_after(erp, since)[RETURN_HEADERS],
                erp[RETURN_LINES],
                RETURN_KEY,
            ),
            ACCOUNT_MASKS: semi_join(
                erp[ACCOUNT_MASKS], branch_products, BRANCH_PRODUCT_KEY
            ),
            LEDGER: erp[LEDGER].filter(is_document("AR", "C", "D")),
        }
    )


def _write_staged_tables(
    source_extract: Extract, scoped_extract: Extract, target: Target
) -> DataFrame:
    def stage_table(table: SourceTable) -> DataFrame:
        staged_rows = write_table(
            target, table, clean_source_table(scoped_extract, table)
        )
        row_flags = (
            source_extract[table]
            .select(F.lit(False).alias("staged"))
            .union(staged_rows.select(F.lit(True)))
        )
        return row_flags.agg(
            F.lit(table.name).alias("source_table"),
            F.count_if(~F.col("staged")).alias("source_rows"),
            F.count_if("staged").alias("staged_rows"),
        )

    return union_by_name(
        run_concurrently(
            target.spark, (partial(stage_table, table) for table in TABLES)
        )
    )
