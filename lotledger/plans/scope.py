"""Filters that restrict an extract to the scope of a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import timestamp_literal
from lotledger.operators.joins import union_by_name, semi_join
from lotledger.operators.sieve import candidates
from lotledger.plans.ledger import select_memo_postings, select_inventory_postings
from lotledger.sources.extract import Extract
from lotledger.sources.schemas import (
    ADJUSTMENTS,
    LEDGER,
    MEMO_KEY,
    MEMO_DETAILS,
    MEMO_HEADERS,
    ORDER_KEY,
    ORDER_HEADERS,
    ORDER_LINES,
    RETURN_KEY,
    RETURN_HEADERS,
    RETURN_LINE_KEY,
    RETURN_LINES,
    SETTLING_MEMO_KEY,
    TABLES,
)
from lotledger.sources.scratch import materialize


def filter_returns_after(erp: Extract, cutoff: datetime) -> Extract:
    """Filter the extract to returns dated after the cutoff, dropping those without a date or header."""
    headers = erp[RETURN_HEADERS].filter(
        F.col("so_rthdr_rtdt") > timestamp_literal(cutoff)
    )
    return erp.replacing(
        {
            RETURN_HEADERS: headers,
            RETURN_LINES: semi_join(erp[RETURN_LINES], headers, RETURN_KEY),
        }
    )


def scope_to_postings(erp: Extract, ledger: DataFrame) -> Extract:
    """Restrict the extract to the given ledger rows and a small superset of the documents needed to reconcile them.

    The rows reconcile exactly as in the full extract, because unreferenced documents do not affect
    the result. The large tables are therefore only prefiltered at scan time, without a shuffle.
    """
    erp.open(*TABLES)
    credited = candidates(
        erp[RETURN_LINES],
        select_memo_postings(ledger).toDF(*SETTLING_MEMO_KEY),
        SETTLING_MEMO_KEY,
    )
    restocked = candidates(
        erp[RETURN_LINES], select_inventory_postings(ledger), RETURN_LINE_KEY
    )
    lines = materialize(union_by_name([credited, restocked]).distinct(), "posted-lines")
    document_refs = lines.withColumn("in_brnch_key", F.col("so_brnch_key"))
    join_keys = {
        MEMO_HEADERS: MEMO_KEY,
        MEMO_DETAILS: MEMO_KEY,
        ADJUSTMENTS: SETTLING_MEMO_KEY,
        RETURN_HEADERS: RETURN_KEY,
        ORDER_HEADERS: ORDER_KEY,
        ORDER_LINES: ORDER_KEY,
    }
    documents = {
        table: candidates(erp[table], document_refs, key)
        for table, key in join_keys.items()
    }
    return erp.replacing({LEDGER: ledger, RETURN_LINES: lines, **documents})
