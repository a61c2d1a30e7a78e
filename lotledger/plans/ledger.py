"""Transform ledger rows into reporting entries, and into postings that reference a memo or a return line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.postings import (
    booked_amount,
    booked_side,
    is_credit_memo,
    is_posted,
    is_stock_movement,
)
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER, MEMO_KEY, RETURN_LINE_KEY

SOURCE_CODE_LIST = "APPCD"

# The ledger's foreign keys to credit memos and to return lines.
POSTED_MEMO_KEY = ("gl_cmp_key", "gl_interface_entid", "gl_interface_docno")
POSTED_RETURN_LINE_KEY = (
    "gl_cmp_orig",
    "gl_intface_origent",
    "gl_intface_origdoc",
    "gl_interface_ref3",
)

ENTRY_ID = "system_of_record_natural_id"
ENTRY_KEY = ("subpost_number", "accounting_transaction_sequence")
ENTRY_AMOUNT = "accounting_transaction_dollar_amount"

ENTRY_COLUMNS = (
    ENTRY_ID,
    *ENTRY_KEY,
    "company_number",
    "branch_number",
    "gl_acct_key",
    "source_code",
    "document_type_code",
    "source_name",
    "document_type_name",
    "accounting_transaction_datetime",
    "source_entry_datetime",
    "accounting_transaction_amount_type_name",
    ENTRY_AMOUNT,
    "posted_flag",
    "update_user_id",
    "transaction_group_number",
    "accounting_transaction_detail_description",
)


def ledger_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return every ledger row, including duplicates, with its id, debit/credit side, amount, posted flag and code names."""
    erp = open_extract(spark, source)
    return enrich_entries(erp[LEDGER].select(*entry_fields()), erp.codes)


def enrich_entries(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Enrich a batch or streaming DataFrame of `entry_fields` to the `ledger_entries` schema."""
    return (
        with_code_names(entries, codes)
        .withColumn(ENTRY_ID, entry_id())
        .select(*ENTRY_COLUMNS)
    )


def amount_fields() -> list[Column]:
    """Return the entry columns required for matching: key, account and amount."""
    return [
        F.col("gl_subpost_key").alias("subpost_number"),
        F.col("gl_interface_seqno").alias("accounting_transaction_sequence"),
        F.col("gl_acct_key"),
        booked_amount().alias(ENTRY_AMOUNT),
    ]


def entry_fields() -> list[Column]:
    """Return all entry columns except the id and code names, which are added last to reduce shuffle size."""
    return [
        *amount_fields(),
        F.col("gl_cmp_key").alias("company_number"),
        F.col("gl_intface_origent").alias("branch_number"),
        F.col("gl_interface_srce").alias("source_code"),
        F.col("gl_interface_docty").alias("document_type_code"),
        F.col("gl_interface_date").alias("accounting_transaction_datetime"),
        F.col("gl_interface_crtdt").alias("source_entry_datetime"),
        booked_side().alias("accounting_transaction_amount_type_name"),
        F.when(is_posted(), "Y").otherwise("N").alias("posted_flag"),
        F.col("sa_user_key").alias("update_user_id"),
        F.col("gl_tran_key").alias("transaction_group_number"),
        F.col("gl_interface_desc").alias("accounting_transaction_detail_description"),
    ]


def entry_id() -> Column:
    """Build an entry's natural id from its posting batch and sequence number, such as ``300039-4``."""
    batch, sequence = (F.col(key).cast("string") for key in ENTRY_KEY)
    return F.concat(batch, F.lit("-"), sequence).alias(ENTRY_ID)


def with_code_names(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``source_name`` and ``document_type_name``; codes missing from the lookup table get null."""
    sources = codes.filter(F.col("code_list") == SOURCE_CODE_LIST).select(
        "code_key", "code_desc"
    )
    document_types = codes.select("code_list", "code_key", "code_desc")
    document_type_key = ["source_code", "document_type_code"]
    entries = entries.join(
        sources.toDF("source_code", "source_name"), "source_code", "left"
    )
    return entries.join(
        document_types.toDF(*document_type_key, "document_type_name"),
        document_type_key,
        "left",
    )


def select_memo_postings(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the memo key and the given columns from ledger rows that book a credit memo."""
    return _select_by_foreign_key(
        ledger.filter(is_credit_memo()), POSTED_MEMO_KEY, MEMO_KEY, columns
    )


def select_inventory_postings(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the return line key and the given columns from ledger rows that may book returned stock."""
    return _select_by_foreign_key(
        ledger.filter(is_stock_movement()),
        POSTED_RETURN_LINE_KEY,
        RETURN_LINE_KEY,
        columns,
    )


def _select_by_foreign_key(
    ledger: DataFrame,
    foreign_key: tuple[str, ...],
    target_key: tuple[str, ...],
    columns: tuple[Column | str, ...],
) -> DataFrame:
    key_columns = (
        F.col(source_name).alias(target_name)
        for source_name, target_name in zip(foreign_key, target_key, strict=True)
    )
    return ledger.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in foreign_key)
    ).select(*key_columns, *columns)
