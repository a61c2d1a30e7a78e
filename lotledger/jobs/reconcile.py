"""Main reconciliation job: build the return accounting transactions table from the ERP tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import material_id
from lotledger.operators.joins import size_aware_lookup_join
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.plans.scope import filter_returns_after
from lotledger.plans.transactions import Reconciler
from lotledger.sources import scratch
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import ENTERPRISE_PRODUCTS, LEDGER
from lotledger.sources.target import Target

TRANSACTIONS_TABLE = "return_accounting_transactions"
MATERIALS_TABLE = "transactions_with_materials"

# Default cutoff for runs that exclude closed historical periods.
HISTORY_CUTOFF = datetime(2014, 12, 31, 23, 59, 59, tzinfo=timezone.utc)


def return_accounting_transactions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    since: datetime | None = None,
) -> DataFrame:
    """Reconcile returns with the ledger and write the transactions, overwriting any previous output.

    Reports returned stock (type 3), postings of a return's credit memo that match no return line
    (type 4) and matched postings that fail the variance test (type 5). If ``since`` is set, only
    returns dated after it are included.
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    with scratch.scope(spark):
        return target_tables.write(
            TRANSACTIONS_TABLE,
            _build_reconciler(extract, rules, since).transactions(extract[LEDGER]),
        )


def transactions_with_materials(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    since: datetime | None = None,
) -> DataFrame:
    """Run the reconciliation and enrich each transaction with its product's ``material_id``.

    The source must include the enterprise product list, as the ERP catalog does. Unlisted products get
    a null ``material_id``, and ``gl_row_count`` is a bigint. Reruns overwrite the output table.
    """
    extract = open_extract(spark, source)
    target_tables = Target(spark, target)
    max_material_id = F.max(material_id("en_item_key", "im_pack_key")).alias(
        "material_id"
    )
    materials_df = (
        extract[ENTERPRISE_PRODUCTS]
        .groupBy(F.col("en_prod_key").alias("product_key"))
        .agg(max_material_id)
    )
    with scratch.scope(spark):
        transactions_df = _build_reconciler(extract, rules, since).transactions(
            extract[LEDGER], row_number_type="bigint"
        )
        product_count = extract[ENTERPRISE_PRODUCTS].count()
        return target_tables.write(
            MATERIALS_TABLE,
            size_aware_lookup_join(
                transactions_df, materials_df, "product_key", product_count
            ),
        )


def return_accounting_transactions_full(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run the reconciliation, also reporting postings that pass the variance test, split by lot."""
    return return_accounting_transactions(
        spark, source, target, Rules(include_passing=True)
    )


def return_accounting_transactions_since(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    since: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Run the reconciliation for returns dated after ``since``, excluding closed historical periods by default."""
    return return_accounting_transactions(spark, source, target, since=since)


def _build_reconciler(
    extract: Extract, rules: Rules, since: datetime | None
) -> Reconciler:
    return Reconciler.of(
        extract if since is None else filter_returns_after(extract, since), rules
    )
