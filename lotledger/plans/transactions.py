"""Build the denormalized table of accounting transactions for customer returns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.codes import NO_UNIT, UNSPECIFIC
from lotledger.functions.money import AMOUNT_TYPE
from lotledger.functions.postings import (
    booked_amount,
    is_credit_memo,
    is_stock_movement,
)
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.operators.sieve import candidates
from lotledger.plans.branches import (
    INVENTORY,
    UNMATCHED,
    VARIANCE,
    tag_unsplit_postings,
    passing_rows,
    variance_rows,
)
from lotledger.plans.credit_lines import (
    select_credit_headers,
    get_listed_product_details,
    join_lines_to_details,
    get_settling_details,
)
from lotledger.plans.ledger import (
    ENTRY_ID,
    ENTRY_KEY,
    amount_fields,
    entry_fields,
    entry_id,
    select_memo_postings,
    select_inventory_postings,
    with_code_names,
)
from lotledger.plans.matching import (
    DEFAULT_RULES,
    MemoCredits,
    Rules,
    assess_postings,
    get_unmatched_rows,
)
from lotledger.plans.return_lines import LINE_COLUMN_ALIASES, enrich_return_lines
from lotledger.session import run_concurrently
from lotledger.sources.extract import Extract
from lotledger.sources.ranges import near_keys, materialize_by_key
from lotledger.sources.schemas import TABLES
from lotledger.sources.scratch import ZSTD_OPTIONS, materialize

# Output columns in order, each mapped to its null fill value (None leaves nulls unchanged).
TRANSACTION_COLUMNS = {
    "system_of_record_natural_id": None,
    "company_number": None,
    "accounting_transaction_datetime": None,
    "so_resn_code": UNSPECIFIC,
    "source_code": None,
    "document_type_name": None,
    "branch_number": None,
    "accounting_transaction_sequence": None,
    "so_rtdtl_key": 0,
    "so_rthdr_key": 0,
    "return_order_quantity": 0,
    "order_uom_code": NO_UNIT,
    "return_stock_order_quantity": 0,
    "order_stock_uom_code": NO_UNIT,
    "return_order_fill_quantity": 0,
    "order_fill_uom_code": NO_UNIT,
    "memo_stock_quantity": 0,
    "memo_stock_uom_code": NO_UNIT,
    "memo_fill_quantity": 0,
    "memo_fill_uom_code": NO_UNIT,
    "sales_type_code": UNSPECIFIC,
    "billing_customer_code": 0,
    "product_key": 0,
    "so_dtl_shpws": 0,
    "so_rtdtl_whstoretu": 0,
    "sales_order_number": 0,
    "sales_order_detail_sequence": 0,
    "type": None,
    "gl_cmp_key": None,
    "gl_acct_key": None,
    "accounting_transaction_amount_type_name": None,
    "accounting_transaction_detail_description": None,
    "source_entry_datetime": None,
    "accounting_transaction_dollar_amount": None,
    "posted_flag": None,
    "update_user_id": None,
    "transaction_group_number": None,
    "subpost_number": None,
    "so_rtdtl_crmoamt": None,
    "rounded_allocated_adjustment": None,
    "document_type_code": None,
    "source_name": None,
    "gl_row_count": None,
    "rounded_gl_amount": None,
    "ordering_customer_id": None,
    "receiving_customer_id": None,
}

# Aliases that disambiguate return line columns from those of the joined posting.
_LINE_COLUMN_ALIASES = {
    "so_prod_key": "line_product",
    "so_rtdtl_crmoamt": "line_credit",
    "ar_dbcrm_key": "line_memo",
    "ar_dbcrdtl_key": "line_detail",
}


@dataclass(frozen=True)
class Reconciler:
    """Converts ledger rows into transactions using precomputed returns data.

    Each ledger line is reconciled independently, so the same reconciler works for
    the full ledger, an incremental load or a streaming micro-batch.
    """

    credits: MemoCredits
    return_lines: DataFrame
    codes: DataFrame
    rules: Rules
    for_loads: bool = False
    by_key: bool = False

    @classmethod
    def of(cls, erp: Extract, rules: Rules = DEFAULT_RULES) -> Reconciler:
        """Validate all tables in the extract and build a reconciler from its returns data."""
        erp.open(*TABLES)
        lines = materialize(get_reported_lines(erp), "return-lines", **ZSTD_OPTIONS)
        source_lines = lines.withColumnsRenamed(
            {
                alias: name
                for name, alias in (LINE_COLUMN_ALIASES | _LINE_COLUMN_ALIASES).items()
            }
        )
        details = materialize(
            get_settling_details(
                get_listed_product_details(erp),
                select_credit_headers(erp),
                source_lines,
            ),
            "details",
        )
        credit_lines = materialize(
            join_lines_to_details(erp, source_lines, details),
            "credit-lines",
            **ZSTD_OPTIONS,
        )
        return cls(
            MemoCredits.allocate(credit_lines, rules.include_passing),
            lines,
            erp.codes,
            rules,
        )

    def stored(self, by_key: bool = True) -> Reconciler:
        """Return a materialized reconciler for reuse across batches, each shuffling only the rows it needs.

        With ``by_key``, the data is sorted by key so that a batch also reads only its own key ranges.
        The sort is worthwhile for many small batches, but not for a few.
        """
        lines = self.return_lines
        tasks = [
            lambda: self.credits.stored(self.rules.include_passing, by_key),
            lambda: (
                materialize_by_key(lines, "so_rthdr_key", "return-lines")
                if by_key
                else lines
            ),
        ]
        credits, materialized_lines = run_concurrently(lines.sparkSession, tasks)
        return replace(
            self,
            credits=credits,
            return_lines=materialized_lines,
            for_loads=True,
            by_key=by_key,
        )

    def transactions(
        self, ledger: DataFrame, row_number_type: str = "int"
    ) -> DataFrame:
        """Build transactions for the given ledger rows, which must include all duplicates of each line."""
        ledger = ledger.filter(has_amount())
        postings = select_memo_postings(ledger, *amount_fields())
        credits = self.credits.near(postings) if self.by_key else self.credits
        assessed = assess_postings(
            postings,
            credits.sifted(postings) if self.for_loads else credits,
            self.rules,
        )
        if not self.rules.include_passing:
            assessed = assessed.filter("fails OR NOT matched")
        # The assessment uses only keys and amounts; add the remaining columns in a single one-to-one join.
        entries = get_memo_entries(ledger, assessed.columns)
        assessed = materialize(
            assessed.join(entries, list(ENTRY_KEY)), "postings", **ZSTD_OPTIONS
        )

        dfs_with_line = [
            get_inventory_entries(ledger, self.rules),
            variance_rows(assessed),
        ]
        dfs_without_line = [
            tag_unsplit_postings(get_unmatched_rows(assessed), UNMATCHED)
        ]
        if self.rules.include_passing:
            passing = passing_rows(assessed.drop("largest"), self.credits)
            dfs_with_line.append(
                materialize(passing, "passing", **ZSTD_OPTIONS)
                if self.for_loads
                else passing
            )
        lines = self.return_lines
        if self.by_key:
            lines = lines.filter(
                near_keys(union_by_name(dfs_with_line), "so_rthdr_key")
            )
        if self.for_loads:
            lines = candidates(
                lines,
                union_by_name(dfs_with_line),
                ["gl_cmp_key", "in_brnch_key", "so_rthdr_key"],
            )
        return assemble_transactions(
            dfs_with_line, dfs_without_line, lines, self.codes, row_number_type
        )


def get_memo_entries(ledger: DataFrame, existing_columns: Collection[str]) -> DataFrame:
    """Return deduplicated credit memo ledger lines with their key and the entry fields not in ``existing_columns``."""
    entries = select_memo_postings(ledger, *entry_fields())
    return entries.drop(
        *(name for name in existing_columns if name not in ENTRY_KEY)
    ).dropDuplicates(list(ENTRY_KEY))


def is_reconcilable() -> Column:
    """Return a predicate for ledger rows whose type can produce a transaction."""
    return is_credit_memo() | is_stock_movement()


def has_amount() -> Column:
    """Return a predicate for ledger rows with a nonzero amount. Zero and null amounts are never reported."""
    return booked_amount() != 0


def get_reported_lines(erp: Extract) -> DataFrame:
    """Select each return line's output attributes and the columns used to match it to its memo."""
    match_columns = (
        "so_prod_key",
        "so_rtdtl_crmoamt",
        "ar_dbcrm_key",
        "ar_dbcrdtl_key",
        "has_header",
    )
    return enrich_return_lines(erp, *match_columns).withColumnsRenamed(
        {"so_brnch_key": "in_brnch_key", **_LINE_COLUMN_ALIASES}
    )


def get_inventory_entries(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select inventory entries that reference a return line, whether or not that line exists."""
    entries = select_inventory_postings(
        ledger, *entry_fields(), F.lit(INVENTORY).alias("type")
    )
    entries = entries.withColumnRenamed("so_brnch_key", "in_brnch_key")
    return entries if rules.count_repeats else entries.distinct()


def assemble_transactions(
    dfs_with_line: Sequence[DataFrame],
    dfs_without_line: Sequence[DataFrame],
    return_lines: DataFrame,
    codes: DataFrame,
    row_number_type: str = "int",
) -> DataFrame:
    """Union all transaction types and project them to the output schema.

    A row in ``dfs_with_line`` is kept only if it matches a line from `get_reported_lines`, which supplies
    its attributes, or if it is a passing posting's share for a product with no return line.
    """
    df = with_code_names(
        union_by_name(
            [
                _with_line_attributes(union_by_name(dfs_with_line), return_lines),
                *dfs_without_line,
            ]
        ),
        codes,
    )
    defaults = {
        name: value for name, value in TRANSACTION_COLUMNS.items() if value is not None
    }
    derived_columns = {
        ENTRY_ID: F.concat(
            entry_id(), F.lit("_"), F.col("so_rtdtl_key").cast("string")
        ),
        "gl_cmp_key": F.col("company_number"),
        "so_rtdtl_crmoamt": F.col("so_rtdtl_crmoamt").cast(AMOUNT_TYPE),
        "gl_row_count": F.col("gl_row_count").cast(row_number_type),
    }
    return df.fillna(defaults).withColumns(derived_columns).select(*TRANSACTION_COLUMNS)


def _with_line_attributes(df: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Join return line attributes to the transaction rows.

    Inventory rows use the line's product and unrounded credit; variance rows get a null reason code.
    """
    is_inventory = F.col("type") == INVENTORY
    join_key = ["gl_cmp_key", "in_brnch_key", "so_rthdr_key", "so_rtdtl_key"]
    is_line_optional = (
        ~F.col("type").isin(INVENTORY, UNMATCHED, VARIANCE)
        & F.col("so_rtdtl_key").isNull()
    )
    df = lookup_join(df, return_lines.withColumn("has_line", F.lit(True)), join_key)
    return df.filter(F.col("has_line") | is_line_optional).withColumns(
        {
            "product_key": F.when(is_inventory, F.col("line_product")).otherwise(
                F.col("product_key")
            ),
            "so_rtdtl_crmoamt": F.when(is_inventory, F.col("line_credit")).otherwise(
                F.col("so_rtdtl_crmoamt")
            ),
            "so_resn_code": F.when(F.col("type") != VARIANCE, F.col("so_resn_code")),
        }
    )
