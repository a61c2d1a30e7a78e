"""Column expressions for ERP codes: accounts, units, materials and lots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account masks contain a placeholder that is replaced by the sales type's ledger id, or the default.
MASK_PLACEHOLDER = "@@"
DEFAULT_LEDGER_ID = "00"

# Fallback values in reports for a missing reason or sales type, and for a missing unit.
UNSPECIFIC = "Unspecific"
NO_UNIT = "0"

# Account number prefixes for receivables and stock accounts.
RECEIVABLES_PREFIX = "12"
STOCK_PREFIX = "14"

MATERIAL_ID_LENGTH = 40


def normalize_code(code: Column | str) -> Column:
    """Uppercase and right-trim a code, since ERP comparisons ignore case and trailing spaces."""
    return F.upper(F.rtrim(code))


def is_non_empty(column: str) -> Column:
    """Check whether a string column is neither null nor empty. Never returns null."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def account_mask(
    ship_flag_col: str, goods_mask_col: str, service_mask_col: str
) -> Column:
    """Return the goods mask for shippable products (flag 1), otherwise the service mask."""
    return F.when(F.col(ship_flag_col) == 1, F.col(goods_mask_col)).otherwise(
        F.col(service_mask_col)
    )


def revenue_account(mask_col: str, ledger_id_col: str) -> Column:
    """Resolve an account mask by substituting the sales type's ledger id, or the default if it is null."""
    return F.replace(
        mask_col,
        F.lit(MASK_PLACEHOLDER),
        F.coalesce(ledger_id_col, F.lit(DEFAULT_LEDGER_ID)),
    )


def stock_unit(line_unit_col: str, order_unit_col: str) -> Column:
    """Resolve a return line's stock unit, falling back to the order unit if it is empty. Nulls stay null."""
    return F.when(F.col(line_unit_col) == "", F.col(order_unit_col)).otherwise(
        F.col(line_unit_col)
    )


def material_id(item_col: str, pack_col: str) -> Column:
    """Build ``item-pack``, or just the item if it has no pack, truncated to ``MATERIAL_ID_LENGTH``."""
    suffix = F.when(is_non_empty(pack_col), F.concat(F.lit("-"), pack_col)).otherwise(
        ""
    )
    return F.substring(F.concat(item_col, suffix), 1, MATERIAL_ID_LENGTH)
