"""The steps of the reconciliation, from the ERP tables to the accounting transactions.

Each step can also be run on its own through one of the ``(spark, source)`` functions exported here.
"""

from lotledger.plans.adjustments import (
    adjustment_by_detail,
    adjustment_by_product,
    memo_adjustment_rollup,
)
from lotledger.plans.allocation import allocate_adjustment, round_allocation
from lotledger.plans.branches import (
    branch_inventory_gl,
    branch_passing_gl,
    branch_unmatched_gl,
    branch_variance_gl,
)
from lotledger.plans.credit_lines import memo_with_rma_tie, memo_without_rma_tie
from lotledger.plans.ledger import ledger_entries
from lotledger.plans.matching import match_gl_to_returns, variance_failures
from lotledger.plans.products import derive_gl_account, memo_product_materials
from lotledger.plans.return_lines import return_line_attributes

__all__ = [
    "adjustment_by_detail",
    "adjustment_by_product",
    "allocate_adjustment",
    "branch_inventory_gl",
    "branch_passing_gl",
    "branch_unmatched_gl",
    "branch_variance_gl",
    "derive_gl_account",
    "ledger_entries",
    "match_gl_to_returns",
    "memo_adjustment_rollup",
    "memo_product_materials",
    "memo_with_rma_tie",
    "memo_without_rma_tie",
    "return_line_attributes",
    "round_allocation",
    "variance_failures",
]
