"""Data quality checks on the ERP data, and diagnostics for records excluded from the reconciliation."""

from lotledger.audits.adjustments import adjustment_conservation, collapsed_adjustments
from lotledger.audits.duplicates import duplicate_memo_postings
from lotledger.audits.integrity import source_key_audit, source_reference_audit
from lotledger.audits.ledger import (
    ledger_audit_sample,
    ledger_reversal_pairs,
    ledger_sequence_gaps,
    unbalanced_journals,
)
from lotledger.audits.reconciliation import (
    credits_missing_from_ledger,
    ledger_line_disposition,
    memo_ledger_reconciliation,
    returns_without_stock_posting,
)
from lotledger.audits.returns import (
    memo_quantity_mismatches,
    multi_return_memos,
    repeated_lot_credits,
    return_line_fallout,
)
from lotledger.audits.validation import ledger_validation
from lotledger.audits.variance import variance_failure_causes

__all__ = [
    "adjustment_conservation",
    "collapsed_adjustments",
    "credits_missing_from_ledger",
    "duplicate_memo_postings",
    "ledger_audit_sample",
    "ledger_line_disposition",
    "ledger_reversal_pairs",
    "ledger_sequence_gaps",
    "ledger_validation",
    "memo_ledger_reconciliation",
    "memo_quantity_mismatches",
    "multi_return_memos",
    "repeated_lot_credits",
    "return_line_fallout",
    "returns_without_stock_posting",
    "source_key_audit",
    "source_reference_audit",
    "unbalanced_journals",
    "variance_failure_causes",
]
