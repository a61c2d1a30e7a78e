"""Batch jobs that run the reconciliation and write and maintain its output tables."""

from lotledger.jobs.bridge import month_end_credit_bridge
from lotledger.jobs.compare import transactions_version_compare
from lotledger.jobs.incremental import transactions_incremental_merge
from lotledger.jobs.publish import transactions_period_publish
from lotledger.jobs.reconcile import (
    return_accounting_transactions,
    return_accounting_transactions_full,
    return_accounting_transactions_since,
)
from lotledger.jobs.restart import transactions_staged_restart
from lotledger.jobs.restatement import transactions_restatement
from lotledger.jobs.staging import stage_sources, stage_sources_scoped
from lotledger.jobs.star import transactions_star_load

__all__ = [
    "month_end_credit_bridge",
    "return_accounting_transactions",
    "return_accounting_transactions_full",
    "return_accounting_transactions_since",
    "stage_sources",
    "stage_sources_scoped",
    "transactions_incremental_merge",
    "transactions_period_publish",
    "transactions_restatement",
    "transactions_staged_restart",
    "transactions_star_load",
    "transactions_version_compare",
]
