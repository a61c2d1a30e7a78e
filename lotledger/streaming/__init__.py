"""Structured Streaming jobs that update tables as ledger rows and return lines arrive.

Each job processes the available data, updates its table in ``target`` and returns that table.
When restarted on the same target, it resumes where it stopped, without data loss or duplicates.
"""

from lotledger.streaming.ledger import (
    stream_daily_account_totals,
    stream_ledger_ingest,
    stream_return_accounting_transactions,
)
from lotledger.streaming.returns import (
    stream_allocation_upkeep,
    stream_return_stock_match,
)

__all__ = [
    "stream_allocation_upkeep",
    "stream_daily_account_totals",
    "stream_ledger_ingest",
    "stream_return_accounting_transactions",
    "stream_return_stock_match",
]
