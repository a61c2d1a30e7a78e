"""Return-credit allocation and general-ledger reconciliation on Spark."""

__version__ = "0.2.0"
