"""Readers for the ERP extract, and storage for result and intermediate tables."""
