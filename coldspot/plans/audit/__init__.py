"""Data quality checks on the ledger, incoming records and fact tables."""
