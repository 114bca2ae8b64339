"""Readers and writers for the Parquet warehouse, the landing directory, the ledger and the raw formats."""
