"""Ingest provider data into the landing zone. Raw data is stored unmodified so that it can be reprocessed."""
