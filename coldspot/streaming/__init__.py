"""Structured Streaming jobs that incrementally update stored tables.

Each job processes the data that arrived since its last run and returns its table, or keeps running if ``interval``
is set. Rerun a job with the same ``output_dir`` to resume it. Providers revise values years later, so there are
no watermarks: results depend only on the set of records, not on their order or batching. Each record is
joined to the catalog once, on arrival, so restart any running stream after changing the catalog.
"""
