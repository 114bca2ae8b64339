SELECT series_id, period, record_no, value, 'gas_storage_2026-02-27_to_2026-03-27.txt' AS file_name
FROM ${series_range_extract}
WHERE source = 'gas_storage' AND period >= DATE '2026-02-27' AND record_no <= 4
