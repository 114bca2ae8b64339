SELECT series_id, period, record_no, value, 'gas_price_2026-03-06_to_2026-03-27.txt' AS file_name
FROM ${series_range_extract}
WHERE source = 'gas_price' AND period >= DATE '2026-03-06' AND record_no <= 21
