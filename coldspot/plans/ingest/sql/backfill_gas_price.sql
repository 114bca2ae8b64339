SELECT
    pull_id,
    row_number() OVER (PARTITION BY pull_id ORDER BY page_offset, place)::INT AS record_no,
    series_id,
    'gas_price_backfill_1997-01-07_to_' || pulled_on || '.txt' AS file_name,
    period,
    value
FROM ${landed_elements}
WHERE source = 'gas_price' AND place IS NOT NULL
