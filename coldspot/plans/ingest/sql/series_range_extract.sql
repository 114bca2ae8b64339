SELECT
    series_id, period, source, units, value,
    row_number() OVER (PARTITION BY series_id ORDER BY period DESC)::INT AS record_no,
    (record_no - 1) // 5000 * 5000 AS page_offset
FROM ${current_records}
JOIN series_catalog USING (series_id)
WHERE period <= DATE '2026-03-27'
    AND period >= CASE source WHEN 'gas_price' THEN DATE '1997-01-07' WHEN 'gas_storage' THEN DATE '2010-01-01' END
