SELECT
    series_id, period, source,
    arg_max(value, publication) FILTER (published_at::DATE <= deadline) AS seen_value,
    arg_max(value, publication) AS final_value,
    (max(published_at)::DATE - deadline)::INT AS days_late
FROM (
    SELECT *, period + if(source = 'gas_price', 21, 28) AS deadline
    FROM ${filled_records}
    JOIN series_catalog USING (series_id)
    WHERE source IN ('gas_price', 'gas_storage')
)
GROUP BY series_id, period, source, deadline
HAVING seen_value IS DISTINCT FROM final_value
