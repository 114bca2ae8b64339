SELECT
    series_id,
    period,
    arg_min(value, publication) AS first_value,
    arg_max(value, publication) AS latest_value,
    CAST(latest_value::DECIMAL(19, 6) - first_value AS DECIMAL(19, 6)) AS revision,
    min(published_at) AS first_published_at,
    max(published_at) AS latest_published_at
FROM ${filled_records}
GROUP BY series_id, period
HAVING abs(revision) * 20 > abs(first_value)
