SELECT
    source,
    place // 5000 * 5000 AS page_offset,
    count(*) AS records,
    arg_min(period, place) AS first_period,
    arg_min(series_id, place) AS first_series,
    arg_max(period, place) AS last_period,
    arg_max(series_id, place) AS last_series,
    sum(value) AS value_sum
FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY period DESC, series_id) - 1 AS place
    FROM ${current_records}
    JOIN series_catalog USING (series_id)
)
GROUP BY ALL
