WITH records AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY series_id, period ORDER BY publication) AS changes
    FROM ${filled_records}
    JOIN series_catalog USING (series_id)
    WHERE source IN ('gas_price', 'gas_storage')
),
settled AS (
    SELECT source, greatest(max(published_at)::DATE - period, 0)::INT AS days_to_settle
    FROM records
    WHERE changes
    GROUP BY source, series_id, period
)
SELECT
    source,
    days_to_settle,
    count(*) AS figures,
    sum(figures) OVER (PARTITION BY source ORDER BY days_to_settle)
        / sum(figures) OVER (PARTITION BY source) AS settled_share,
    days_to_settle <= if(source = 'gas_price', 21, 28) AS within_lookback
FROM settled
GROUP BY source, days_to_settle
