SELECT
    series_id, published_at, period,
    if(period IS NULL, 'null_key', if(count(DISTINCT [value]) > 1, 'conflicting', 'repeated')) AS violation,
    count(*) AS row_count,
    count(DISTINCT [value]) AS distinct_values
FROM observations
GROUP BY series_id, published_at, period
HAVING period IS NULL OR count(*) > 1
