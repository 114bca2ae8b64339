SELECT
    coalesce(source, 'unlisted') AS source,
    published_at::DATE AS published_on,
    count(*) AS records,
    count(*) FILTER (period IS NULL OR value IS NULL) AS blanks,
    count(*) FILTER (published_at::DATE - period > if(source = 'gas_storage', 28, 21)) AS beyond_lookback,
    max(period) AS newest_period
FROM (SELECT DISTINCT * FROM observations)
LEFT JOIN series_catalog USING (series_id)
GROUP BY 1, 2
