SELECT
    source, region_key, grain,
    date_trunc(grain, date)::DATE AS period_start,
    region_name,
    count(*) AS readings,
    sum(value) AS total,
    min(value) AS low,
    max(value) AS high,
    avg(value) AS mean
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ${all_facts})
JOIN dim_region USING (region_key)
WHERE value IS NOT NULL AND ${date_in_calendar}
GROUP BY ALL
