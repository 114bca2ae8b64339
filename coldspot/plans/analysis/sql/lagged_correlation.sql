WITH targets AS (
    SELECT region_key, date, 'draw' AS target, draw::DOUBLE AS value FROM ${stocks} WHERE draw IS NOT NULL
    UNION ALL
    SELECT region_key, date, 'price', price FROM dim_region JOIN ${price_weeks} USING (benchmark_key)
),
leading_demand AS (
    SELECT *, unnest(range(9))::INT AS lag_weeks FROM ${demand} WHERE dayname(date) = 'Friday'
)
SELECT targets.region_key, target, lag_weeks, count(*) AS pairs, nullif(corr(degree_days, value), 'NaN') AS correlation
FROM leading_demand
JOIN targets ON targets.region_key = leading_demand.region_key AND targets.date = leading_demand.date + 7 * lag_weeks
GROUP BY targets.region_key, target, lag_weeks
HAVING pairs >= 3
