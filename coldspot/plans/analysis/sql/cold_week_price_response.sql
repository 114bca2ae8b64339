WITH weeks AS ${price_weeks},
events AS (
    SELECT region_key, first(date ORDER BY degree_days DESC, date) AS event, unnest(range(-2, 5))::INT AS offset_weeks
    FROM ${demand}
    WHERE degree_days > 0 AND dayname(date) = 'Friday'
    GROUP BY region_key, if(month(date) >= 7, year(date), year(date) - 1)
)
SELECT region_key, offset_weeks, count(*) AS events, avg(traced.price / base.price) AS mean_ratio
FROM events
JOIN dim_region AS region USING (region_key)
JOIN weeks AS base ON base.benchmark_key = region.benchmark_key AND base.date = event - 21
JOIN weeks AS traced ON traced.benchmark_key = region.benchmark_key AND traced.date = event + 7 * offset_weeks
WHERE base.price > 0
GROUP BY ALL
