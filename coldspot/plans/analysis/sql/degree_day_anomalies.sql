SELECT
    degree_day_region, date, degree_days,
    least((dayofyear(date) - 1) // 7 + 1, 52)::INT AS season_week,
    count(*) OVER same_week::INT AS samples,
    avg(degree_days) OVER same_week AS normal,
    degree_days - normal AS anomaly
FROM fact_degree_days
WHERE degree_days IS NOT NULL
WINDOW same_week AS (PARTITION BY degree_day_region, season_week)
