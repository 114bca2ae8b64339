SELECT benchmark_key, date, regions, weight::BIGINT AS population, ${half_even_mean} AS weighted_mean
FROM (
    SELECT
        benchmark_key,
        date,
        count(DISTINCT region_key) AS regions,
        sum(population) AS weight,
        sum(degree_days::HUGEINT * population) * 1000000 AS millionths
    FROM ${demand}
    JOIN state_weights USING (region_key)
    JOIN dim_region USING (region_key)
    WHERE benchmark_key IS NOT NULL
    GROUP BY benchmark_key, date
)
