WITH totals AS (
    SELECT
        path, region_key, reports.date,
        count(line_no)::INT AS state_lines,
        coalesce(sum(population), 0)::BIGINT AS population,
        sum((value::DECIMAL(38, 6) * 1000000)::HUGEINT * population) AS weighted,
        sum((value::DECIMAL(38, 6) * 1000000)::HUGEINT) AS plain
    FROM ${sound_reports} AS reports
    JOIN (SELECT DISTINCT archive, region_key FROM state_weights) USING (archive)
    LEFT JOIN ${counted_lines} USING (path, region_key)
    GROUP BY ALL
),
means AS (
    SELECT
        *,
        (SELECT ${half_even_mean} FROM (SELECT weighted AS millionths, population AS weight)) AS weighted_mean,
        (SELECT ${half_even_mean} FROM (SELECT plain AS millionths, state_lines AS weight)) AS simple_mean
    FROM totals
)
SELECT
    path,
    region_key,
    date,
    state_lines,
    population,
    weighted_mean,
    round(weighted_mean)::BIGINT AS degree_days,
    simple_mean
FROM means
