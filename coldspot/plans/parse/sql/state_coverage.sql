SELECT path, state, date, region_key, coalesce(lines, 0)::INT AS state_lines, population, region_population
FROM ${sound_reports}
JOIN (
    SELECT *, sum(population) OVER (PARTITION BY archive, region_key)::BIGINT AS region_population FROM state_weights
) USING (archive)
LEFT JOIN (SELECT path, state, count(*) AS lines FROM ${counted_lines} GROUP BY ALL) USING (path, state)
WHERE state_lines <> 1
