SELECT
    series_id,
    start_of_week,
    ((start_of_week - DATE '1997-01-04') // 7 + 1)::INT AS week_number,
    dense_rank() OVER (ORDER BY start_of_week)::INT AS overall_rank,
    dense_rank() OVER (PARTITION BY series_id ORDER BY start_of_week)::INT AS series_rank,
    count(DISTINCT period)::INT AS periods
FROM (SELECT *, ${friday_of_date} - 6 AS start_of_week FROM ${filled_records})
GROUP BY series_id, start_of_week
