WITH fridays AS (
    SELECT unnest(generate_series(DATE '1997-01-10', DATE '2026-03-27', INTERVAL 7 DAY))::DATE AS friday
)
SELECT
    series_id,
    friday,
    max(period) AS period,
    arg_max(value, (period, publication)) AS value,
    (friday - max(period))::INT AS age_days
FROM ${filled_records}
JOIN fridays ON greatest(period, published_at::DATE) <= friday
GROUP BY series_id, friday
