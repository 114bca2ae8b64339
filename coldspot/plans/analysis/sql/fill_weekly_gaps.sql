WITH readings AS (
    SELECT * FROM fact_gas_storage WHERE gas_total IS NOT NULL AND dayname(date) = 'Friday'
),
fridays AS (
    SELECT storage_region, unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS friday
    FROM readings
    GROUP BY storage_region
)
SELECT
    fridays.storage_region,
    friday AS date,
    earlier.gas_total::DOUBLE
        + (later.gas_total::DOUBLE - earlier.gas_total) * (friday - earlier.date)
            / greatest(later.date - earlier.date, 1) AS gas_total,
    earlier.date <> friday AS filled,
    greatest((later.date - earlier.date) // 7 - 1, 0)::INT AS gap_weeks
FROM fridays
ASOF JOIN readings AS earlier ON earlier.storage_region = fridays.storage_region AND earlier.date <= friday
ASOF JOIN readings AS later ON later.storage_region = fridays.storage_region AND later.date >= friday
