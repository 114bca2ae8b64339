-- Weekly mean prices. They are kept as whole numbers until the end, so that equal means and changes are equal.
WITH weeks AS (
    SELECT price_region AS benchmark_key, week_end AS date,
        (sum(gas_price) * 1000000)::HUGEINT * 5040 // count(*) AS units
    FROM ${prices}
    GROUP BY ALL
)
SELECT now.benchmark_key, now.date, now.units, now.units / 5040e6 AS price,
    (now.units - earlier.units) / 5040e6 AS price_change
FROM weeks AS now
LEFT JOIN weeks AS earlier ON earlier.benchmark_key = now.benchmark_key AND earlier.date = now.date - 7
