-- The whole-number column millionths over the column weight, rounded half-even to 0.01.
SELECT CAST(direction * (steps + (excess > 0 OR (excess = 0 AND steps % 2 = 1))::INT)::BIGINT * 0.01 AS DECIMAL(18, 2))
FROM (
    SELECT
        nullif(abs(weight::HUGEINT), 0) * 10000 AS step,
        abs(millionths) // step AS steps,
        abs(millionths) % step * 2 - step AS excess,
        sign(millionths) * sign(weight) AS direction
)
