-- The decimal column total over the column days, rounded half away from zero to six places.
CAST(((total * 2000000)::HUGEINT + sign(total) * days) // (2 * days) AS DECIMAL(20, 0)) * 0.000001
