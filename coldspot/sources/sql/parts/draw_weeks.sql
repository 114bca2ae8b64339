SELECT region_key, date, degree_days, draw::DOUBLE AS draw
FROM ${demand}
JOIN ${stocks} USING (region_key, date)
WHERE draw IS NOT NULL AND dayname(date) = 'Friday'
