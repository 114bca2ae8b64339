SELECT
    now.storage_region,
    now.date,
    now.gas_total,
    count(*)::INT AS years,
    min(past.gas_total) AS band_low,
    max(past.gas_total) AS band_high,
    avg(past.gas_total) AS band_mean,
    CASE
        WHEN now.gas_total < band_low THEN 'below'
        WHEN now.gas_total > band_high THEN 'above'
        ELSE 'within'
    END AS standing
FROM (SELECT *, unnest([364, 728, 1092, 1456, 1820]) AS days_back FROM fact_gas_storage) AS now
JOIN fact_gas_storage AS past ON past.storage_region = now.storage_region AND past.date = now.date - days_back
WHERE now.gas_total IS NOT NULL AND past.gas_total IS NOT NULL
GROUP BY now.storage_region, now.date, now.gas_total
