SELECT
    region_key,
    month(date)::INT AS month_number,
    count(*) AS weeks,
    nullif(corr(degree_days, draw), 'NaN') AS demand_draw,
    nullif(corr(degree_days, price_change), 'NaN') AS demand_price_change
FROM ${market_weeks}
WHERE price_change IS NOT NULL
GROUP BY region_key, month_number
HAVING weeks >= 8
