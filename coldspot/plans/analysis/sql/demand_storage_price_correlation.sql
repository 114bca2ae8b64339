SELECT
    region_key,
    count(*) AS weeks,
    if(weeks >= 3, nullif(corr(degree_days, draw), 'NaN'), NULL) AS demand_draw,
    if(weeks >= 3, nullif(corr(degree_days, price), 'NaN'), NULL) AS demand_price,
    if(weeks >= 3, nullif(corr(degree_days, price_change), 'NaN'), NULL) AS demand_price_change,
    if(weeks >= 3, nullif(corr(draw, price_change), 'NaN'), NULL) AS draw_price_change
FROM ${market_weeks}
WHERE price_change IS NOT NULL
GROUP BY region_key
