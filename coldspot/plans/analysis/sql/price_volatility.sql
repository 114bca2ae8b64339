SELECT price_region, date, log_return, stddev_samp(log_return) OVER trailing_returns AS volatility
FROM (
    SELECT *, ln(gas_price / lag(gas_price) OVER (PARTITION BY price_region ORDER BY date)) AS log_return
    FROM fact_gas_price
    WHERE gas_price > 0
)
WINDOW trailing_returns AS (PARTITION BY price_region ORDER BY date ROWS 20 PRECEDING)
QUALIFY count(log_return) OVER trailing_returns = 21
