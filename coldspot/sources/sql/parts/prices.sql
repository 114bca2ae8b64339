SELECT price_region, date, gas_price, ${friday_of_date} AS week_end FROM fact_gas_price WHERE gas_price IS NOT NULL
