SELECT degree_day_region AS region_key, date, degree_days FROM fact_degree_days WHERE degree_days IS NOT NULL
