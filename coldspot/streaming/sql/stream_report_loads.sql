SELECT date, region_key AS degree_day_region, degree_days::INT AS degree_days, exact_mean, path
FROM ${report_figures}
QUALIFY loadable AND row_number() OVER (PARTITION BY region_key, date ORDER BY modification_time DESC, path DESC) = 1
