SELECT source, region_key, date, value, path
FROM ${loadable_readings}
QUALIFY row_number() OVER (PARTITION BY source, region_key, date ORDER BY modification_time DESC, path DESC) = 1
