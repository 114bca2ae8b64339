-- The Friday on or after the column date.
date + ((12 - dayofweek(date)) % 7)::INT
