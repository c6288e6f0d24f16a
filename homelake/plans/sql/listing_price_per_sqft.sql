-- Price per square foot of each distinct conformed row.  DuckDB dialect.
SELECT zpid, as_of_date, price, living_area,
  CAST(price AS DOUBLE) / NULLIF(living_area, 0) AS price_per_sqft
FROM ({{distinct_conformed}})
