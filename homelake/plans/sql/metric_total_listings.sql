-- Keys plus total_listings per day, city and ZIP code.  DuckDB dialect.
SELECT as_of_date, city, zip_code, total_listings FROM ({{market_metrics_exact}})
