-- Keys plus median_price_per_square_ft per day, city and ZIP code.  DuckDB dialect.
SELECT as_of_date, city, zip_code, median_price_per_square_ft FROM ({{market_metrics_exact}})
