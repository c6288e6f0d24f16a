-- Keys plus median_listing_price per day, city and ZIP code.  DuckDB dialect.
SELECT as_of_date, city, zip_code, median_listing_price FROM ({{market_metrics_exact}})
