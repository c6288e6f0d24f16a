-- Keys plus median_days_on_market per day, city and ZIP code.  DuckDB dialect.
SELECT as_of_date, city, zip_code, median_days_on_market FROM ({{market_metrics_exact}})
