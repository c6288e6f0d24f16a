-- Keys plus avg_lot_size per day, city and ZIP code.  DuckDB dialect.
SELECT as_of_date, city, zip_code, avg_lot_size FROM ({{market_metrics_exact}})
