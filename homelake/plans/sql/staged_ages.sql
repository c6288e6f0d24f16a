-- Days on market of every staged row.  DuckDB dialect.
SELECT zpid, as_of_date, listing_date, CAST(as_of_date - listing_date AS BIGINT) AS days_on_market
FROM ({{staged_history}})
