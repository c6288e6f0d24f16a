-- The earliest snapshot covering each day.  DuckDB dialect.
SELECT as_of_date, min(snapshot_date) AS owner_snapshot FROM ({{snapshot_spine}}) GROUP BY as_of_date
