-- Conformed raw rows with exact repeats removed.  DuckDB dialect.
SELECT DISTINCT * FROM ({{conformed}})
