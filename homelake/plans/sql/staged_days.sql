-- Days present in the staged history.  DuckDB dialect.
SELECT DISTINCT as_of_date FROM ({{staged_history}})
