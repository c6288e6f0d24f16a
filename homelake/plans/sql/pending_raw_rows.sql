-- Conformed raw rows of snapshots the catalog does not list as staged.  DuckDB dialect.
SELECT * FROM ({{conformed}})
WHERE as_of_date NOT IN (
  SELECT try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE FROM catalog_partitions
  WHERE layer = 'staged' AND table_name = 'listings' AND partition_value IS NOT NULL
    AND try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d') IS NOT NULL)
