-- Catalog partition values as canonical day keys.  DuckDB dialect.
SELECT layer, table_name, partition_value,
  try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE AS as_of_date,
  strftime(try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE, '%Y-%m-%d') AS partition_key
FROM catalog_partitions
