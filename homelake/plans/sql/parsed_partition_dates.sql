-- Catalog partition values as dates; midnight suffix accepted.  DuckDB dialect.
SELECT layer, table_name, partition_value,
  CASE WHEN regexp_full_match(partition_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
       THEN try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE END AS as_of_date
FROM catalog_partitions
