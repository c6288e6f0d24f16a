-- Partition values of every layer table in the catalog.  DuckDB dialect.
SELECT layer, table_name, partition_value FROM catalog_partitions
