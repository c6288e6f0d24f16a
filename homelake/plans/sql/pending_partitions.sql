-- Raw days still to stage and staged days still to curate.  DuckDB dialect.
WITH days AS (
  SELECT DISTINCT layer, try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE AS d
  FROM catalog_partitions WHERE table_name = 'listings'
)
SELECT 'staged' AS target, d AS as_of_date FROM days WHERE layer = 'raw' AND d IS NOT NULL
  AND d NOT IN (SELECT d FROM days WHERE layer = 'staged' AND d IS NOT NULL)
UNION ALL
SELECT 'curated', d FROM days WHERE layer = 'staged' AND d IS NOT NULL
  AND d NOT IN (SELECT d FROM days WHERE layer = 'curated' AND d IS NOT NULL)
