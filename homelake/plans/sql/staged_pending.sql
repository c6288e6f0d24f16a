-- Staged rows of the snapshots the catalog does not list as staged, with
-- ownership among those snapshots only, minus days already staged.  DuckDB dialect.
WITH staged_days AS (
  SELECT DISTINCT try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE AS d
  FROM catalog_partitions WHERE layer = 'staged' AND table_name = 'listings'
),
pending_raw AS (
  SELECT * FROM raw_listings WHERE as_of_date NOT IN (SELECT d FROM staged_days WHERE d IS NOT NULL)
)
SELECT * FROM ({{staged_history raw_listings=pending_raw}}) WHERE as_of_date NOT IN (SELECT d FROM staged_days WHERE d IS NOT NULL)
