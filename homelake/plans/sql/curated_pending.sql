-- Metrics for days with staged content that the catalog does not list as
-- curated.  Staged content is the staged history on listed staged days plus
-- the rows staging of the pending snapshots adds.  DuckDB dialect.
WITH cat AS (
  SELECT DISTINCT layer, try_strptime(substr(partition_value, 1, 10), '%Y-%m-%d')::DATE AS d
  FROM catalog_partitions WHERE table_name = 'listings'
),
content AS (
  SELECT * FROM ({{staged_history}})
  WHERE as_of_date IN (SELECT d FROM cat WHERE layer = 'staged' AND d IS NOT NULL)
  UNION ALL
  SELECT * FROM ({{staged_pending}})
)
SELECT as_of_date, city, zip_code,
  count(*) AS total_listings,
  CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_listing_price,
  CAST(quantile_disc(CAST(as_of_date - listing_date AS BIGINT), 0.5) AS BIGINT) AS median_days_on_market,
  quantile_disc(CAST(price AS DOUBLE) / NULLIF(living_area, 0), 0.5) AS median_price_per_square_ft,
  quantile_disc(lot_area_value / 43560, 0.5) AS avg_lot_size
FROM content
WHERE as_of_date NOT IN (SELECT d FROM cat WHERE layer = 'curated' AND d IS NOT NULL)
GROUP BY as_of_date, city, zip_code
