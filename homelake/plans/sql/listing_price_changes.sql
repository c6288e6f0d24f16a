-- Asking-price moves of each listing between consecutive snapshots that
-- quote it (lowest non-NULL price per listing and snapshot).  DuckDB dialect.
WITH quoted AS (
  SELECT zpid, as_of_date AS snapshot_date, min(price) AS price
  FROM raw_listings WHERE price IS NOT NULL GROUP BY zpid, as_of_date
),
w AS (
  SELECT zpid, lag(snapshot_date) OVER (PARTITION BY zpid ORDER BY snapshot_date) AS previous_snapshot,
    snapshot_date, lag(price) OVER (PARTITION BY zpid ORDER BY snapshot_date) AS previous_price, price
  FROM quoted
)
SELECT *, price - previous_price AS price_change FROM w
WHERE previous_price IS NOT NULL AND previous_price <> price
