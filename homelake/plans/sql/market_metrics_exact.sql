-- Daily metrics per (as_of_date, city, zip_code) with exact lower medians
-- (quantile_disc picks the value at rank ceil(n/2)).  DuckDB dialect.
WITH staged AS ({{staged_history}})
SELECT as_of_date, city, zip_code,
  count(*) AS total_listings,
  CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_listing_price,
  CAST(quantile_disc(CAST(as_of_date - listing_date AS BIGINT), 0.5) AS BIGINT) AS median_days_on_market,
  quantile_disc(CAST(price AS DOUBLE) / NULLIF(living_area, 0), 0.5) AS median_price_per_square_ft,
  quantile_disc(lot_area_value / 43560, 0.5) AS avg_lot_size
FROM staged
GROUP BY as_of_date, city, zip_code
