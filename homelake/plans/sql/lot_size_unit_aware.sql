-- Exact daily metrics whose lot size keeps values recorded in acres.
-- Distinct rows are taken with the unit column included.  DuckDB dialect.
WITH staged AS ({{staged_history_with_unit}})
SELECT as_of_date, city, zip_code,
  count(*) AS total_listings,
  CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_listing_price,
  CAST(quantile_disc(CAST(as_of_date - listing_date AS BIGINT), 0.5) AS BIGINT) AS median_days_on_market,
  quantile_disc(CAST(price AS DOUBLE) / NULLIF(living_area, 0), 0.5) AS median_price_per_square_ft,
  quantile_disc(CASE WHEN lotareaunit = 'acres' THEN lot_area_value ELSE lot_area_value / 43560 END, 0.5)
    AS avg_lot_size
FROM staged
GROUP BY as_of_date, city, zip_code
