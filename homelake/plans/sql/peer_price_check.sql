-- Each home for sale with its peers' exact lower median price per square foot.
-- DuckDB dialect.
WITH homes AS (
  SELECT DISTINCT as_of_date, zpid, zipcode AS zip_code, hometype AS home_type, bedrooms, price,
    livingarea AS living_area, price / livingarea AS price_per_square_ft
  FROM raw_listings
  WHERE homestatus = 'FOR_SALE' AND livingarea > 0 AND zipcode IS NOT NULL AND hometype IS NOT NULL
    AND bedrooms IS NOT NULL AND price IS NOT NULL
),
peers AS (
  SELECT as_of_date, zip_code, home_type, bedrooms, count(*) AS peers,
    quantile_disc(price_per_square_ft, 0.5) AS peer_price_per_square_ft
  FROM homes GROUP BY ALL
)
SELECT as_of_date, zpid, zip_code, home_type, bedrooms, price, living_area, price_per_square_ft, peers,
  peer_price_per_square_ft, price_per_square_ft / nullif(peer_price_per_square_ft, 0) AS price_vs_peers
FROM homes JOIN peers USING (as_of_date, zip_code, home_type, bedrooms)
