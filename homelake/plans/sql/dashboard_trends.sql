-- Weekly series of exact metrics for each trends request.  DuckDB dialect.
WITH requests AS ({{dashboard_requests_parsed}}),
staged AS ({{staged_history}})
SELECT q.request_id, m.as_of_date,
  count(*) AS total_listings,
  CAST(quantile_disc(price, 0.5) AS BIGINT) AS median_listing_price,
  CAST(quantile_disc(CAST(as_of_date - listing_date AS BIGINT), 0.5) AS BIGINT) AS median_days_on_market,
  quantile_disc(CAST(price AS DOUBLE) / NULLIF(living_area, 0), 0.5) AS median_price_per_square_ft,
  quantile_disc(lot_area_value / 43560, 0.5) AS avg_lot_size
FROM requests q JOIN staged m
  ON dayofweek(m.as_of_date) = 1
  AND (q.p_city IS NULL OR m.city = q.p_city)
  AND (q.p_zip IS NULL OR m.zip_code = q.p_zip)
  AND (q.p_date IS NULL
    OR (regexp_full_match(q.p_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND m.as_of_date <= TRY_CAST(q.p_date AS DATE)))
WHERE q.dashboard_tab = 'trends'
GROUP BY q.request_id, m.as_of_date
