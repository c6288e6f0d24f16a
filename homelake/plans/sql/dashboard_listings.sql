-- Listings-tab requests joined with the staged rows their filters select.
-- DuckDB dialect.
WITH req AS (
  SELECT * FROM ({{dashboard_requests_parsed}}) WHERE dashboard_tab = 'listings'
),
s AS ({{staged_history}})
SELECT req.request_id, s.zpid, s.as_of_date, s.city, s.zip_code, s.street_address, s.price,
  s.home_status, s.listing_date
FROM req JOIN s
  ON (req.p_date IS NULL OR (regexp_full_match(req.p_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND try_strptime(req.p_date, '%Y-%m-%d')::DATE = s.as_of_date))
 AND (req.p_city IS NULL OR req.p_city = s.city)
 AND (req.p_zip IS NULL OR req.p_zip = s.zip_code)
