-- Overview and trends requests joined with the exact daily metrics rows their
-- filters select.  DuckDB dialect.
WITH req AS (
  SELECT * FROM ({{dashboard_requests_parsed}}) WHERE dashboard_tab IN ('overview', 'trends')
),
m AS ({{market_metrics_exact}})
SELECT req.request_id, m.*
FROM req JOIN m
  ON (req.p_date IS NULL OR (regexp_full_match(req.p_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND try_strptime(req.p_date, '%Y-%m-%d')::DATE = m.as_of_date))
 AND (req.p_city IS NULL OR req.p_city = m.city)
 AND (req.p_zip IS NULL OR req.p_zip = m.zip_code)
