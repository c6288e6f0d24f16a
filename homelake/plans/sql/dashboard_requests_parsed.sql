-- Dashboard requests with their filter parameters: last value of each name,
-- '+' and percent escapes decoded; empty values count as absent.  DuckDB dialect.
WITH pairs AS (
  SELECT request_id, dashboard_tab, i,
    url_decode(replace(split_part(p, '=', 1), '+', ' ')) AS k,
    CASE WHEN strpos(p, '=') > 0
         THEN url_decode(replace(substr(p, strpos(p, '=') + 1), '+', ' ')) ELSE '' END AS v
  FROM (SELECT request_id, dashboard_tab,
               unnest(string_split(query_string, '&')) AS p,
               generate_subscripts(string_split(query_string, '&'), 1) AS i
        FROM dashboard_requests)
),
last AS (
  SELECT request_id, k, arg_max(v, i) AS v FROM pairs
  WHERE k IN ('as_of_date', 'city', 'zip_code') GROUP BY request_id, k
)
SELECT r.request_id, r.dashboard_tab,
  nullif((SELECT v FROM last WHERE last.request_id = r.request_id AND k = 'as_of_date'), '') AS p_date,
  nullif((SELECT v FROM last WHERE last.request_id = r.request_id AND k = 'city'), '') AS p_city,
  nullif((SELECT v FROM last WHERE last.request_id = r.request_id AND k = 'zip_code'), '') AS p_zip
FROM dashboard_requests r
