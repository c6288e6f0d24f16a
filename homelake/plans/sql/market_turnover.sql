-- Listings that are new, kept, returned or gone per snapshot, city and ZIP code.
-- DuckDB dialect.
WITH listed AS (SELECT DISTINCT zpid, as_of_date, city, zipcode AS zip_code FROM raw_listings),
snapshots AS (
  SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS previous
  FROM (SELECT DISTINCT as_of_date FROM raw_listings)
),
here AS (
  SELECT l.as_of_date, l.city, l.zip_code,
    CASE WHEN NOT EXISTS (SELECT 1 FROM listed o WHERE o.zpid = l.zpid AND o.as_of_date < l.as_of_date) THEN 'new'
         WHEN EXISTS (SELECT 1 FROM listed o WHERE o.zpid = l.zpid AND o.as_of_date = s.previous) THEN 'kept'
         ELSE 'returned' END AS change
  FROM listed l JOIN snapshots s USING (as_of_date)
  UNION ALL
  SELECT s.as_of_date, l.city, l.zip_code, 'left'
  FROM listed l JOIN snapshots s ON l.as_of_date = s.previous
  WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.zpid = l.zpid AND o.as_of_date = s.as_of_date)
)
SELECT as_of_date, city, zip_code,
  count(*) FILTER (change = 'new') AS new_listings,
  count(*) FILTER (change = 'kept') AS kept_listings,
  count(*) FILTER (change = 'returned') AS returned_listings,
  count(*) FILTER (change = 'left') AS left_listings
FROM here GROUP BY ALL
