-- Lot acres of every raw row, fixed divisor and unit-aware.  DuckDB dialect.
SELECT zpid, as_of_date, lotareavalue, lotareaunit,
  lotareavalue / 43560 AS lot_acres,
  CASE WHEN lotareaunit = 'acres' THEN lotareavalue ELSE lotareavalue / 43560 END AS lot_acres_by_unit
FROM raw_listings
