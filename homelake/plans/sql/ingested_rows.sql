-- Raw-layer rows of the landed pages: flattened listing elements stamped
-- with their fetch day.  DuckDB dialect.
SELECT
  CAST(json_extract(e, '$.zpid') AS BIGINT) AS zpid,
  CAST(json_extract(e, '$.isShowcaseListing') AS BOOLEAN) AS isshowcaselisting,
  CAST(json_extract(e, '$.longitude') AS DOUBLE) AS longitude,
  CAST(json_extract(e, '$.timeOnZillow') AS BIGINT) AS timeonzillow,
  CAST(json_extract(e, '$.daysOnZillow') AS BIGINT) AS daysonzillow,
  json_extract_string(e, '$.streetAddress') AS streetaddress,
  CAST(json_extract(e, '$.taxAssessedValue') AS BIGINT) AS taxassessedvalue,
  CAST(json_extract(e, '$.isUnmappable') AS BOOLEAN) AS isunmappable,
  CAST(json_extract(e, '$.priceForHDP') AS BIGINT) AS priceforhdp,
  CAST(json_extract(e, '$.bathrooms') AS DOUBLE) AS bathrooms,
  json_extract_string(e, '$.state') AS state,
  CAST(json_extract(e, '$.isFeatured') AS BOOLEAN) AS isfeatured,
  CAST(json_extract(e, '$.isPremierBuilder') AS BOOLEAN) AS ispremierbuilder,
  CAST(json_extract(e, '$.isPreforeclosureAuction') AS BOOLEAN) AS ispreforeclosureauction,
  CAST(json_extract(e, '$.lotAreaValue') AS DOUBLE) AS lotareavalue,
  json_extract_string(e, '$.lotAreaUnit') AS lotareaunit,
  CAST(json_extract(e, '$.isNonOwnerOccupied') AS BOOLEAN) AS isnonowneroccupied,
  json_extract_string(e, '$.homeStatus') AS homestatus,
  CAST(json_extract(e, '$.latitude') AS DOUBLE) AS latitude,
  json_extract_string(e, '$.zipcode') AS zipcode,
  CAST(json_extract(e, '$.bedrooms') AS BIGINT) AS bedrooms,
  json_extract_string(e, '$.homeStatusForHDP') AS homestatusforhdp,
  json_extract_string(e, '$.homeType') AS hometype,
  CAST(json_extract(e, '$.isZillowOwned') AS BOOLEAN) AS iszillowowned,
  CAST(json_extract(e, '$.shouldHighlight') AS BOOLEAN) AS shouldhighlight,
  CAST(json_extract(e, '$.price') AS BIGINT) AS price,
  json_extract_string(e, '$.openHouse') AS openhouse,
  json_extract_string(e, '$.city') AS city,
  json_extract_string(e, '$.country') AS country,
  json_extract_string(e, '$.currency') AS currency,
  CAST(json_extract(e, '$.livingArea') AS DOUBLE) AS livingarea,
  CAST(json_extract(e, '$.listing_sub_type.is_FSBA') AS BOOLEAN) AS listing_sub_type_is_fsba,
  CAST(json_extract(e, '$.listing_sub_type.is_openHouse') AS BOOLEAN) AS listing_sub_type_is_openhouse,
  CAST(json_extract(e, '$.isRentalWithBasePrice') AS BOOLEAN) AS isrentalwithbaseprice,
  CAST(json_extract(e, '$.listing_sub_type.is_forAuction') AS BOOLEAN) AS listing_sub_type_is_forauction,
  CAST(json_extract(e, '$.priceChange') AS BIGINT) AS pricechange,
  CAST(json_extract(e, '$.datePriceChanged') AS BIGINT) AS datepricechanged,
  json_extract_string(e, '$.priceReduction') AS pricereduction,
  CAST(json_extract(e, '$.listing_sub_type.is_bankOwned') AS BOOLEAN) AS listing_sub_type_is_bankowned,
  json_extract_string(e, '$.newConstructionType') AS newconstructiontype,
  CAST(json_extract(e, '$.listing_sub_type.is_newHome') AS BOOLEAN) AS listing_sub_type_is_newhome,
  json_extract_string(e, '$.unit') AS unit,
  CAST(json_extract(e, '$.zestimate') AS BIGINT) AS zestimate,
  CAST(json_extract(e, '$.rentZestimate') AS BIGINT) AS rentzestimate,
  CAST(json_extract(e, '$.open_house_info.open_house_showing') AS STRUCT(open_house_start BIGINT, open_house_end BIGINT)[]) AS open_house_info_open_house_showing,
  json_extract_string(e, '$.brokerName') AS brokername,
  snapshot_date AS as_of_date
FROM ({{page_items}})
