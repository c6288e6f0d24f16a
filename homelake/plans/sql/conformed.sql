-- Raw rows projected onto the 44 staged columns, every row kept.  DuckDB dialect.
SELECT
  isshowcaselisting AS is_show_case_listing, longitude, timeonzillow AS time_on_zillow,
  daysonzillow AS days_on_zillow, streetaddress AS street_address,
  taxassessedvalue AS tax_assessed_value, isunmappable AS is_unmappable,
  priceforhdp AS price_for_hdp, bathrooms, state, isfeatured AS is_featured,
  ispremierbuilder AS is_premier_builder, ispreforeclosureauction AS is_pre_foreclosure_auction,
  lotareavalue AS lot_area_value, isnonowneroccupied AS is_non_owner_occupied,
  homestatus AS home_status, latitude, zipcode AS zip_code, bedrooms,
  homestatusforhdp AS home_status_for_hdp, hometype AS home_type,
  iszillowowned AS is_zillow_owned, shouldhighlight AS should_highlight, price, zpid,
  openhouse AS open_house, city, country, currency, livingarea AS living_area,
  listing_sub_type_is_fsba, listing_sub_type_is_openhouse,
  isrentalwithbaseprice AS is_rental_with_base_price,
  listing_sub_type_is_forauction AS listing_sub_type_is_for_auction,
  pricechange AS price_change, datepricechanged AS date_price_changed,
  pricereduction AS price_reduction, listing_sub_type_is_bankowned,
  newconstructiontype AS new_construction_type, listing_sub_type_is_newhome, unit,
  zestimate, rentzestimate, as_of_date
FROM raw_listings
