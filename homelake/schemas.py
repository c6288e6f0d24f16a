"""Table layouts of the three layers and of the landed search pages.

The column names and their order are what the stored tables promise to
downstream readers (the dashboard and ad-hoc SQL), so they are stated here once
and every operator refers to them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION_COLUMN = "as_of_date"
"""Every layer table is partitioned by this day column."""

TABLE_NAME = "listings"
"""Each layer holds one table of this name in its own namespace."""

LAYERS = ("raw", "staged", "curated")

# Raw layer columns, in stored order, with their Spark types.  They are the
# source's field names lower-cased, nested objects joined with '_'.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("zpid", "bigint"),
    ("isshowcaselisting", "boolean"),
    ("longitude", "double"),
    ("timeonzillow", "bigint"),
    ("daysonzillow", "bigint"),
    ("streetaddress", "string"),
    ("taxassessedvalue", "bigint"),
    ("isunmappable", "boolean"),
    ("priceforhdp", "bigint"),
    ("bathrooms", "double"),
    ("state", "string"),
    ("isfeatured", "boolean"),
    ("ispremierbuilder", "boolean"),
    ("ispreforeclosureauction", "boolean"),
    ("lotareavalue", "double"),
    ("lotareaunit", "string"),
    ("isnonowneroccupied", "boolean"),
    ("homestatus", "string"),
    ("latitude", "double"),
    ("zipcode", "string"),
    ("bedrooms", "bigint"),
    ("homestatusforhdp", "string"),
    ("hometype", "string"),
    ("iszillowowned", "boolean"),
    ("shouldhighlight", "boolean"),
    ("price", "bigint"),
    ("openhouse", "string"),
    ("city", "string"),
    ("country", "string"),
    ("currency", "string"),
    ("livingarea", "double"),
    ("listing_sub_type_is_fsba", "boolean"),
    ("listing_sub_type_is_openhouse", "boolean"),
    ("isrentalwithbaseprice", "boolean"),
    ("listing_sub_type_is_forauction", "boolean"),
    ("pricechange", "bigint"),
    ("datepricechanged", "bigint"),
    ("pricereduction", "string"),
    ("listing_sub_type_is_bankowned", "boolean"),
    ("newconstructiontype", "string"),
    ("listing_sub_type_is_newhome", "boolean"),
    ("unit", "string"),
    ("zestimate", "bigint"),
    ("rentzestimate", "bigint"),
    (
        "open_house_info_open_house_showing",
        "array<struct<open_house_start:bigint,open_house_end:bigint>>",
    ),
    ("brokername", "string"),
    ("as_of_date", "date"),
]

# The staged projection: (raw column, staged column, type) in select order.
# 26 columns are renamed, the rest keep their raw name.
CONFORMED_COLUMNS: list[tuple[str, str, str]] = [
    ("isshowcaselisting", "is_show_case_listing", "boolean"),
    ("longitude", "longitude", "double"),
    ("timeonzillow", "time_on_zillow", "bigint"),
    ("daysonzillow", "days_on_zillow", "bigint"),
    ("streetaddress", "street_address", "string"),
    ("taxassessedvalue", "tax_assessed_value", "bigint"),
    ("isunmappable", "is_unmappable", "boolean"),
    ("priceforhdp", "price_for_hdp", "bigint"),
    ("bathrooms", "bathrooms", "double"),
    ("state", "state", "string"),
    ("isfeatured", "is_featured", "boolean"),
    ("ispremierbuilder", "is_premier_builder", "boolean"),
    ("ispreforeclosureauction", "is_pre_foreclosure_auction", "boolean"),
    ("lotareavalue", "lot_area_value", "double"),
    ("isnonowneroccupied", "is_non_owner_occupied", "boolean"),
    ("homestatus", "home_status", "string"),
    ("latitude", "latitude", "double"),
    ("zipcode", "zip_code", "string"),
    ("bedrooms", "bedrooms", "bigint"),
    ("homestatusforhdp", "home_status_for_hdp", "string"),
    ("hometype", "home_type", "string"),
    ("iszillowowned", "is_zillow_owned", "boolean"),
    ("shouldhighlight", "should_highlight", "boolean"),
    ("price", "price", "bigint"),
    ("zpid", "zpid", "bigint"),
    ("openhouse", "open_house", "string"),
    ("city", "city", "string"),
    ("country", "country", "string"),
    ("currency", "currency", "string"),
    ("livingarea", "living_area", "double"),
    ("listing_sub_type_is_fsba", "listing_sub_type_is_fsba", "boolean"),
    ("listing_sub_type_is_openhouse", "listing_sub_type_is_openhouse", "boolean"),
    ("isrentalwithbaseprice", "is_rental_with_base_price", "boolean"),
    ("listing_sub_type_is_forauction", "listing_sub_type_is_for_auction", "boolean"),
    ("pricechange", "price_change", "bigint"),
    ("datepricechanged", "date_price_changed", "bigint"),
    ("pricereduction", "price_reduction", "string"),
    ("listing_sub_type_is_bankowned", "listing_sub_type_is_bankowned", "boolean"),
    ("newconstructiontype", "new_construction_type", "string"),
    ("listing_sub_type_is_newhome", "listing_sub_type_is_newhome", "boolean"),
    ("unit", "unit", "string"),
    ("zestimate", "zestimate", "bigint"),
    ("rentzestimate", "rentzestimate", "bigint"),
    ("as_of_date", "as_of_date", "date"),
]

CONFORMED_NAMES = [staged for _, staged, _ in CONFORMED_COLUMNS]
STAGED_COLUMNS = CONFORMED_NAMES + ["listing_date"]

METRIC_KEYS = ["as_of_date", "city", "zip_code"]

CURATED_COLUMNS: list[tuple[str, str]] = [
    ("as_of_date", "date"),
    ("city", "string"),
    ("zip_code", "string"),
    ("total_listings", "bigint"),
    ("median_listing_price", "bigint"),
    ("median_days_on_market", "bigint"),
    ("median_price_per_square_ft", "double"),
    ("avg_lot_size", "double"),
]

SQUARE_FEET_PER_ACRE = 43560


def ddl(columns) -> str:
    """A DDL schema string for ``[(name, type), ...]``."""
    return ", ".join(f"`{name}` {typ}" for name, typ in columns)


def raw_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(RAW_COLUMNS))


def staged_schema() -> T.StructType:
    cols = [(name, typ) for _, name, typ in CONFORMED_COLUMNS] + [("listing_date", "date")]
    return T.StructType.fromDDL(ddl(cols))


def curated_schema() -> T.StructType:
    return T.StructType.fromDDL(ddl(CURATED_COLUMNS))


LAYER_SCHEMAS = {"raw": raw_schema, "staged": staged_schema, "curated": curated_schema}

# One listing object as the search source sends it, as a DDL schema (field
# names are case-sensitive).  Measures the source declares as integers arrive with
# fractions, so they are doubles.
LISTING_FIELDS = [
    "zpid bigint",
    "isShowcaseListing boolean",
    "longitude double",
    "timeOnZillow bigint",
    "daysOnZillow bigint",
    "streetAddress string",
    "taxAssessedValue bigint",
    "isUnmappable boolean",
    "priceForHDP bigint",
    "bathrooms double",
    "state string",
    "isFeatured boolean",
    "isPremierBuilder boolean",
    "isPreforeclosureAuction boolean",
    "lotAreaValue double",
    "lotAreaUnit string",
    "isNonOwnerOccupied boolean",
    "homeStatus string",
    "latitude double",
    "zipcode string",
    "bedrooms bigint",
    "homeStatusForHDP string",
    "homeType string",
    "isZillowOwned boolean",
    "shouldHighlight boolean",
    "price bigint",
    "openHouse string",
    "city string",
    "country string",
    "currency string",
    "livingArea double",
    "listing_sub_type struct<is_FSBA: boolean, is_openHouse: boolean,"
    " is_forAuction: boolean, is_bankOwned: boolean, is_newHome: boolean>",
    "isRentalWithBasePrice boolean",
    "priceChange bigint",
    "datePriceChanged bigint",
    "priceReduction string",
    "newConstructionType string",
    "unit string",
    "zestimate bigint",
    "rentZestimate bigint",
    "open_house_info struct<open_house_showing:"
    " array<struct<open_house_start: bigint, open_house_end: bigint>>>",
    "brokerName string",
]
LISTING_JSON_SCHEMA = ", ".join(LISTING_FIELDS)
LISTING_FIELD_NAMES = frozenset(field.split(" ", 1)[0] for field in LISTING_FIELDS)

# The page envelope.  Listing elements are kept as JSON text at this level so
# one malformed element cannot void its whole page.
PAGE_COUNTERS = ["resultsPerPage", "totalPages", "totalResultCount", "currentPage"]
ENVELOPE_JSON_SCHEMA = "props array<string>, " + ", ".join(f"{c} bigint" for c in PAGE_COUNTERS)

CATALOG_COLUMNS = ["layer", "table_name", "partition_value"]
