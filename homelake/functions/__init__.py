"""Column builders (``Column -> Column``); no I/O, no Python UDFs."""

from homelake.functions.dates import (
    days_on_market,
    listing_date,
    parse_date,
    partition_date,
    partition_key,
)
from homelake.functions.measures import lot_acres, lot_acres_by_unit, price_per_sqft

__all__ = [
    "days_on_market",
    "listing_date",
    "lot_acres",
    "lot_acres_by_unit",
    "parse_date",
    "partition_date",
    "partition_key",
    "price_per_sqft",
]
