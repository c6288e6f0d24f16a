"""Numeric measure builders used by the market metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homelake.schemas import SQUARE_FEET_PER_ACRE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_per_sqft(price="price", living_area="living_area") -> Column:
    """Price divided by living area as doubles; NULL for a NULL or zero area."""
    return F.try_divide(_col(price).cast("double"), _col(living_area).cast("double"))


def lot_acres(lot_area="lot_area_value") -> Column:
    """Lot size in acres assuming square feet, whatever unit was recorded."""
    return _col(lot_area).cast("double") / F.lit(float(SQUARE_FEET_PER_ACRE))


def lot_acres_by_unit(lot_area="lotareavalue", unit="lotareaunit") -> Column:
    """Lot size in acres: values recorded in ``acres`` are kept, all others
    (including a missing unit) are taken as square feet."""
    value = _col(lot_area).cast("double")
    return F.when(_col(unit) == F.lit("acres"), value).otherwise(lot_acres(value))
