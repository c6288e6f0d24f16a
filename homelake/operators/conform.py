"""Conforming raw rows to the staged layout and removing exact repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelake.schemas import CONFORMED_COLUMNS


def conform_columns(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project raw rows onto the 44 staged columns under their staged names.

    Every row is kept.  A source column the raw table has never held becomes a
    typed NULL column, so staging does not fail on optional fields.  ``extra``
    raw columns are carried along under their own names.
    """
    present = set(raw.columns)
    cols = []
    for raw_name, staged_name, typ in CONFORMED_COLUMNS:
        if raw_name in present:
            cols.append(F.col(raw_name).cast(typ).alias(staged_name))
        else:
            cols.append(F.lit(None).cast(typ).alias(staged_name))
    for name in extra:
        cols.append(F.col(name) if name in present else F.lit(None).cast("string").alias(name))
    return raw.select(*cols)


def distinct_rows(conformed: DataFrame) -> DataFrame:
    """Keep one copy of rows that are equal in every column (NULL equals NULL).

    There is deliberately no key-based de-duplication: two records with the same
    listing id that differ in any field both stay.  Spark plans this as a
    partial (map-side) aggregate before the shuffle, so exact repeats collapse
    before they travel.
    """
    return conformed.distinct()
