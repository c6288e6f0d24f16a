"""Date column builders: partition keys, listing dates and ages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored partition text is a date, optionally followed by a midnight time that
# older writers appended ("2025-01-06" or "2025-01-06 00:00:00").
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text) -> Column:
    """Stored date text as a date.

    Accepts ``yyyy-MM-dd`` and ``yyyy-MM-dd 00:00:00``; any other text,
    including impossible days, gives NULL instead of failing the job.
    """
    text = _col(text)
    return F.when(
        text.rlike(DATE_TEXT_PATTERN),
        F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
    )


def partition_date(value) -> Column:
    """The day of a partition value: its first ten characters as ``yyyy-MM-dd``.

    A time suffix is cut off, so ``2025-01-06 00:00:00`` and ``2025-01-06``
    name the same day.
    """
    return F.try_to_date(F.substring(_col(value), 1, 10), "yyyy-MM-dd")


def partition_key(day) -> Column:
    """A day formatted back as its canonical ``yyyy-MM-dd`` partition key."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def listing_date(snapshot_day="as_of_date", days_on_market="daysonzillow", anchor=None) -> Column:
    """First day on the market: the snapshot day minus the reported age.

    Anchored on the snapshot day rather than on the clock, so a late run gives
    the same answer as an on-time one.  ``anchor`` (for example
    ``F.current_date()``) counts back from another day instead.  NULL age
    gives NULL; a negative age gives a day after the anchor.
    """
    base = _col(snapshot_day) if anchor is None else _col(anchor)
    return F.date_sub(base, _col(days_on_market).cast("int"))


def days_on_market(day="as_of_date", listed="listing_date") -> Column:
    """Whole days from the listing day to ``day``; 0 on the listing day."""
    return F.datediff(_col(day), _col(listed)).cast("bigint")
