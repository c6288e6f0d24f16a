"""Plans that turn raw snapshots into staged daily rows and curated metrics.

These are pure DataFrame plans; the layer jobs in :mod:`homelake.plans.layers`
add reading, writing and registration around them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelake.functions.dates import listing_date
from homelake.operators.conform import conform_columns, distinct_rows
from homelake.operators.progress import days_of, partition_filter
from homelake.operators.timeline import (
    date_spine,
    earliest_listing_date,
    expand_distinct_rows,
    expand_over_ranges,
    owned_day_ranges,
    snapshot_day_ownership,
    with_listing_date,
)
from homelake.schemas import PARTITION_COLUMN, STAGED_COLUMNS
from homelake.session import stored
from homelake.sources.lake import listing_days


def distinct_listings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Conformed raw rows, exact repeats removed, with ``listing_date``."""
    return with_listing_date(distinct_rows(conform_columns(raw, extra)))


def snapshot_earliest(raw: DataFrame) -> DataFrame:
    """Earliest listing date per snapshot, from a two-column scan of raw.

    The minimum over all rows equals the minimum over distinct rows, so this
    needs neither the de-duplication shuffle nor the other 42 columns.
    """
    age = "daysonzillow" if "daysonzillow" in raw.columns else None
    if age is None:
        rows = raw.select(PARTITION_COLUMN, F.lit(None).cast("date").alias("listing_date"))
    else:
        rows = raw.select(PARTITION_COLUMN, listing_date(PARTITION_COLUMN, age).alias("listing_date"))
    return earliest_listing_date(rows)


def _expand_days(ranges_rows) -> list[dt.date]:
    days = []
    for r in ranges_rows:
        d = r["first_day"]
        while d <= r["last_day"]:
            days.append(d)
            d += dt.timedelta(days=1)
    return sorted(set(days))


#: Listing rows that one task repeats for each day and summarises.
LISTINGS_PER_TASK = 100_000


@dataclass
class StagingPlan:
    """Staged rows to write and the days they fill (known before writing)."""

    rows: DataFrame
    days: list[dt.date]


def plan_staging(
    raw: DataFrame,
    exclude_days: DataFrame | None = None,
    extra: tuple[str, ...] = (),
    first_day: dt.date | None = None,
    columns: tuple[str, ...] | None = None,
    dealt: bool = False,
    together: tuple[str, ...] = (),
) -> StagingPlan:
    """Stage every snapshot in ``raw``: one row per distinct listing row and
    owned day on or after its listing date, ``as_of_date`` set to that day.

    ``exclude_days`` (one ``as_of_date`` column) are days already staged; they
    are removed from the small ownership table before any row is expanded.
    ``first_day`` optionally bounds the staged history from below.
    ``columns`` cuts the rows to those staged columns and stores them before the
    expansion, for plans that read the history more than once.
    ``dealt`` rows are ready to be written by day, see ``expand_distinct_rows``, and
    ``together`` (with ``columns``) makes them ready to be grouped, see
    ``expand_over_ranges``.
    """
    ranges = owned_day_ranges(
        snapshot_day_ownership(date_spine(snapshot_earliest(raw), first_day)), exclude_days
    )
    spark = raw.sparkSession
    # At most one row per calendar day: brought local once, so the day list is
    # known and the plan sees their exact size.
    local_rows = ranges.collect()
    ranges = spark.createDataFrame(local_rows, schema=ranges.schema)
    days = _expand_days(local_rows)
    if dealt:
        rows = expand_distinct_rows(with_listing_date(conform_columns(raw, extra)), ranges)
        return StagingPlan(rows.select(*(columns or (*STAGED_COLUMNS, *extra))), days)
    listings = distinct_listings(raw, extra)
    if columns is not None:
        listings = stored(listings.select(*dict.fromkeys([PARTITION_COLUMN, "listing_date", *columns])), "distinct-listings")
    tasks = 1
    if together:
        tasks = max(spark.sparkContext.defaultParallelism, listings.count() // LISTINGS_PER_TASK + 1)
    rows = expand_over_ranges(listings, ranges, together=together, tasks=tasks)
    kept = ("first_day",) if together else ()
    return StagingPlan(rows.select(*(columns or (*STAGED_COLUMNS, *extra)), *kept), days)


def staged_rows(raw: DataFrame) -> DataFrame:
    """The whole staged layer rebuilt from all raw snapshots."""
    return plan_staging(raw).rows


def pending_snapshots(raw_days: list[dt.date], staged_days: list[dt.date]) -> list[dt.date]:
    """Raw snapshot days that are not staged days (a snapshot dated on a day
    already staged is ignored)."""
    done = set(staged_days)
    return sorted(d for d in set(raw_days) if d not in done)


def plan_pending_staging(
    raw: DataFrame, listing: DataFrame, raw_days: list[dt.date] | None = None
) -> StagingPlan:
    """Stage only pending snapshots; fill only days the listing lacks.

    ``raw_days`` are the raw table's snapshot days when the caller has them
    from the catalog; otherwise one distinct scan of the day column finds them.
    The rows are dealt, ready to be written by day.
    """
    spark = raw.sparkSession
    staged_days = days_of(listing_days(listing, "staged"))
    if raw_days is None:
        raw_days = days_of(raw.select(PARTITION_COLUMN))
    pending = pending_snapshots(raw_days, staged_days)
    if not pending:
        rows = conform_columns(raw).withColumn("listing_date", F.lit(None).cast("date"))
        rows = rows.where(F.lit(False))
        return StagingPlan(rows.select(*STAGED_COLUMNS), [])
    excluded = spark.createDataFrame([(d,) for d in staged_days], f"{PARTITION_COLUMN} date")
    return plan_staging(partition_filter(raw, pending), excluded, dealt=True)


def pending_curation_days(listing: DataFrame) -> list[dt.date]:
    """Staged days the curated layer lacks."""
    staged = days_of(listing_days(listing, "staged"))
    curated = set(days_of(listing_days(listing, "curated")))
    return [d for d in staged if d not in curated]
