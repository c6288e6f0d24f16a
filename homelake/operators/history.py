"""Per-listing history across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelake.operators.progress import days_of


def price_changes(
    raw: DataFrame, listing: str = "zpid", price: str = "price", snapshot: str = "as_of_date"
) -> DataFrame:
    """Asking-price moves of each listing between consecutive snapshots.

    A listing's asking price in a snapshot is the lowest non-NULL price it was
    quoted at that day (repeated records count once).  One row per listing
    and pair of consecutive snapshots that quote it with different prices:
    ``zpid, previous_snapshot, snapshot_date, previous_price, price,
    price_change`` (negative for a cut).

    The per-(listing, snapshot) minimum is combined map-side, so a window
    group holds at most one row per snapshot of one listing.
    """
    quoted = (
        raw.where(F.col(price).isNotNull())
        .groupBy(F.col(listing).alias("zpid"), F.col(snapshot).alias("snapshot_date"))
        .agg(F.min(price).alias("price"))
    )
    order = Window.partitionBy("zpid").orderBy("snapshot_date")
    with_prev = quoted.select(
        "zpid",
        F.lag("snapshot_date").over(order).alias("previous_snapshot"),
        "snapshot_date",
        F.lag("price").over(order).alias("previous_price"),
        "price",
    )
    return with_prev.where(
        F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price"))
    ).withColumn("price_change", F.col("price") - F.col("previous_price"))


def market_turnover(raw: DataFrame, snapshots: DataFrame) -> DataFrame:
    """How many listings are new, kept, returned or gone in each snapshot, per
    city and ZIP code.

    ``snapshots`` has one row per snapshot day with the day before and after it
    (``as_of_date``, ``previous``, ``next``; see :func:`snapshot_neighbours`).  A
    listing is new where no earlier snapshot has it, kept where the previous one
    does, and returned where only older ones do; it has left where the previous
    snapshot has it and this one does not, which counts under the places it had
    then.  A listing counts once per place, however often it is repeated.  NULL is
    an ordinary place.
    """
    listed = raw.select("zpid", "as_of_date", "city", F.col("zipcode").alias("zip_code")).distinct()
    # Looking past the rows of the same day, as a listing may have several places.
    days = Window.partitionBy("zpid").orderBy(F.unix_date("as_of_date"))
    seen = listed.select(
        "*",
        F.max("as_of_date").over(days.rangeBetween(Window.unboundedPreceding, -1)).alias("seen_before"),
        F.min("as_of_date").over(days.rangeBetween(1, Window.unboundedFollowing)).alias("seen_after"),
    ).join(snapshots, "as_of_date")
    here = F.when(F.col("seen_before").isNull(), "new").when(F.col("seen_before") == F.col("previous"), "kept").otherwise("returned")
    gone = F.col("next").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("next"))
    change = lambda day, what: F.struct(day.alias("as_of_date"), what.alias("change"))
    changes = F.array_compact(F.array(change(F.col("as_of_date"), here), F.when(gone, change(F.col("next"), F.lit("left")))))
    counts = [F.count_if(F.col("change") == what).alias(f"{what}_listings") for what in ("new", "kept", "returned", "left")]
    return seen.select("city", "zip_code", F.explode(changes).alias("c")).select("c.*", "city", "zip_code").groupBy("as_of_date", "city", "zip_code").agg(*counts)


def snapshot_neighbours(raw: DataFrame) -> DataFrame:
    """Each snapshot day with the one before and after it (bounded by the calendar)."""
    days = days_of(raw.select("as_of_date"))
    rows = list(zip(days, [None, *days], [*days[1:], None], strict=False))
    return raw.sparkSession.createDataFrame(rows, "as_of_date date, previous date, next date")
