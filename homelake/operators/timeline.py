"""From one row per listing and snapshot to one row per listing and day.

A snapshot ``s`` reports each listing's age, which gives its listing date.  The
snapshot covers the days from its earliest listing date ``lo(s)`` to ``s``.  A
day belongs to the earliest snapshot covering it, so a listing seen by several
snapshots is counted once per day however the snapshots are batched, and a
weekly run only adds the week since the previous snapshot.

The per-day tables here are small: at most one row per calendar day.  Only
their compact form, one row per run of consecutive owned days, travels to the
listing rows, by broadcast: the calendar bounds its size.  Listing rows are never shuffled by snapshot,
so a snapshot holding a large share of all rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelake.functions.dates import listing_date


def with_listing_date(conformed: DataFrame, age_col: str = "days_on_zillow") -> DataFrame:
    """Append ``listing_date`` = ``as_of_date`` minus the reported age."""
    return conformed.withColumn("listing_date", listing_date("as_of_date", age_col))


def earliest_listing_date(
    rows: DataFrame,
    listed: str = "listing_date",
    snapshot: str = "as_of_date",
) -> DataFrame:
    """``(snapshot_date, earliest_listing_date)``: one row per snapshot.

    A minimum is unchanged by repeated rows, so callers may pass rows before
    de-duplication and let Spark read just the two columns it needs.
    """
    return rows.groupBy(F.col(snapshot).alias("snapshot_date")).agg(
        F.min(listed).alias("earliest_listing_date")
    )


def date_spine(earliest: DataFrame, first_day=None) -> DataFrame:
    """``(snapshot_date, as_of_date)``: every day from a snapshot's earliest
    listing date to the snapshot itself, both included.  A snapshot whose
    earliest listing date is NULL or after the snapshot covers no day.

    ``first_day`` (a date) optionally bounds the history: one listing with a
    very old listing date would otherwise add a row for every day since.
    """
    lo, s = F.col("earliest_listing_date"), F.col("snapshot_date")
    if first_day is not None:
        lo = F.greatest(lo, F.lit(first_day).cast("date"))
    return earliest.where(lo <= s).select(
        "snapshot_date", F.explode(F.sequence(lo, s)).alias("as_of_date")
    )


def snapshot_day_ownership(spine: DataFrame) -> DataFrame:
    """``(as_of_date, owner_snapshot)``: the earliest snapshot covering each day."""
    return spine.groupBy("as_of_date").agg(F.min("snapshot_date").alias("owner_snapshot"))


def owned_day_ranges(ownership: DataFrame, exclude_days: DataFrame | None = None) -> DataFrame:
    """Compress day ownership into ``(owner_snapshot, first_day, last_day)`` runs.

    ``exclude_days`` (a one-column ``as_of_date`` table) removes days that are
    already stored before any listing row is expanded.  Consecutive owned days
    share ``day - rank``, which identifies their run.
    """
    if exclude_days is not None:
        ownership = ownership.join(
            exclude_days.select("as_of_date").distinct(), "as_of_date", "left_anti"
        )
    rank = F.row_number().over(Window.partitionBy("owner_snapshot").orderBy("as_of_date"))
    return (
        ownership.withColumn("run", F.date_sub("as_of_date", rank.cast("int")))
        .groupBy("owner_snapshot", "run")
        .agg(F.min("as_of_date").alias("first_day"), F.max("as_of_date").alias("last_day"))
        .drop("run")
    )


#: Longest run of days that one task expands for ``dealt`` rows.
SPAN_DAYS = 8


def _cut_into_spans(ranges: DataFrame) -> DataFrame:
    """``ranges`` as runs of at most ``SPAN_DAYS`` days."""
    starts = F.expr(f"explode(sequence(first_day, last_day, interval {SPAN_DAYS} days))")
    return ranges.select("owner_snapshot", "last_day", starts.alias("first_day")).select(
        "owner_snapshot", "first_day", F.least("last_day", F.date_add("first_day", SPAN_DAYS - 1)).alias("last_day")
    )


#: Distinct listing rows of one span that one task writes, and those that it writes in all.
ROWS_PER_PIECE = 50_000
ROWS_PER_TASK = 100_000


def _covered(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` with each range of their snapshot that they are listed in."""
    # Ranges hold at least one day each and share none, so the calendar bounds them.
    joined = rows.join(F.broadcast(ranges), F.col("as_of_date") == F.col("owner_snapshot"), "inner")
    # greatest() skips NULLs, so a NULL listing date is excluded explicitly.
    start = F.greatest(F.col("first_day"), F.col("listing_date"))
    return joined.where(F.col("listing_date").isNotNull() & (start <= F.col("last_day")))


def _covered_days() -> Column:
    return F.explode(F.sequence(F.greatest(F.col("first_day"), F.col("listing_date")), F.col("last_day")))


def expand_distinct_rows(rows: DataFrame, ranges: DataFrame, key: str = "zpid") -> DataFrame:
    """``expand_over_ranges`` of the distinct ``rows``, ready to be written by day.

    Rows travel once: dealt by spans of days, and by ``key`` where a span has many
    rows, equal rows meet in one task, which drops repeats and then repeats the
    others for each day.  The spans are counted first, so that a task has few enough
    rows to sort them by day in memory.
    """
    spans = _cut_into_spans(ranges)
    sizes = _covered(rows.select("as_of_date", "listing_date"), spans).groupBy(spans.columns).count().collect()
    spark = rows.sparkSession
    spans = spark.createDataFrame([(*r[:3], r[3] // ROWS_PER_PIECE + 1) for r in sizes], f"{', '.join(f'{c} date' for c in spans.columns)}, pieces long")
    tasks = max(spark.sparkContext.defaultParallelism, sum(r[3] for r in sizes) // ROWS_PER_TASK + 1)
    dealt = _covered(rows, spans).withColumn("_piece", F.pmod(F.xxhash64(key), F.col("pieces")))
    once = dealt.repartition(tasks, "first_day", "_piece").distinct()
    expanded = once.withColumn("_day", _covered_days())
    return expanded.select(*[F.col("_day").alias(c) if c == "as_of_date" else F.col(c) for c in rows.columns])


def expand_over_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keep_snapshot: str | None = None,
    dealt: bool = False,
    together: tuple[str, ...] = (),
    tasks: int = 1,
) -> DataFrame:
    """One row per listing row and owned day on or after its listing date.

    ``rows`` carry ``as_of_date`` (their snapshot) and ``listing_date``;
    ``ranges`` are ``owned_day_ranges``.  The output replaces ``as_of_date``
    with the day it describes; ``keep_snapshot`` names a column to keep the
    snapshot in.  Rows with a NULL listing date or one after every owned day of
    their snapshot produce nothing.

    ``dealt`` rows come out with each day in few tasks, ready to be written by
    day: listings are dealt by spans of days before they are repeated for each
    day, so far fewer rows travel than come out.

    ``together`` names columns to group the rows by, along with the day: rows equal
    in them and in the day come out in one of ``tasks`` tasks, dealt before they are
    repeated, too.  The output then keeps ``first_day``, which a day determines, for
    the grouping: by it Spark sees that the rows need not travel again.
    """
    cols = rows.columns
    if dealt or together:
        ranges = _cut_into_spans(ranges)
    covered = _covered(rows, ranges)
    if dealt:
        covered = covered.hint("rebalance", "first_day")
    elif together:
        covered = covered.repartition(tasks, "first_day", *together)
    expanded = covered.withColumn("_day", _covered_days())
    out = [F.col("_day").alias(c) if c == "as_of_date" else F.col(c) for c in cols]
    if keep_snapshot:
        out.append(F.col("as_of_date").alias(keep_snapshot))
    if together:
        out.append(F.col("first_day"))
    return expanded.select(*out)


def expand_daily(rows: DataFrame) -> DataFrame:
    """Each snapshot on its own: one row per listing row and day from its
    listing date to its snapshot, both included, with no ownership between
    snapshots.  The snapshot is kept as ``snapshot_date``."""
    ld, s = F.col("listing_date"), F.col("as_of_date")
    cols = [c for c in rows.columns if c != "as_of_date"]
    return rows.where(ld <= s).select(
        F.col("as_of_date").alias("snapshot_date"),
        F.explode(F.sequence(ld, s)).alias("as_of_date"),
        *cols,
    )
