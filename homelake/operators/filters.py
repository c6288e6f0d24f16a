"""Row filters: the search's bounding box and run-event alert selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounding box of the market's search: south, north latitude and west, east
# longitude, bounds included.
SEARCH_BOX = {
    "south": 40.216172776295814,
    "north": 41.86092787686419,
    "west": -82.14587411328125,
    "east": -79.45971688671875,
}

# Workflow execution status changes that should raise an alert.
FAILURE_SOURCE = "aws.states"
FAILURE_DETAIL_TYPE = "Step Functions Execution Status Change"
FAILURE_STATUSES = ("FAILED", "TIMED_OUT", "ABORTED")


def search_scope(
    rows: DataFrame,
    box: dict | None = None,
    lat: str = "latitude",
    lon: str = "longitude",
    area_column: str | None = None,
    areas: list | None = None,
) -> DataFrame:
    """Rows inside the bounding box (bounds included), optionally also in one
    of ``areas`` of ``area_column``.  Missing coordinates are outside.  Plain
    comparisons, so Parquet scans push them down."""
    b = box or SEARCH_BOX
    cond = F.col(lat).between(b["south"], b["north"]) & F.col(lon).between(b["west"], b["east"])
    if area_column and areas is not None:
        cond = cond & F.col(area_column).isin(list(areas))
    return rows.where(cond)


def failure_events(
    events: DataFrame,
    source: str = FAILURE_SOURCE,
    detail_type: str = FAILURE_DETAIL_TYPE,
    statuses: tuple[str, ...] = FAILURE_STATUSES,
) -> DataFrame:
    """Matching events, one per ``event_id``: the copy received first.

    Events are delivered at least once.  The first-received copy is chosen by
    a ``min_by`` aggregate, which Spark combines map-side, so even an event id
    repeated many times sends one row per task to the shuffle.
    """
    matched = events.where(
        (F.col("source") == source)
        & (F.col("detail_type") == detail_type)
        & F.col("detail.status").isin(*statuses)
    )
    return dedupe_failures(matched)


def alert_columns(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id",
        "event_time",
        "received_at",
        F.col("detail.status").alias("status"),
        F.col("detail.name").alias("name"),
        F.col("detail.execution_id").alias("execution_id"),
        F.col("detail.error").alias("error"),
    )


def dedupe_failures(matched: DataFrame) -> DataFrame:
    flat = alert_columns(matched)
    payload = F.struct(*[c for c in flat.columns if c != "event_id"])
    first = flat.groupBy("event_id").agg(F.min_by(payload, F.col("received_at")).alias("_first"))
    return first.select("event_id", "_first.*")
