"""Streaming ingest of landed search pages.

Landed fetches arrive as a stream.  Those of a micro-batch that the landing table
lacks are appended to it, so a replayed batch lands nothing twice; then every snapshot day the batch touched is validated from all its
landed fetches.  Unusable fetches go to quarantine.  A day whose searches are
all complete is ingested into the raw layer, replacing the day as a whole, so
a later usable fetch of one of its pages rewrites that day; an incomplete day
waits for more fetches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homelake.operators.progress import days_of
from homelake.sources import pages as page_source
from homelake.sources.lake import Lake

LANDED_SCHEMA = (
    "fetch_id bigint, snapshot_date date, search_id bigint, page_num bigint, "
    "fetched_at timestamp, http_status bigint, body string"
)


def landing_path(lake: Lake) -> str:
    return f"{lake.root}/landing/pages"


def quarantine_path(lake: Lake) -> str:
    return f"{lake.root}/quarantine/pages"


def _landed(lake: Lake, days: list[dt.date]) -> DataFrame:
    landed = lake.spark.read.schema(LANDED_SCHEMA).parquet(landing_path(lake))
    return landed.where(F.col("snapshot_date").isin(days))


def land(lake: Lake, batch: DataFrame, days: list[dt.date]) -> None:
    """Append the fetches of ``batch`` that have not landed yet, each once."""
    fetches = batch.select(*[c.split()[0] for c in LANDED_SCHEMA.split(", ")])
    # An empty table, so that the first batch has something to compare with.
    lake.spark.createDataFrame([], LANDED_SCHEMA).write.mode("ignore").partitionBy("snapshot_date").parquet(landing_path(lake))
    new = fetches.dropDuplicates(["fetch_id"]).join(_landed(lake, days).select("fetch_id"), "fetch_id", "left_anti")
    new.write.mode("append").partitionBy("snapshot_date").parquet(landing_path(lake))


def ingest_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    days = days_of(batch.select(F.col("snapshot_date").cast("date").alias("d")), "d")
    if not days:
        return
    land(lake, batch, days)
    landed = _landed(lake, days)
    decoded = page_source.decode_bodies(landed)
    validated = page_source.validate_pages(decoded)
    page_source.quarantine(validated, landed).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("snapshot_date").parquet(quarantine_path(lake))
    incomplete = {d for d, _ in page_source.incomplete_searches(validated)}
    ready = [d for d in days if d not in incomplete]
    if not ready:
        return
    read = page_source.read_pages(validated, decoded).where(F.col("snapshot_date").isin(ready))
    lake.overwrite("raw", page_source.raw_rows(read), ready)


def streaming_page_ingest(
    lake: Lake, pages: DataFrame, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Run the page stream into the lake's raw layer."""
    writer = (
        pages.writeStream.foreachBatch(lambda df, i: ingest_batch(lake, df, i))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
