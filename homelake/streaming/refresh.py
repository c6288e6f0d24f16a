"""Incremental staging and curation driven by a stream of raw rows.

The raw table is read as a file stream.  A micro-batch may hold only part of a
snapshot, so the batch is used only to learn which snapshot days arrived; the
days are registered if the job that wrote them has not got to it yet, and the
staged and curated jobs then read those snapshots in full from the raw table
through the catalog.  Because the jobs write only days their layer lacks, a
batch replayed after a restart writes nothing twice, and the checkpoint makes
the stream resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homelake.operators.progress import days_of
from homelake.plans.layers import curated_layer, staged_layer
from homelake.schemas import PARTITION_COLUMN, raw_schema
from homelake.sources.lake import Lake


def raw_stream(lake: Lake, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lake's raw table folder as a file stream (partition column kept)."""
    reader = lake.spark.readStream.schema(raw_schema()).option("basePath", lake.path("raw"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(lake.path("raw"))


def refresh_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Stage and curate whatever became pending when ``batch`` arrived."""
    arrived = days_of(batch)
    if not arrived:
        return
    lake.register("raw", raw_schema(), arrived)
    staged_layer(lake)
    curated_layer(lake)


def incremental_refresh(
    lake: Lake,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process everything available, then stop (``availableNow``).

    Returns the finished query; the written rows are in the lake.
    """
    query = (
        raw_stream(lake, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, i: refresh_batch(lake, df, i))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
