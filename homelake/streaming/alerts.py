"""Workflow failure alerts from a stream of run events.

Events are delivered at least once, and a copy may come at any later time.  Of
the copies in one micro-batch the one received first counts; an event that was
alerted on before is left out by an anti-join with the stored alerts.  Only
those decide, so a batch replayed after a crash adds just what it had not
stored yet, and no time window limits how late a copy may come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from homelake.operators.filters import alert_columns, failure_events


def store_new_alerts(sink_path: str, events: DataFrame) -> None:
    """Append an alert for each failed execution in ``events`` that has none."""
    found = failure_events(events)
    stored = events.sparkSession.read.schema(found.schema).parquet(sink_path)
    found.join(stored.select("event_id"), "event_id", "left_anti").write.mode("append").parquet(sink_path)


def run_failure_alerts(
    events: DataFrame, sink_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Append alerts to the Parquet table at ``sink_path``, one per event id."""
    spark = events.sparkSession
    # An empty table, so that the first batch has something to compare with.
    spark.createDataFrame([], alert_columns(events).schema).write.mode("ignore").parquet(sink_path)
    writer = events.writeStream.foreachBatch(lambda batch, _: store_new_alerts(sink_path, batch)).option(
        "checkpointLocation", checkpoint_location
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
