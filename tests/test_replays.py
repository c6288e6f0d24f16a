"""Streams and re-ingested days when input repeats, comes late or goes away.

All events, pages and listings here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from homelake.plans.table_jobs import new_lake
from homelake.streaming.alerts import run_failure_alerts
from homelake.streaming.page_ingest import LANDED_SCHEMA, ingest_batch

EVENTS = (
    "event_id string, event_time timestamp, received_at timestamp, source string, detail_type string, "
    "detail struct<status:string,name:string,execution_id:string,error:string>"
)
DAY = dt.date(2025, 6, 23)


def event(event_id, received, error, status="FAILED", source="aws.states"):
    start = dt.datetime(2025, 1, 1)
    return (event_id, start, start + dt.timedelta(days=received), source, "Step Functions Execution Status Change", (status, "refresh", "x1", error))


def test_alerts_take_the_first_copy_and_never_repeat(spark, tmp_path):
    landing, sink = str(tmp_path / "events"), str(tmp_path / "alerts")
    arrivals = [
        [event("a", 2, "later copy"), event("a", 1, "first copy"), event("b", 1, None, status="SUCCEEDED"), event("c", 1, None, source="other")],
        [event("a", 71, "copy after 70 days"), event("d", 71, "new", status="TIMED_OUT")],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, EVENTS).write.mode("append").parquet(landing)
        run_failure_alerts(spark.readStream.schema(EVENTS).parquet(landing), sink, str(tmp_path / "checkpoint"))
    # Without the old checkpoint every event comes again.
    run_failure_alerts(spark.readStream.schema(EVENTS).parquet(landing), sink, str(tmp_path / "other-checkpoint"))
    got = spark.read.parquet(sink).select("event_id", "status", "error").collect()
    assert sorted(map(tuple, got)) == [("a", "FAILED", "first copy"), ("d", "TIMED_OUT", "new")]


def pages(spark, fetch_id, listings, minute=0):
    body = {"props": listings, "resultsPerPage": len(listings), "totalPages": 1, "totalResultCount": len(listings), "currentPage": 1}
    row = (fetch_id, DAY, 1, 1, dt.datetime(2025, 6, 23, 9, minute), 200, json.dumps(body))
    return spark.createDataFrame([row], LANDED_SCHEMA)


def test_replayed_batch_lands_once(spark):
    lake = new_lake(spark)
    batch = pages(spark, 1, [{"zpid": 1, "price": 5}, {"zpid": 2, "price": 6}])
    ingest_batch(lake, batch, 0)
    ingest_batch(lake, batch.union(batch), 0)
    assert sorted(r.zpid for r in lake.read("raw").collect()) == [1, 2]
