"""Physical plans: pruning, broadcast of the small side, partial aggregation,
and no Python evaluation in the hot path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from homelake.operators.ingest import to_raw_layout
from homelake.operators.metrics import market_metrics
from homelake.plans.staging import plan_pending_staging
from homelake.plans.table_jobs import new_lake
from homelake.sources.tables import read_table

D = dt.date


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def lake(spark, data_root):
    lake = new_lake(spark)
    raw = to_raw_layout(read_table(spark, str(data_root / "sf0.001"), "raw_listings"))
    lake.overwrite("raw", raw)
    return lake


def test_pending_staging_prunes_and_broadcasts(spark, lake):
    staged = spark.createDataFrame(
        [("staged", "listings", "2025-05-26")], "layer string, table_name string, partition_value string"
    )
    plan = plan_pending_staging(lake.read("raw"), staged, raw_days=lake.days("raw"))
    text = plan_text(plan.rows)
    filters = text.split("PartitionFilters: ")[1].split("\n")[0]
    assert "INSET" in filters or " IN (" in filters
    assert "2025-05-26" not in filters.split("dynamicpruning")[0]
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_metrics_aggregate_partially_before_the_shuffle(spark, lake):
    staged = lake.read("raw")
    from homelake.plans.staging import plan_staging

    text = plan_text(market_metrics(plan_staging(staged).rows))
    assert "ObjectHashAggregate" in text
    assert "partial_percentile_approx" in text
    assert "EvalPython" not in text
    assert "Generate" in text


def test_search_box_filters_reach_the_scan(spark, data_root):
    from homelake.operators.filters import search_scope

    raw = read_table(spark, str(data_root / "sf0.001"), "raw_listings")
    text = plan_text(search_scope(raw).select("zpid"))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(latitude" in pushed and "LessThanOrEqual(longitude" in pushed
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<zpid:bigint,longitude:double,latitude:double>"


def test_curated_reads_only_pending_days(spark, lake):
    days = [D(2025, 6, 2), D(2025, 6, 9)]
    text = plan_text(lake.read_days("raw", days).select("zpid"))
    location = text.split("Location: ")[1].split("\n")[0]
    assert "as_of_date=2025-06-02, ... 1 entries" in location
    assert "ReadSchema: struct<zpid:bigint>" in text
