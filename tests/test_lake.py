"""Storage behaviour of the lake: dynamic overwrite, write-once, schema
evolution, registration and the layer jobs' reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from homelake.operators.ingest import to_raw_layout
from homelake.plans.table_jobs import new_lake
from homelake.sources.lake import SchemaChangeError
from homelake.sources.tables import read_table

D = dt.date


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return to_raw_layout(read_table(spark, str(data_root / "sf0.001"), "raw_listings"))


def days(df, *ds):
    return df.where(F.col("as_of_date").isin(list(ds)))


def test_overwrite_replaces_only_written_days(spark, raw):
    lake = new_lake(spark)
    lake.overwrite("raw", days(raw, D(2025, 1, 6), D(2025, 1, 13)))
    changed = days(raw, D(2025, 1, 13)).withColumn("price", F.col("price") + 1000)
    lake.overwrite("raw", changed)
    back = lake.read("raw")
    assert back.count() == days(raw, D(2025, 1, 6), D(2025, 1, 13)).count()
    assert back.where("as_of_date = date'2025-01-13'").agg(F.sum("price")).first()[0] == \
        changed.agg(F.sum("price")).first()[0]
    assert lake.days("raw") == [D(2025, 1, 6), D(2025, 1, 13)]


def test_write_once_skips_existing_days(spark, raw):
    lake = new_lake(spark)
    lake.overwrite("raw", days(raw, D(2025, 1, 6)))
    offered = days(raw, D(2025, 1, 6), D(2025, 1, 13)).withColumn("price", F.col("price") + 1000)
    written = lake.write_new_days("raw", offered)
    assert written == [D(2025, 1, 13)]
    old = lake.read("raw").where("as_of_date = date'2025-01-06'").agg(F.sum("price")).first()[0]
    assert old == days(raw, D(2025, 1, 6)).agg(F.sum("price")).first()[0]


def test_schema_evolution_and_type_change(spark, raw):
    lake = new_lake(spark)
    lake.overwrite("raw", days(raw, D(2025, 1, 6)).drop("brokername"))
    lake.overwrite("raw", days(raw, D(2025, 4, 7)))
    back = lake.read("raw")
    assert "brokername" in back.columns
    assert back.where("as_of_date = date'2025-01-06' AND brokername IS NOT NULL").count() == 0
    with pytest.raises(SchemaChangeError):
        lake.overwrite("raw", days(raw, D(2025, 4, 14)).withColumn("price", F.col("price").cast("string")))
    assert D(2025, 4, 14) not in lake.days("raw")


def test_replace_rebuilds_the_whole_layer(spark, raw):
    lake = new_lake(spark)
    lake.overwrite("raw", days(raw, D(2025, 1, 6), D(2025, 1, 13)))
    lake.replace("raw", days(raw, D(2025, 1, 20)), [D(2025, 1, 20)])
    assert lake.days("raw") == [D(2025, 1, 20)]
    assert lake.read("raw").count() == days(raw, D(2025, 1, 20)).count()


class Stopped(Exception):
    """The made-up end of a run between writing files and registering them."""


def test_overwriting_with_no_rows(spark, raw):
    lake = new_lake(spark)
    assert lake.overwrite("raw", raw.limit(0)) == []
    lake.overwrite("raw", days(raw, D(2025, 1, 6)))
    assert lake.overwrite("raw", raw.limit(0), [D(2025, 1, 6)]) == [D(2025, 1, 6)]
    assert lake.read("raw").isEmpty()
