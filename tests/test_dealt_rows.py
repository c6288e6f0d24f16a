"""Rows that are dealt over tasks before they multiply."""

from __future__ import annotations

import datetime as dt

from homelake.operators import timeline
from homelake.operators.timeline import expand_distinct_rows, expand_over_ranges

D = dt.date


def test_listings_travel_before_they_are_repeated_for_each_day(spark):
    rows = spark.createDataFrame(
        [(1, D(2025, 1, 31), D(2025, 1, 3)), (1, D(2025, 1, 31), D(2025, 1, 3)), (2, D(2025, 1, 31), D(2025, 1, 20)),
         (3, D(2025, 1, 31), None), (4, D(2025, 2, 7), D(2024, 1, 1))],
        "zpid long, as_of_date date, listing_date date",
    )
    ranges = spark.createDataFrame(
        [(D(2025, 1, 31), D(2025, 1, 1), D(2025, 1, 17)), (D(2025, 1, 31), D(2025, 1, 19), D(2025, 1, 31)), (D(2025, 2, 7), D(2025, 2, 1), D(2025, 2, 7))],
        "owner_snapshot date, first_day date, last_day date",
    )
    dealt = expand_over_ranges(rows, ranges, dealt=True)
    found = sorted((r.zpid, r.as_of_date) for r in dealt.collect())
    assert found == sorted((r.zpid, r.as_of_date) for r in expand_over_ranges(rows, ranges).collect())
    assert len(found) == 2 * (15 + 13) + 12 + 7
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate explode(sequence(") < plan.index("RebalancePartitions")


def test_rows_dealt_by_place_are_grouped_where_they_are(spark):
    rows = spark.createDataFrame(
        [(i, D(2025, 1, 31), D(2025, 1, 1 + i % 30), None if i % 5 == 0 else f"c{i % 5}") for i in range(60)],
        "zpid long, as_of_date date, listing_date date, city string",
    )
    ranges = spark.createDataFrame([(D(2025, 1, 31), D(2025, 1, 3), D(2025, 1, 31))], "owner_snapshot date, first_day date, last_day date")
    dealt = expand_over_ranges(rows, ranges, together=("city",), tasks=4)
    grouped = dealt.groupBy("as_of_date", "city", "first_day").count()
    whole = expand_over_ranges(rows, ranges).groupBy("as_of_date", "city").count()
    assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    key = lambda r: (r.as_of_date, r.city or "", r["count"])
    assert sorted(map(key, grouped.collect())) == sorted(map(key, whole.collect()))


def test_distinct_rows_travel_once(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_PIECE", 10)
    rows = spark.createDataFrame(
        [(i % 50, D(2025, 1, 31), D(2025, 1, 1 + i % 25), None if i % 5 == 0 else "a") for i in range(100)] + [(1, D(2025, 1, 31), None, "a")],
        "zpid long, as_of_date date, listing_date date, city string",
    )
    ranges = spark.createDataFrame([(D(2025, 1, 31), D(2025, 1, 3), D(2025, 1, 31))], "owner_snapshot date, first_day date, last_day date")
    dealt = expand_distinct_rows(rows, ranges)
    assert dealt._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(dealt.collect(), key=str) == sorted(expand_over_ranges(rows.distinct(), ranges).collect(), key=str)
