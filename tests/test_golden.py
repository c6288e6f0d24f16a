"""A hand-checkable case through staging and the metrics.

The rows are made up for the test: two snapshots of three made-up towns'
listings, covering a repeated row, an even-sized group, a zero living area, an
acre-unit lot, missing measures, negative and missing ages, a NULL city and a
price cut between snapshots.
"""

from __future__ import annotations

import datetime as dt

import pytest

from homelake.operators.metrics import market_metrics
from homelake.plans.staging import plan_staging
from homelake.schemas import RAW_COLUMNS, ddl

D = dt.date

# (as_of_date, zpid, city, zipcode, price, livingarea, lotareavalue, lotareaunit, daysonzillow)
GOLDEN = [
    (D(2024, 1, 8), 1, "Alder", "04401", 100000, 1000.0, 43560.0, "sqft", 2),
    (D(2024, 1, 8), 1, "Alder", "04401", 100000, 1000.0, 43560.0, "sqft", 2),
    (D(2024, 1, 8), 2, "Alder", "04401", 200000, 1600.0, 21780.0, "sqft", 1),
    (D(2024, 1, 8), 3, "Alder", "04401", 300000, 0.0, 2.0, "acres", 0),
    (D(2024, 1, 8), 4, "Birch", "04402", None, None, None, None, 0),
    (D(2024, 1, 8), 5, "Birch", "04402", 90000, 900.0, 8712.0, "sqft", -1),
    (D(2024, 1, 8), 6, "Birch", "04402", 80000, 800.0, 4356.0, "sqft", None),
    (D(2024, 1, 8), 7, None, "04402", 150000, 1200.0, 10890.0, "sqft", 0),
    (D(2024, 1, 10), 1, "Alder", "04401", 95000, 1000.0, 43560.0, "sqft", 4),
    (D(2024, 1, 10), 8, "Alder", "04401", 250000, 2000.0, 10890.0, "sqft", 0),
]

EXPECTED = {
    (D(2024, 1, 6), "Alder", "04401"): (1, 100000, 0, 100.0, 1.0),
    (D(2024, 1, 7), "Alder", "04401"): (2, 100000, 0, 100.0, 0.5),
    (D(2024, 1, 8), "Alder", "04401"): (3, 200000, 1, 100.0, 0.5),
    (D(2024, 1, 8), "Birch", "04402"): (1, None, 0, None, None),
    (D(2024, 1, 8), None, "04402"): (1, 150000, 0, 125.0, 0.25),
    (D(2024, 1, 9), "Alder", "04401"): (1, 95000, 3, 95.0, 1.0),
    (D(2024, 1, 10), "Alder", "04401"): (2, 95000, 0, 95.0, 0.25),
}


@pytest.fixture(scope="module")
def raw(spark):
    names = ["as_of_date", "zpid", "city", "zipcode", "price", "livingarea", "lotareavalue",
             "lotareaunit", "daysonzillow"]
    types = dict(RAW_COLUMNS)
    small = spark.createDataFrame(GOLDEN, ddl([(n, types[n]) for n in names]))
    from homelake.operators.ingest import to_raw_layout

    return to_raw_layout(small)


def test_staged_rows_per_day(raw):
    plan = plan_staging(raw)
    rows = plan.rows.select("as_of_date", "zpid").collect()
    assert len(rows) == 11
    per_day: dict = {}
    for r in rows:
        per_day.setdefault(r.as_of_date, set()).add(r.zpid)
    assert per_day == {
        D(2024, 1, 6): {1},
        D(2024, 1, 7): {1, 2},
        D(2024, 1, 8): {1, 2, 3, 4, 7},
        D(2024, 1, 9): {1},
        D(2024, 1, 10): {1, 8},
    }
    assert plan.days == sorted(per_day)


@pytest.mark.parametrize("exact", [False, True])
def test_metrics(raw, exact):
    got = {
        (r.as_of_date, r.city, r.zip_code): tuple(r)[3:]
        for r in market_metrics(plan_staging(raw).rows, exact=exact).collect()
    }
    assert got == EXPECTED


def test_unit_aware_lot_size(raw):
    plan = plan_staging(raw, extra=("lotareaunit",))
    got = {
        (r.as_of_date, r.city): r.avg_lot_size
        for r in market_metrics(plan.rows, exact=True, lot_by_unit=True).collect()
    }
    assert got[(D(2024, 1, 8), "Alder")] == 1.0
    assert got[(D(2024, 1, 7), "Alder")] == 0.5


def test_history_lower_bound(raw):
    plan = plan_staging(raw, first_day=D(2024, 1, 8))
    assert plan.days == [D(2024, 1, 8), D(2024, 1, 9), D(2024, 1, 10)]
    assert plan.rows.count() == 8


def test_listing_date_anchor(spark):
    from pyspark.sql import functions as F

    from homelake.functions.dates import listing_date

    df = spark.createDataFrame([(D(2024, 1, 8), 2, D(2024, 1, 20))], "s date, age bigint, run date")
    row = df.select(
        listing_date("s", "age").alias("by_snapshot"),
        listing_date("s", "age", anchor=F.col("run")).alias("by_run"),
    ).first()
    assert (row.by_snapshot, row.by_run) == (D(2024, 1, 6), D(2024, 1, 18))
