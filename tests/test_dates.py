"""Stored date text, case by case."""

from __future__ import annotations

from datetime import date

from homelake.functions.dates import parse_date


def test_parse_date(spark):
    cases = {
        "2025-01-06": date(2025, 1, 6), "2025-01-06 00:00:00": date(2025, 1, 6), "2025-01-06\n": None, "2025-01-06 00:00:00\n": None,
        "2025-02-30": None, "2025-1-6": None, "2025-01-06 10:00:00": None, "": None, None: None,
    }
    table = spark.createDataFrame(list(enumerate(cases)), "n int, text string")
    assert [r[0] for r in table.orderBy("n").select(parse_date("text")).collect()] == list(cases.values())
