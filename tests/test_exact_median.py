"""The exact lower median against a brute-force one, on random groups with
ties and NULLs, with a low sketch accuracy so the band logic is exercised."""

from __future__ import annotations

import math
import random

import pytest

from homelake.operators import metrics
from homelake.operators.metrics import lower_medians
from homelake.session import stored


def brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(len(vals) / 2) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_lower_median_matches_brute_force(spark, seed, accuracy):
    rng = random.Random(seed)
    rows = []
    for group in range(12):
        n = rng.choice([0, 1, 2, 3, 7, 50, 400, 1500])
        spread = rng.choice([1, 3, 50, 10_000])
        for _ in range(n):
            value = None if rng.random() < 0.1 else rng.randint(0, spread)
            rows.append((group % 3, None if group == 5 else f"g{group}", value))
    df = spark.createDataFrame(rows, "k1 int, k2 string, v bigint")
    got = {
        (r.k1, r.k2): (r.total_listings, r.v)
        for r in lower_medians(df, ["k1", "k2"], [("v", "bigint")], accuracy=accuracy).collect()
    }
    want = {}
    for k1, k2, v in rows:
        want.setdefault((k1, k2), []).append(v)
    assert got == {k: (len(vs), brute_lower_median(vs)) for k, vs in want.items()}


def test_only_large_groups_are_read_again(spark, monkeypatch):
    rows = [("small", v) for v in range(25)] + [("large", v) for v in range(26)]
    kept = {}

    def noted(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    monkeypatch.setattr(metrics, "stored", noted)
    found = lower_medians(spark.createDataFrame(rows, "k string, v bigint"), ["k"], [("v", "bigint")], accuracy=100)
    assert {tuple(r) for r in found.collect()} == {("small", 25, 12), ("large", 26, 12)}
    assert [r.k for r in kept["large-groups"].collect()] == ["large"]
