"""Daily market metrics per (as_of_date, city, zip_code).

One row per group: the row count and lower medians of price, days on market,
price per square foot and lot size in acres (historically named
``avg_lot_size`` although it is a median).  NULL is an ordinary group value;
medians skip NULL inputs and are NULL for a group without values.

Two ways to take the medians:

* ``approximate`` (the default) uses Spark's mergeable quantile sketch
  (``percentile_approx``).  Each map task summarises its share of a group and
  only the sketches are shuffled, so a group holding a large share of all rows
  costs no more memory than a small one.  The returned value's rank is within
  ``ceil(n / accuracy)`` of the lower median's rank ``ceil(n / 2)``.
* ``exact`` returns the value at rank ``ceil(n / 2)``.  It runs the sketch
  first, which still holds every value of a group that is small beside its
  accuracy and so gives the exact median.  For larger groups it gives a narrow
  band around the middle; a second pass counts the values below the band and
  gathers only the values strictly inside it.  The
  band holds about ``8 n / accuracy`` values, so no task ever gathers a whole
  group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homelake.functions.dates import days_on_market
from homelake.functions.measures import lot_acres, lot_acres_by_unit, price_per_sqft
from homelake.schemas import METRIC_KEYS
from homelake.session import stored

DEFAULT_ACCURACY = 10_000
EXACT_ACCURACY = 100_000

METRIC_SOURCES = (*METRIC_KEYS, "listing_date", "price", "living_area", "lot_area_value")
"""The staged columns that the metrics are computed from."""

MEDIAN_COLUMNS = [
    ("median_listing_price", "bigint"),
    ("median_days_on_market", "bigint"),
    ("median_price_per_square_ft", "double"),
    ("avg_lot_size", "double"),
]


def metric_inputs(staged: DataFrame, lot_by_unit: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The group keys and the columns in ``keep`` plus the four per-row measures the
    medians are taken of."""
    lot = (
        lot_acres_by_unit("lot_area_value", "lotareaunit")
        if lot_by_unit
        else lot_acres("lot_area_value")
    )
    return staged.select(
        *METRIC_KEYS,
        *keep,
        F.col("price").cast("bigint").alias("median_listing_price"),
        days_on_market("as_of_date", "listing_date").alias("median_days_on_market"),
        price_per_sqft("price", "living_area").alias("median_price_per_square_ft"),
        lot.alias("avg_lot_size"),
    )


def _approx_metrics(inputs: DataFrame, accuracy: int) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total_listings")]
    aggs += [
        F.percentile_approx(name, 0.5, accuracy).cast(typ).alias(name)
        for name, typ in MEDIAN_COLUMNS
    ]
    return inputs.groupBy(*METRIC_KEYS).agg(*aggs)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, in which NULL equals NULL."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def lower_medians(
    inputs: DataFrame,
    keys: list[str],
    values: list[tuple[str, str]],
    accuracy: int = EXACT_ACCURACY,
) -> DataFrame:
    """Exact lower medians of ``values`` per ``keys`` plus ``total_listings``.

    Pass 1 (one partial/final aggregate): per group the row count, each value's
    non-NULL count ``n`` and a sketch bracket ``[lo, hi]`` around the middle.
    The sketch's rank error is at most ``n / accuracy``, so with the bracket at
    quantiles ``0.5 -/+ 3 / accuracy`` the value of rank ``k = ceil(n / 2)``
    always lies inside it.  Up to ``accuracy / 4`` rows the sketch merges no values,
    and its middle is the median.  Pass 2, for larger groups only (one more
    aggregate after a join on the group keys): counts of values below ``lo``, equal to ``lo`` and equal to
    ``hi``, and the sorted values strictly between ``lo`` and ``hi``; the
    median is picked from those by rank.

    ``inputs`` is read again if there are larger groups: store it first where it is
    costly to compute.  Rows that were dealt by some of the keys do not travel, nor
    do their sketches, which are larger than the rows.
    """
    d = 3.0 / accuracy
    q = F.array(F.lit(max(0.0, 0.5 - d)), F.lit(0.5), F.lit(min(1.0, 0.5 + d)))
    stats_aggs = [F.count(F.lit(1)).alias("total_listings")]
    for name, _ in values:
        stats_aggs.append(F.count(name).alias(f"_n_{name}"))
        stats_aggs.append(F.percentile_approx(name, q, accuracy).alias(f"_br_{name}"))
    stats = inputs.groupBy(*keys).agg(*stats_aggs)
    for name, _ in values:
        stats = stats.withColumns({f"_{part}_{name}": F.col(f"_br_{name}")[i] for i, part in enumerate(("lo", "at", "hi"))}).drop(f"_br_{name}")
    stats = stored(stats, "group-brackets")
    whole = F.col("total_listings") <= accuracy // 4
    settled = stats.where(whole).select(*keys, "total_listings", *[F.col(f"_at_{name}").cast(typ).alias(name) for name, typ in values])

    # Stored, so that its size, mostly nothing, is known when the join is planned.
    larger = stored(stats.where(~whole).drop(*[f"_at_{name}" for name, _ in values]), "large-groups")
    if larger.isEmpty():
        return settled
    joined = null_safe_join(inputs, larger, keys)

    band_aggs = [F.first("total_listings").alias("total_listings")]
    for name, _ in values:
        v, lo, hi = F.col(name), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        band_aggs += [
            F.first(f"_n_{name}").alias(f"_n_{name}"),
            F.first(lo).alias(f"_lo_{name}"),
            F.first(hi).alias(f"_hi_{name}"),
            F.count_if(v < lo).alias(f"_below_{name}"),
            F.count_if(v == lo).alias(f"_eqlo_{name}"),
            F.count_if((v == hi) & (hi > lo)).alias(f"_eqhi_{name}"),
            F.sort_array(F.collect_list(F.when((v > lo) & (v < hi), v))).alias(f"_mid_{name}"),
        ]
    banded = joined.groupBy(*keys).agg(*band_aggs)

    out = [*keys, "total_listings"]
    for name, typ in values:
        n = F.col(f"_n_{name}")
        k = F.ceil(n / F.lit(2)).cast("bigint")
        below, eqlo = F.col(f"_below_{name}"), F.col(f"_eqlo_{name}")
        mid = F.col(f"_mid_{name}")
        upto_lo = below + eqlo
        upto_mid = upto_lo + F.size(mid)
        median = (
            F.when(n == 0, F.lit(None))
            .when(k <= upto_lo, F.col(f"_lo_{name}"))
            .when(k <= upto_mid, F.element_at(mid, (k - upto_lo).cast("int")))
            .otherwise(F.col(f"_hi_{name}"))
        )
        out.append(median.cast(typ).alias(name))
    return settled.unionByName(banded.select(*out))


def market_metrics(
    staged: DataFrame,
    exact: bool = False,
    accuracy: int | None = None,
    lot_by_unit: bool = False,
    dealt_by: tuple[str, ...] = (),
) -> DataFrame:
    """Curated metrics from staged rows; see the module docstring.

    ``dealt_by`` names columns that the day determines and by which the rows were
    dealt, for exact medians without another exchange.
    """
    inputs = metric_inputs(staged, lot_by_unit=lot_by_unit, keep=dealt_by)
    if exact:
        medians = lower_medians(inputs, [*METRIC_KEYS, *dealt_by], MEDIAN_COLUMNS, accuracy or EXACT_ACCURACY)
        return medians.drop(*dealt_by)
    return _approx_metrics(inputs, accuracy or DEFAULT_ACCURACY)


def single_metric(staged: DataFrame, name: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Keys plus one metric column (``total_listings`` or one of the medians)."""
    inputs = metric_inputs(staged)
    if name == "total_listings":
        agg: Column = F.count(F.lit(1)).alias(name)
    else:
        typ = dict(MEDIAN_COLUMNS)[name]
        agg = F.percentile_approx(name, 0.5, accuracy).cast(typ).alias(name)
    return inputs.groupBy(*METRIC_KEYS).agg(agg)
