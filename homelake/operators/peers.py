"""Homes for sale compared with similar homes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelake.operators.metrics import lower_medians
from homelake.session import stored

PEER_KEYS = ["as_of_date", "zip_code", "home_type", "bedrooms"]


def peer_price_check(raw: DataFrame) -> DataFrame:
    """Each home for sale with the median price per square foot of its peers.

    Peers are the homes of the same snapshot, ZIP code, type and number of
    bedrooms, the home itself included.  A listing that a snapshot quotes with two
    prices counts as two homes; exact repeats count once.  Homes lacking one of
    these values, or a living area above 0, are left out.  ``price_vs_peers`` is
    NULL where the peers' median is 0.

    The medians are exact and gather no whole group, and the join back has one row
    per group on its side, so a place with a large share of all homes is split.
    """
    home = {"as_of_date": "as_of_date", "zpid": "zpid", "zip_code": "zipcode", "home_type": "hometype", "bedrooms": "bedrooms", "price": "price", "living_area": "livingarea"}
    homes = raw.where("homestatus = 'FOR_SALE' AND livingarea > 0").select(*[F.col(c).alias(name) for name, c in home.items()]).dropna().distinct()
    homes = stored(homes.withColumn("price_per_square_ft", F.col("price") / F.col("living_area")), "homes-for-sale")
    peers = lower_medians(homes, PEER_KEYS, [("price_per_square_ft", "double")]).withColumnsRenamed(
        {"total_listings": "peers", "price_per_square_ft": "peer_price_per_square_ft"}
    )
    ratio = F.try_divide("price_per_square_ft", "peer_price_per_square_ft")
    return homes.join(peers, PEER_KEYS).select(*home, "price_per_square_ft", "peers", "peer_price_per_square_ft", ratio.alias("price_vs_peers"))
