"""Page validation, gap detection and flattening on small made-up fetches.

All page bodies and listings below are invented for the test, including the
deliberately broken ones (a rate-limit body and a truncated transfer).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from homelake.operators.ingest import NameCollisionError, flatten_structs, sanitize_names

SCHEMA = ("fetch_id bigint, snapshot_date date, search_id bigint, page_num bigint, "
          "fetched_at timestamp, http_status bigint, body string")
DAY = dt.date(2025, 6, 23)


def envelope(page, total, props):
    return json.dumps({"props": props, "resultsPerPage": 1, "totalPages": total,
                       "totalResultCount": total, "currentPage": page})


def fetch(fid, page, minute, status, body, search=1):
    return (fid, DAY, search, page, dt.datetime(2025, 6, 23, 9, minute), status, body)


LISTING = {"zpid": 1, "city": "Alder", "zipcode": "04401", "price": 100000, "livingArea": 1000.5,
           "lotAreaValue": 43560, "lotAreaUnit": "sqft", "daysOnZillow": 2,
           "listing_sub_type": {"is_FSBA": True},
           "open_house_info": {"open_house_showing": [{"open_house_start": 1, "open_house_end": 2}]}}


@pytest.fixture(scope="module")
def landed(spark):
    rows = [
        fetch(1, 1, 0, 200, envelope(1, 2, [LISTING])),
        fetch(2, 2, 1, 429, '{"message":"rate limited"}'),
        fetch(3, 2, 2, 200, envelope(2, 2, [dict(LISTING, zpid=2, city="Saint-Éloi")])[:-5]),
        fetch(4, 2, 3, 200, envelope(2, 2, [dict(LISTING, zpid=2), dict(LISTING, zpid=3)])),
        fetch(5, 1, 4, 200, envelope(1, 2, [LISTING])),
        fetch(6, 1, 5, 200, envelope(1, 3, []), search=2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_sanitize_names_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a.B` int, `A_b` int")
    with pytest.raises(NameCollisionError):
        sanitize_names(df)


def test_flatten_keeps_lists(spark):
    df = spark.sql("SELECT named_struct('x', 1, 'y', named_struct('z', 2)) AS s, array(1, 2) AS l")
    flat = sanitize_names(flatten_structs(df))
    assert flat.columns == ["s_x", "s_y_z", "l"]
    assert flat.first().l == [1, 2]
