"""Archives written and read back, in ranges that cut records anywhere."""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pytest

from homelake.llm.web_archives import READ_BYTES, read_archives, records_in, write_archives

SCHEMA = "page_id long, url string, html string, digest string, path string"


@pytest.fixture(scope="module")
def pages(spark):
    long = "<p>é 日本</p>" * 20
    bodies = [None, "", "short", "short", long, long, long, "x" * 3_000_000, "a\r\n\r\nWARC/1.1\r\n" * 30, "\x1f\u008b\x08" * 40, long + "."]
    rows = [(i, f"http://a.net/{i} é\n" if i % 3 else None, b, "clash", "clash") for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


@pytest.mark.parametrize("range_bytes", [97, 5_000, 10**9])
def test_round_trip(pages, tmp_path, range_bytes):
    found = read_archives(write_archives(pages, str(tmp_path)), range_bytes).collect()
    want, first = [], {}
    for r in sorted(pages.collect()):
        body = (r.html or "").encode()
        kept = first.setdefault(body, r.page_id) if len(body) >= 100 else r.page_id
        again = kept != r.page_id
        digest = f"sha256:{hashlib.sha256(body).hexdigest()}"
        want.append(("revisit" if again else "response", f"urn:row:{r.page_id}", f"urn:row:{kept}" if again else None, digest, len(body), None if again else body))
    got = [(r.record_type, r.record_id, r.refers_to, r.payload_digest, r.http_length, r.payload and bytes(r.payload)) for r in found]
    fix = lambda rows: sorted((*r[:5], r[5] or None) for r in rows)
    assert [r[:2] for r in fix(got)] == [r[:2] for r in fix(want)]
    assert sorted(map(repr, fix(got))) == sorted(map(repr, fix(want)))


def test_repeated_and_null_ids(spark, tmp_path):
    body = "y" * 200
    rows = [(3, None, body), (3, None, body), (None, None, body), (5, None, body)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(table, str(tmp_path))).collect()
    assert sorted((r.record_id, r.record_type) for r in found) == [
        ("urn:row:", "response"), ("urn:row:3", "response"), ("urn:row:3", "response"), ("urn:row:5", "revisit"),
    ]


def test_empty_table(pages, tmp_path):
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_damaged_and_nested_members():
    """A made-up archive with a broken record, and one whose payload is an archive."""
    record = lambda body: gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body), 0)
    inner = record(b"inner")
    broken = bytearray(record(b"broken" * 9))
    broken[-12] ^= 255
    data = record(b"one") + bytes(broken) + record(b"pre" + inner + b"post") + record(b"last")
    file = lambda: pa.BufferReader(data)
    want = [b"one", b"pre" + inner + b"post", b"last"]
    assert len(data) < READ_BYTES
    for size in (7, 50, 10**6):
        got = [r["payload"] for at in range(0, len(data), size) for r in records_in(file(), at, min(at + size, len(data)), len(data))]
        assert got == want
