"""Reading searches page by page; all answers below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from homelake.sources.paged_search import SendingSlots, live_answers, read_searches, recorded_answers

DAY, NEXT = dt.date(2025, 7, 7), dt.date(2025, 7, 14)
SCHEMA = "response_id long, snapshot_date date, search_id long, page_num long, attempt long, http_status long, body string"


def body(page, total, note=""):
    return json.dumps({"props": [{"zpid": page, "note": note}], "resultsPerPage": 1, "totalPages": total, "totalResultCount": total, "currentPage": page})


@pytest.fixture(scope="module")
def responses(spark):
    rows = [
        (1, DAY, 1, 1, 1, 429, "busy"), (2, DAY, 1, 1, 2, 200, body(1, 3)), (3, DAY, 1, 1, 3, 200, body(1, 9, "too late")),
        (4, DAY, 1, 2, 1, 200, body(2, 5)), (6, DAY, 1, 3, 4, 200, body(3, 3, "second")), (5, DAY, 1, 3, 4, 200, body(3, 3)[:-3]),
        (7, DAY, 1, 4, 1, 200, body(4, 5, "out of range")), (8, DAY, 2, 1, 1, 200, body(1, 1)),
        (9, NEXT, 1, 1, 1, 200, body(1, 2)), (10, NEXT, 1, 2, 1, 429, "busy"), (11, NEXT, 2, 1, 1, 500, ""), (12, NEXT, 3, 1, 1, 200, body(1, 1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_page_is_read_until_its_first_usable_answer(responses, caplog):
    read = read_searches(responses.select("snapshot_date", "search_id"), recorded_answers(responses))
    got = {(r.snapshot_date, r.search_id, r.page_num, r.total_pages, r.attempts, r.body) for r in read.pages.collect()}
    assert got == {
        (DAY, 1, 1, 3, 2, body(1, 3)), (DAY, 1, 2, 3, 1, body(2, 5)), (DAY, 1, 3, 3, 4, body(3, 3, "second")), (DAY, 2, 1, 1, 1, body(1, 1)),
    }
    assert sorted(tuple(r) for r in read.missing.collect()) == [(NEXT, 1, 2), (NEXT, 2, 1)]
    assert [r.getMessage() for r in caplog.records] == ["run of 2025-07-14 failed: 2 page(s) without a usable answer, first search 1 page 2"]


def test_pages_are_given_up_after_the_last_attempt(responses):
    read = read_searches(responses.select("snapshot_date", "search_id").filter("search_id = 1"), recorded_answers(responses), most_attempts=1)
    assert read.pages.isEmpty()
    assert {tuple(r) for r in read.missing.collect()} == {(DAY, 1, 1), (NEXT, 1, 2)}


def test_no_searches(responses):
    read = read_searches(responses.select("snapshot_date", "search_id").limit(0), recorded_answers(responses))
    assert read.pages.isEmpty() and read.missing.isEmpty()


def test_live_requests_over_all_tasks_keep_their_distance(spark, tmp_path):
    log = str(tmp_path / "sent")
    bodies = {page: body(page, 7) for page in range(1, 8)}

    def fetch(request):
        with open(log, "a") as out:
            out.write(f"{time.time()}\n")
        return (200, bodies[request["page_num"]]) if request["attempt"] > 1 or request["page_num"] != 3 else (429, "busy")

    searches = spark.createDataFrame([(DAY, 1, "{}")], "snapshot_date date, search_id long, params string")
    read = read_searches(searches, live_answers(fetch, readers=3, interval=0.2))
    assert sorted((r.page_num, r.attempts) for r in read.pages.collect()) == [(p, 1 + (p == 3)) for p in range(1, 8)]
    sent = sorted(float(line) for line in open(log))
    assert len(sent) == 8
    assert min(b - a for a, b in zip(sent, sent[1:], strict=False)) >= 0.2


def test_slots_of_readers_that_start_and_answer_at_any_time():
    """Readers on a made-up clock, each busy for a random while after sending."""
    sent, rng = [], random.Random(3)
    for reader in range(5):
        now = [rng.uniform(0, 20)]
        slots = SendingSlots(reader, 5, 1.0, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s + rng.uniform(0, 0.09)))
        for _ in range(200):
            slots.wait()
            sent.append(now[0] + rng.uniform(-0.025, 0.025))
            now[0] += rng.expovariate(0.5)
    sent.sort()
    assert min(b - a for a, b in zip(sent, sent[1:], strict=False)) >= 1.0
