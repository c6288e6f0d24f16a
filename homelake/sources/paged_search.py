"""Reading the live search service: every page of every search, once.

A search is paged; only page 1 tells how many pages there are.  So a run asks
for page 1 of all its searches, then for all other pages, and asks again for
those without a usable answer.  Each of these steps is one Spark job over a
table of requests.

Who answers is up to the caller.  ``answer`` is a function from a table of
requests ``(snapshot_date, search_id, page_num, attempt)``, with whatever else
the searches have, to the same rows with ``http_status`` and ``body``; a request
that gets no row is not repeated.  :func:`live_answers` sends them to the
service, :func:`recorded_answers` looks them up in a table.
"""

from __future__ import annotations

import json
import logging
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homelake.session import stored
from homelake.sources.pages import PAGE_KEY, SEARCH_KEY, decode_bodies

log = logging.getLogger(__name__)

Answer = Callable[[DataFrame], DataFrame]


@dataclass
class SearchRead:
    """What the service gave.

    ``pages`` has one row per page of the runs that are whole: the page key,
    ``total_pages`` as page 1 reported it, ``attempts`` up to the answer used,
    and its ``body`` and ``envelope``.  ``missing`` has the page key of each page
    without a usable answer; a run (``snapshot_date``) with one has no pages.
    """

    pages: DataFrame
    missing: DataFrame


class SendingSlots:
    """When one of several readers may send, by the clock they share.

    Time is cut into slots, which the readers take in turn.  A reader sends only
    at the start of a slot of its own, and only in one that begins after the
    reader did.  Slots are longer than ``interval`` by the time a reader may be
    late, and by how far the machines' clocks may differ; so no two requests of
    all readers come closer than ``interval`` seconds.
    """

    def __init__(self, reader: int, readers: int, interval: float, late: float = 0.05, clock_error: float = 0.05, clock=time.time, sleep=time.sleep):
        self.reader, self.readers = reader, readers
        self.late, self.width = late, interval + late + clock_error
        self.clock, self.sleep = clock, sleep

    def wait(self) -> None:
        """Return when this reader may send its next request."""
        while True:
            slot = int(self.clock() // self.width) + 1
            slot += (self.reader - slot) % self.readers
            while (rest := slot * self.width - self.clock()) > 0:
                self.sleep(rest)
            if self.clock() - slot * self.width < self.late:
                return


def http_fetch(url: str, api_key_env: str | None = None, timeout: float = 30.0) -> Callable[[dict], tuple[int, str]]:
    """Fetch a page of a search by GET: the search's ``params`` (a JSON object)
    and ``page`` as query, the key from an environment variable."""

    def fetch(request: dict) -> tuple[int, str]:
        query = json.loads(request.get("params") or "{}") | {"page": request["page_num"]}
        headers = {"X-API-Key": os.environ.get(api_key_env, "")} if api_key_env else {}
        try:
            with urllib.request.urlopen(urllib.request.Request(f"{url}?{urllib.parse.urlencode(query)}", headers=headers), timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError as err:  # no answer in time, or none at all
            return 0, str(err)

    return fetch


def live_answers(fetch: Callable[[dict], tuple[int, str]], readers: int = 4, interval: float = 1.0) -> Answer:
    """Send each request with ``fetch``, from ``readers`` tasks that together
    send at most one request every ``interval`` seconds.

    ``fetch`` takes a request's row and returns status and body.  Leave
    speculative execution off: two attempts of a task would share its slots.
    """

    def answer(requests: DataFrame) -> DataFrame:
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots = SendingSlots(TaskContext.get().partitionId(), readers, interval)
            for batch in batches:
                for row in batch.to_pylist():
                    slots.wait()
                    status, body = fetch(row)
                    one = pa.RecordBatch.from_pylist([row], schema=batch.schema)
                    yield one.append_column("http_status", pa.array([status], pa.int64())).append_column("body", pa.array([body], pa.string()))

        schema = requests.schema.add("http_status", "long").add("body", "string")
        numbered = requests.withColumn("_reader", F.pmod(F.xxhash64(*PAGE_KEY), F.lit(readers)).cast("int"))
        return numbered.repartitionById(readers, "_reader").drop("_reader").mapInArrow(send, schema)

    return answer


def recorded_answers(responses: DataFrame) -> Answer:
    """Answer from recorded responses: repeated requests for a page get its
    answers in the order of ``attempt``, then of ``response_id``."""
    turn = F.row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("attempt", "response_id"))
    ordered = responses.select(*PAGE_KEY, turn.alias("turn"), F.col("attempt").cast("long").alias("recorded"), "http_status", "body")

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.withColumnRenamed("attempt", "turn")
        return asked.join(ordered, [*PAGE_KEY, "turn"]).withColumn("attempt", F.col("recorded")).drop("turn", "recorded")

    return answer


def _ask(wanted: DataFrame, answer: Answer, most_attempts: int) -> tuple[DataFrame, DataFrame]:
    """The usable answers to ``wanted`` pages, and the pages that got none."""
    good, missing, attempt = None, None, 0
    while attempt < most_attempts:
        attempt += 1
        got = decode_bodies(answer(wanted.withColumn("attempt", F.lit(attempt).cast("long"))), with_body=True)
        whole = got.filter("usable").select(*PAGE_KEY, "attempt", "body", "envelope")
        good = whole if good is None else good.unionByName(whole)
        silent = wanted.join(got.select(PAGE_KEY), PAGE_KEY, "left_anti").select(PAGE_KEY)
        missing = silent if missing is None else missing.unionByName(silent)
        wanted = stored(wanted.join(got.filter("NOT usable").select(PAGE_KEY), PAGE_KEY, "left_semi"), "unanswered")
        if wanted.isEmpty():
            break
    return good, missing.unionByName(wanted.select(PAGE_KEY))


def read_searches(searches: DataFrame, answer: Answer, most_attempts: int = 10) -> SearchRead:
    """Read all pages of ``searches``, one row ``(snapshot_date, search_id)``
    each, with further columns that ``answer`` may need.

    An answer is usable if its status is 200 and its body a whole page.  A page
    is asked for until its first usable answer, at most ``most_attempts`` times.
    Runs with a page missing are logged, and give no pages; other runs are
    unaffected.  Repeated searches are read once; no searches give no pages.
    """
    searches = searches.withColumn("snapshot_date", F.col("snapshot_date").cast("date")).dropDuplicates(SEARCH_KEY)
    first, lost_first = _ask(searches.withColumn("page_num", F.lit(1).cast("long")), answer, most_attempts)
    totals = first.select(*SEARCH_KEY, F.col("envelope.totalPages").alias("total_pages"))
    further = searches.join(totals.filter("total_pages > 1"), SEARCH_KEY).withColumn("page_num", F.explode(F.expr("sequence(2L, total_pages)")))
    rest, lost_rest = _ask(further.drop("total_pages"), answer, most_attempts)

    missing = stored(lost_first.unionByName(lost_rest), "missing-pages")
    pages = first.unionByName(rest).join(totals, SEARCH_KEY).filter("page_num <= total_pages")
    whole = pages.join(missing.select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    _report(missing)
    return SearchRead(whole.select(*PAGE_KEY, "total_pages", F.col("attempt").alias("attempts"), "body", "envelope"), missing)


def _report(missing: DataFrame) -> None:
    """Log each failed run with the number of its missing pages and the first."""
    page = F.struct("search_id", "page_num")
    for run in missing.groupBy("snapshot_date").agg(F.count("*").alias("n"), F.min(page).alias("first")).orderBy("snapshot_date").toLocalIterator():
        log.error("run of %s failed: %d page(s) without a usable answer, first search %s page %s", run.snapshot_date, run.n, *run.first)
