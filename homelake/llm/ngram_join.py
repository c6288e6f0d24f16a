"""Near-duplicate documents by a Jaccard join on word n-grams.

If two sets are similar enough, they share one of the first few n-grams of each
in any common order. With rare n-grams first, those few are seldom shared by
chance. So a document is filed under its first n-grams only, and pairs that
meet there pass a length filter, a positional filter (what can still be shared
after the place where they met) and two suffix filters (counts by hash class, and
whether they are odd, bound the overlap) before their full sets are compared, once.

Documents with equal sets are one class from the start. Under each n-gram all
classes are first compared with a few leaders; only classes that are still in
different components then meet each other, those of the gram's main component
not among themselves, so that a large group of copies costs a number of pairs in
proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from homelake.llm.common import columns_of, components, exchange_partitions, flag_filter, flagged, keep, mix, part_of, slices, split_words, window_marks, word_marks
from homelake.sources.tables import read_table

WORDS = 5
PERCENT = 80
COUNT_BITS = 20
SEGMENTS = 64
FILTER_BITS = 26
SPREAD = 64
ODD_BITS = 256
ODD = [f"odd{i}" for i in range(ODD_BITS // 64)]
LEADERS = 8


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word n-grams of each text as sorted 64-bit hashes.
    A-Z count as a-z. A text of fewer words is one n-gram; no words, none."""
    words, ends = split_words(pc.ascii_lower(texts.cast(pa.string())))
    marks = word_marks(words)
    grams = window_marks(marks, size)
    out = []
    for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True):
        if b - a >= size:
            own = np.sort(grams[a : b - size + 1])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            out.append(mix(window_marks(marks[a:b], b - a) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def set_class(grams: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of ``n`` n-grams any set similar enough must share."""
    return -(-n * percent // 100)


def _classes(texts: DataFrame, kind: str, size: int) -> DataFrame:
    """A row per document (id, cls, n, spread, and which hash classes hold an odd
    number of its n-grams), and rows that hold each task's counts of n-grams by
    the high bits of their hash (segment, counts)."""
    width = (1 << COUNT_BITS) // SEGMENTS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        schema = pa.schema([("id", id_type), ("cls", pa.int64()), ("n", pa.int64()), ("spread", pa.binary()), ("segment", pa.int32()), ("counts", pa.binary()), *[(c, pa.int64()) for c in ODD]])
        for batch in slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), size)
            every = np.concatenate(sets)
            counts += np.bincount((every >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts)).astype(np.uint32)
            by_class = [np.bincount((s & np.uint64(ODD_BITS - 1)).astype(np.int64), minlength=ODD_BITS) for s in sets]
            spread = [np.minimum(x.reshape(-1, SPREAD).sum(axis=0), 255).astype(np.uint8).tobytes() for x in by_class]
            odd = np.packbits(np.array(by_class) & 1, axis=1).view(np.int64)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([set_class(s) if len(s) else None for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()),
                pa.array(spread), none.cast(pa.int32()), none.cast(pa.binary()), *[pa.array(odd[:, i]) for i in range(len(ODD))],
            ], schema=schema)
        parts = [counts[i * width : (i + 1) * width].tobytes() for i in range(SEGMENTS)]
        none = pa.nulls(SEGMENTS)
        yield pa.RecordBatch.from_arrays([none.cast(id_type), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.binary()), pa.array(range(SEGMENTS), pa.int32()), pa.array(parts), *[none.cast(pa.int64())] * len(ODD)], schema=schema)

    id_type = to_arrow_type(texts.schema["id"].dataType)
    return keep(texts.mapInArrow(describe, f"id {kind}, cls long, n long, spread binary, segment int, counts binary, " + ", ".join(f"{c} long" for c in ODD)), "ngram-classes")


def _counts(described: DataFrame) -> np.ndarray:
    """How many documents' n-grams fall to each hash prefix, over all documents:
    2**COUNT_BITS numbers, however many documents there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[segment] = total.get(segment, 0) + np.frombuffer(own, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(total, pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    rows = described.filter("segment IS NOT NULL").select("segment", "counts")
    summed = rows.repartition("segment").mapInArrow(add, "segment int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.uint64) for r in sorted(summed)] or [np.zeros(1 << COUNT_BITS, np.uint64)])


def _shared_prefixes(texts: DataFrame, size: int, percent: int, counts: np.ndarray, parts: int) -> DataFrame:
    """(gram, cls, n, at): classes under those of their first n-grams, rare ones
    first, under which another class is filed too."""
    packed = {"gram": "<u8", "cls": "<i8", "n": "<i4", "at": "<i4"}

    def file_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = {set_class(s): s for s in ngram_sets(batch.column("text"), size) if len(s)}
            if not own:
                continue
            first = []
            for s in own.values():
                order = np.argsort(counts[s >> np.uint64(64 - COUNT_BITS)], kind="stable")
                first.append(s[order[: len(s) - int(least_shared(len(s), percent)) + 1]])
            lengths = np.fromiter(map(len, first), np.int64, len(first))
            gram = np.concatenate(first)
            at = np.arange(len(gram)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            columns = {
                "gram": gram, "cls": np.repeat(np.fromiter(own, np.int64, len(own)), lengths),
                "n": np.repeat(np.fromiter(map(len, own.values()), np.int64, len(own)), lengths), "at": at,
            }
            part = part_of(gram, parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            columns = {k: v[order].astype(packed[k]) for k, v in columns.items()}
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32())} | {k: [v[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)] for k, v in columns.items()})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = columns_of(batches, packed)
        order = np.lexsort((x["cls"], x["gram"]))
        x = {k: v[order] for k, v in x.items()}
        new = np.append(True, (x["gram"][1:] != x["gram"][:-1]) | (x["cls"][1:] != x["cls"][:-1]))[: len(order)]
        x = {k: v[new] for k, v in x.items()}
        same = x["gram"][1:] == x["gram"][:-1]
        shared = (np.append(same, False) | np.append(False, same))[: len(x["gram"])]
        yield pa.RecordBatch.from_pydict({k: pa.array((v.view(np.int64) if k == "gram" else v)[shared]) for k, v in x.items()})

    filed = texts.select("text").mapInArrow(file_all, "part int, " + ", ".join(f"{k} binary" for k in packed))
    return keep(filed.repartition(parts, "part").mapInArrow(meet, "gram long, cls long, n int, at int"), "shared-prefixes")


def _may_link(percent: int) -> Column:
    """Length and positional filter for x and y, which met at x.at and y.at."""
    overlap = F.expr(f"({percent} * (x.n + y.n) + {100 + percent} - 1) div {100 + percent}")
    long_enough = F.expr(f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)")
    # Shared n-grams stand before the place of meeting in both, or from there on in both.
    return long_enough & (F.expr("least(x.n - x.at, y.n - y.at)") + F.expr("least(x.at, y.at)") >= overlap)


def _may_overlap(percent: int) -> Column:
    """Suffix filter for x and y: each hash class that holds an odd number of
    n-grams of only one of them has an n-gram that they do not share."""
    apart = " + ".join(f"bit_count(x.{c} ^ y.{c})" for c in ODD)
    return F.expr(f"{100 + percent} * (x.n + y.n - ({apart})) >= {2 * percent} * (x.n + y.n)")


def _links(pairs: DataFrame, texts: DataFrame, spreads: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""

    def may_overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SPREAD).astype(np.int64) for c in ("x", "y"))
            n = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            most = (n - np.abs(x - y).sum(axis=1)) // 2
            yield batch.filter(pa.array(100 * most >= percent * (n - most))).select(["a", "b"])

    side = lambda key, spread, n: spreads.select(F.col("cls").alias(key), F.col("spread").alias(spread), F.col("n").alias(n))
    near = pairs.join(side("a", "x", "n"), "a").join(side("b", "y", "m"), "b")
    near = keep(near.mapInArrow(may_overlap, "a long, b long"), "near-pairs")
    wanted = flag_filter(near.select(F.explode(F.array("a", "b")).alias("cls")), "cls", FILTER_BITS)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = {set_class(s): s for s in ngram_sets(batch.column("text"), size) if len(s)}
            names = np.fromiter(own, np.int64, len(own))
            hit = names[flagged(wanted, names.view(np.uint64))]
            yield pa.RecordBatch.from_pydict({"cls": pa.array(hit), "grams": pa.array([own[c].tobytes() for c in hit.tolist()], pa.binary())})

    full = keep(texts.select("text").mapInArrow(sets, "cls long, grams binary").groupBy("cls").agg(F.any_value("grams").alias("grams")), "ngram-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    with_y = near.join(full.select(F.col("cls").alias("b"), F.col("grams").alias("y")), "b")
    with_both = with_y.join(full.select(F.col("cls").alias("a"), F.col("grams").alias("x")), "a")
    return keep(with_both.mapInArrow(compare, "a long, b long"), "ngram-links")


def near_duplicates(docs: DataFrame, size: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Two documents link when the n-grams that both have are at least ``percent``
    per cent of those that either has. ``component_id`` is the smallest id that
    links lead to, the document's own included.

    Null texts and texts without words have no n-grams and link with nothing.
    A null id is never the smallest. Rows that repeat a text link like any
    others. Other columns are ignored; an empty table gives an empty result.
    """
    parts = exchange_partitions(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = _classes(texts, kind, size)
    members = described.filter("segment IS NULL").select("id", "cls", "n", "spread", *ODD)
    met = _shared_prefixes(texts, size, percent, _counts(described), parts)
    spreads = members.filter("cls IS NOT NULL").groupBy("cls").agg(*[F.any_value(c).alias(c) for c in ("spread", "n", *ODD)])

    # Several leaders, each the lowest in an order of its own: who is too far from one is near another.
    lowest = [F.min_by(F.struct("cls", "n", "at"), F.xxhash64("cls", F.lit(order))) for order in range(LEADERS)]
    leaders = met.groupBy("gram").agg(F.array_distinct(F.array(*lowest)).alias("y")).select("gram", F.explode("y").alias("y"))
    led = met.alias("x").join(leaders, "gram").filter("y.cls <> x.cls").filter(_may_link(percent))
    first = keep(led.select(F.least("y.cls", "x.cls").alias("a"), F.greatest("y.cls", "x.cls").alias("b")).distinct(), "leader-pairs")
    links = _links(first, texts, spreads, size, percent)

    known = components(links).withColumnRenamed("node", "cls")
    placed = met.join(known, "cls", "left").withColumn("component", F.coalesce("component", "cls"))
    # A class drawn by hash is most likely in the largest component under its n-gram.
    main = F.min_by("component", F.xxhash64("cls")).alias("main")
    split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), main).filter("low < high")
    apart = keep(placed.join(split.select("gram", "main"), "gram").join(spreads.select("cls", *ODD), "cls"), "split-prefixes")
    once = F.expr("x.component <> y.component and (y.component = y.main or x.cls < y.cls)")
    crossing = apart.filter("component <> main").alias("x").join(apart.alias("y"), (F.col("x.gram") == F.col("y.gram")) & once & _may_link(percent) & _may_overlap(percent))
    second = crossing.select(F.least("x.cls", "y.cls").alias("a"), F.greatest("x.cls", "y.cls").alias("b")).distinct().join(first, ["a", "b"], "left_anti")
    links = links.unionByName(_links(keep(second, "crossing-pairs"), texts, spreads, size, percent))

    of_class = members.join(components(links).withColumnRenamed("node", "cls"), "cls", "left").withColumn("component", F.coalesce("component", "cls"))
    smallest = of_class.filter("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("smallest"))
    return of_class.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
