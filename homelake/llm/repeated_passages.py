"""Removal of passages that occur more than once, by recompression.

Texts become sequences of symbols, first one per word. In each round runs of
one symbol, then pairs of adjacent symbols, are replaced by a new symbol whose
name depends on nothing but its parts, so every task gives equal passages equal
names without asking the others. Which pairs merge depends on the two symbols
alone. Hence a symbol is fixed by a short stretch of words around it, and two
equal windows of words hold the same symbols wherever that stretch fits in.

Every window is filed under its anchor: the first symbol of the highest round
that its own words fix. Equal windows have equal anchors. A first pass counts
anchors over all documents; where an anchor occurs once, no window under it is
repeated. A second pass compares the windows under the remaining anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import columns_of, exchange_partitions, flag_filter, flagged, keep, mix, part_of, slices, split_words, window_marks, word_marks
from homelake.sources.tables import read_table

WINDOW_WORDS = 35
ROUNDS = 4
FILTER_BITS = 26


class Symbols:
    """The symbols of one round: ``name``, the words ``lo`` to ``hi`` that fix
    each, and its text. A symbol that also depends on its text's start or end
    reaches one word beyond it, so that no window fixes it."""

    def __init__(self, name: np.ndarray, lo: np.ndarray, hi: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.name, self.lo, self.hi, self.text, self.starts, self.ends = name, lo, hi, text, starts, ends
        self.joined = np.append(text[1:] == text[:-1], False)  # with the symbol after it

    def _reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbol before each begins to be fixed, and the one after ends."""
        before = np.append(False, self.joined[:-1])
        lo = np.where(before, np.roll(self.lo, 1), self.starts[self.text] - 1)
        hi = np.where(self.joined, np.roll(self.hi, -1), self.ends[self.text] + 1)
        return lo, hi

    def runs(self) -> Symbols:
        """Runs of one symbol as one; that a run ends is fixed by its neighbours."""
        same = self.joined & (self.name == np.roll(self.name, -1))
        first = np.flatnonzero(~np.append(False, same[:-1]))
        last = np.flatnonzero(~same)
        length = (last - first + 1).astype(np.uint64)
        name = np.where(length > 1, mix(self.name[first] + length * np.uint64(0xD6E8FEB86659FD93)), self.name[first])
        lo, hi = self._reach()
        return Symbols(name, lo[first], hi[last], self.text[first], self.starts, self.ends)

    def pairs(self, seed: int) -> Symbols:
        """Each left symbol merged with a right one after it; a hash of the
        name says which symbols are left and which are right in this round."""
        right = mix(self.name ^ np.uint64(seed)) & np.uint64(1) == 1
        merged = self.joined & ~right & np.roll(right, -1)
        taken = np.append(False, merged[:-1])
        own_lo, own_hi = self._reach()
        lo = np.where(right, own_lo, self.lo)
        hi = np.where(merged, np.roll(self.hi, -1), np.where(right, self.hi, own_hi))
        name = np.where(merged, mix(self.name * np.uint64(0xA0761D6478BD642F) + np.roll(self.name, -1)), self.name)
        left = ~taken
        return Symbols(name[left], lo[left], hi[left], self.text[left], self.starts, self.ends)


def anchors(marks: np.ndarray, ends: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window's first word, its anchor's name, and a number that changes
    where the next window has another anchor. ``ends`` are the texts' ends."""
    starts = np.append(0, ends[:-1])
    text = np.repeat(np.arange(len(ends)), ends - starts)
    at = np.arange(len(marks))
    level = Symbols(marks, at, at + 1, text, starts, ends)
    levels = [level]
    for k in range(rounds):
        level = level.runs().pairs(0x51ED270B + k)
        levels.append(level)
    first = at[at + window <= ends[text]]
    name, place = np.zeros(len(first), np.uint64), np.zeros(len(first), np.int64)
    todo = np.arange(len(first))
    for k in range(rounds, -1, -1):
        level = levels[k]
        found = np.searchsorted(level.lo, first[todo])
        held = np.minimum(found, len(level.lo) - 1)
        fits = (found < len(level.lo)) & (level.hi[held] <= first[todo] + window)
        name[todo[fits]] = mix(level.name[held[fits]] + np.uint64(k))
        place[todo[fits]] = held[fits] * (rounds + 1) + k
        todo = todo[~fits]
        if not len(todo):
            break
    return first, name, place


def _by_part(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _repeated_anchors(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """The names of anchors that occur at two places or more."""

    def name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, ends = split_words(batch.column("text"))
            _, name, place = anchors(word_marks(words), ends, window) if len(words) else (None, np.zeros(0, np.uint64), np.zeros(0))
            new = np.append(True, place[1:] != place[:-1])[: len(name)]
            own, count = np.unique(name[new], return_counts=True)
            own = np.repeat(own, np.minimum(count, 2))  # sorted, so by part as well
            edges = np.searchsorted(part_of(own, parts), np.arange(parts + 1))
            yield pa.RecordBatch.from_pydict({"part": pa.array(np.arange(parts), pa.int32()), "names": [own[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]})

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, count = np.unique(columns_of(batches, {"names": "<u8"})["names"], return_counts=True)
        yield pa.RecordBatch.from_pydict({"name": pa.array(own[count > 1].view(np.int64))})

    return texts.select("text").mapInArrow(name_all, "part int, names binary").repartition(parts, "part").mapInArrow(count_all, "name long")


def _repeated_ranges(texts: DataFrame, window: int, parts: int, filter_words: np.ndarray) -> DataFrame:
    """(k1, k2, a, b): words a to b - 1 of a text lie in repeated windows."""
    packed = {"k1": "<i8", "k2": "<i8", "at": "<i4", "n": "<i4", "twice": "?", "anchor": "<u8", "marks": "<u8"}

    def file_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, ends = split_words(batch.column("text"))
            if len(words) < window:
                continue
            marks = word_marks(words)
            first, name, place = anchors(marks, ends, window)
            held = flagged(filter_words, name)
            first, name, place = first[held], name[held], place[held]
            if not len(first):
                continue
            own = window_marks(marks, window)[first]
            begin = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (first[1:] != first[:-1] + 1)))
            n = np.diff(np.append(begin, len(first)))
            row = np.searchsorted(ends, first[begin], side="right")
            # Runs of windows that recur in this slice are repeated for certain: one stands for all.
            whole = mix(np.add.reduceat(mix(own), begin) + name[begin] + n.astype(np.uint64))
            _, lead, back, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            sent = np.zeros(len(begin), dtype=bool)
            sent[lead] = True
            twice = count[back] > 1
            order, edges = _by_part(part_of(name[begin], parts), parts)
            at = (first[begin] - np.append(0, ends)[row]).astype("<i4")
            k1, k2 = (batch.column(k).to_numpy()[row] for k in ("k1", "k2"))
            rows = []
            for p in range(parts):
                own_runs = order[edges[p] : edges[p + 1]]
                if len(own_runs):
                    full = own_runs[sent[own_runs]]
                    size = np.where(sent[own_runs], n[own_runs], -n[own_runs]).astype("<i4")
                    shift = np.cumsum(n[full]) - n[full]
                    picked = np.repeat(begin[full] - shift, n[full]) + np.arange(n[full].sum())
                    rows.append({"part": p, "k1": k1[own_runs].tobytes(), "k2": k2[own_runs].tobytes(), "at": at[own_runs].tobytes(), "n": size.tobytes(),
                                 "twice": twice[own_runs].tobytes(), "anchor": name[begin][full].tobytes(), "marks": own[picked].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in packed)]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = columns_of(batches, packed)
        full = x["n"] > 0
        n = x["n"][full]
        run = np.repeat(np.arange(len(n)), n)
        both = mix(x["anchor"][run] * np.uint64(3) + x["marks"])
        order = np.argsort(both)
        same = (both[order][1:] == both[order][:-1]) & (x["marks"][order][1:] == x["marks"][order][:-1])
        repeated = np.zeros(len(run), dtype=bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated |= x["twice"][full][run]
        at = x["at"][full][run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        hit = np.flatnonzero(repeated)
        new = np.append(True, (run[hit][1:] != run[hit][:-1]) | (hit[1:] != hit[:-1] + 1))[: len(hit)]
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(hit))[: len(begin)] - 1
        known = ~full
        yield pa.RecordBatch.from_pydict({
            "k1": np.concatenate([x["k1"][full][run[hit[begin]]], x["k1"][known]]),
            "k2": np.concatenate([x["k2"][full][run[hit[begin]]], x["k2"][known]]),
            "a": np.concatenate([at[hit[begin]], x["at"][known]]).astype(np.int32),
            "b": np.concatenate([at[hit[last]] + window, x["at"][known] - x["n"][known] - 1 + window]).astype(np.int32),
        })

    schema = "part int, " + ", ".join(f"{c} binary" for c in packed)
    return texts.mapInArrow(file_all, schema).repartition(parts, "part").mapInArrow(compare, "k1 long, k2 long, a int, b int")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, ``kept_sha256`` and,
    ``with_text``, ``kept_text``: the words left, joined by single spaces.

    A word goes if one of the ``window`` consecutive words around it also
    occurs, as a whole, anywhere else in ``docs``, be it in the same document.
    All copies go. Windows are judged on the texts as given.

    Null and empty texts, and texts of fewer than ``window`` words, lose
    nothing. Rows that repeat id and text are separate documents that repeat
    each other; null ids are allowed. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    parts = exchange_partitions(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = named.select(F.xxhash64("id", "text").alias("k1"), F.xxhash64("text", F.lit(1), "id").alias("k2"), "id", "text")
    several = flag_filter(_repeated_anchors(texts, window, parts), "name", FILTER_BITS)
    ranges = keep(_repeated_ranges(texts.drop("id"), window, parts, several), "repeated-ranges")
    of_text = ranges.groupBy("k1", "k2").agg(F.collect_set(F.struct("a", "b")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                words = (text or b"").split()
                kept = words
                if ranges:
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(depth, [r["a"] for r in ranges], 1)
                    np.add.at(depth, [r["b"] for r in ranges], -1)
                    kept = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), left.decode() if with_text else None))
            n, removed, sha, left = zip(*rows, strict=True)
            out = {"id": batch.column("id"), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(sha)}
            yield pa.RecordBatch.from_pydict(out | ({"kept_text": pa.array(left, pa.string())} if with_text else {}))

    schema = f"id {kind}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return texts.join(of_text, ["k1", "k2"], "left").select("id", "text", "ranges").mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)
