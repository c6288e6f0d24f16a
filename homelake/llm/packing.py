"""Packing of tokenised documents into training sequences of one length.

How many pieces there are of each length is all that the packing problem
depends on, and there are at most as many lengths as a sequence has tokens.
So Spark counts lengths, the driver solves the configuration problem on that
histogram, and Spark deals the pieces to the places of the solution.

A configuration is a set of lengths that fits one sequence. Multiplicative
weights raise the price of lengths that are left over; a knapsack program finds
the configuration of the highest price around each length; shares of the
remaining pieces are given to these, rounded down. Best fit places the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelake.llm.common import keep, slices
from homelake.llm.tokens import gather, piece_encoder, tokenizer_definition
from homelake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
ROUNDS = 40
SALTS = 64


def token_pieces(docs: DataFrame, definition: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each text's ids and a closing id 0,
    cut only where they are longer than ``capacity``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition, join_words=True)
        for batch in slices(batches, "text"):
            # No token spans white space, so each distinct word is encoded once.
            words = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            coded = words.flatten().dictionary_encode()
            found, lengths = encoder.encode(coded.dictionary.to_pylist())
            closing = len(lengths)
            ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
            order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), ends, closing)
            ids, id_ends = gather(np.append(found, np.uint32(0)).astype("<u4"), np.append(lengths, 1), order)
            stop = id_ends[ends + np.arange(len(ends))]
            begin = np.append(0, stop[:-1])
            count = -(-(stop - begin) // capacity)
            row = np.repeat(np.arange(len(ends)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, (stop - begin)[row] - start)
            at = begin[row] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at, length, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
            })

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def _best_fills(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity``, which of the ascending ``lengths``
    the dearest filling of it takes first; -1 where none fits."""
    best, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if n := fitting[room]:
            value = prices[:n] + best[room - lengths[:n]]
            first[room] = top = int(value.argmax())
            best[room] = value[top]
    return first


def plan_sequences(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[list[int], int]]:
    """Configurations (lengths in one sequence) and how often each is used, for
    ``counts`` pieces by length. Every piece has exactly one place."""
    lengths = np.array(sorted(counts), dtype=np.int64)
    left = np.array([counts[n] for n in lengths], dtype=np.int64)
    at_first = np.maximum(left, 1)
    weights = np.ones(len(lengths))
    plan: list[tuple[list[int], int]] = []

    def use(members: list[int], share: float) -> None:
        kinds, times = np.unique(members, return_counts=True)
        most = int((left[kinds] // times).min())
        if most:
            uses = max(1, int(most * share))
            left[kinds] -= times * uses
            plan.append(([int(lengths[i]) for i in members], uses))

    for step in range(rounds):
        open_ = np.flatnonzero(left)
        if not len(open_):
            break
        weights *= np.exp(0.05 * (left / at_first - (left / at_first)[open_].mean()))
        first = _best_fills(lengths[open_], (lengths * weights)[open_], capacity)
        for i in open_[::-1]:
            members, room = [int(i)], capacity - int(lengths[i])
            while first[room] >= 0:
                members.append(int(open_[first[room]]))
                room -= int(lengths[members[-1]])
            if room <= capacity * step / rounds / 50:  # later rounds accept more waste
                use(members, 0.5)
    while left.any():
        members, spare, room = [], left.copy(), capacity
        while len(fit := np.flatnonzero((spare > 0) & (lengths <= room))):
            members.append(int(fit[-1]))
            spare[fit[-1]] -= 1
            room -= int(lengths[fit[-1]])
        use(members, 1)
    return plan


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, in order of their number: runs of
    places that lie in consecutive sequences at one offset."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[list[int], int]]) -> Places:
        used: dict[int, int] = {}
        rows, sequence = [], 0
        for members, uses in plan:
            offset = 0
            for n in members:
                rows.append((n, used.get(n, 0), sequence, offset))
                used[n] = used.get(n, 0) + uses
                offset += n
            sequence += uses
        rows.sort()
        n, number, sequences, offsets = np.array(rows or [(0, 0, 0, 0)], dtype=np.int64).T
        return cls((n << 48) + number, sequences, offsets)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (length.astype(np.int64) << 48) + number
        at = np.searchsorted(self.key, key, side="right") - 1
        return self.sequence[at] + key - self.key[at], self.offset[at]


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    ``definition`` is the JSON text of a tokenizer whose tokens never span
    white space. A null or empty text is the closing id alone. Only documents
    of more than ``capacity`` ids are cut. Null ids and repeated rows are packed
    like any others; of equal lengths any piece may take any place. Other
    columns are ignored; an empty table gives an empty result.
    """
    pieces = keep(token_pieces(docs, definition, capacity, id_col, text_col), "token-pieces")
    # One row for each length that occurs: at most ``capacity``.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = Places.of(plan_sequences(counts, capacity))

    # Pieces of one length are numbered in SALTS shares, then shares are laid end to end.
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(SALTS)))
    shares = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = shares.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")).drop("n")
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece", "ids_crc32"))
    numbered = salted.withColumn("own", own).join(F.broadcast(before), ["length", "salt"])  # capacity x SALTS rows at most
    columns = ["id", "piece", "start", "length", "ids_crc32"]

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sequence, offset = places.find(part["length"].to_numpy(), part["number"].to_numpy())
            yield part[columns].assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    rows = numbered.select(*columns, (F.col("before") + F.col("own") - 1).alias("number"))
    return rows.mapInPandas(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_definition("word_bpe_49k.json"))
