"""Helpers the corpus operators share: work tables, row keys, packed exchanges
and fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from homelake.session import new_work_path

ASCII_SPACE = r"[\x20\x09-\x0D]+"


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again.

    Cuts the lineage, so that a lost executor costs no recomputation and every
    later reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exchange_partitions(spark: SparkSession) -> int:
    """How many parts packed exchanges use: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each unsigned 64-bit key, by its high bits: 0 to parts - 1."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes of ``column``;
    one longer value is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flag_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bitmap of ``2**bits`` bits in which the high bits of every value of
    ``column`` (a well mixed long) are set.

    The size is fixed by ``bits``, whatever the number of rows, which makes it
    safe to send to every task. A set bit may be a false alarm, so readers use
    it only to skip work whose result an exact later step decides.
    """
    at = F.shiftrightunsigned(F.col(column), 64 - bits)
    words = (
        hashes.select(at.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("flags"))
    )
    found = words.toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.uint64)
    out[found.column("word").to_numpy()] = found.column("flags").to_numpy().view(np.uint64)
    return out


def flagged(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash is set in a bitmap of ``flag_filter``."""
    bits = len(filter_words).bit_length() - 1 + 6
    at = hashes >> np.uint64(64 - bits)
    return (filter_words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and the end of each text's words.
    Words are runs of anything but ASCII white space; null has none."""
    lists = pa.compute.ascii_split_whitespace(pa.compute.fill_null(texts, ""))
    words = lists.flatten()
    ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
    real = pa.compute.not_equal(words, "")  # white space at either end of a text leaves an empty word
    filled = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    return words.filter(real), filled[ends]


def word_marks(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed once for each distinct one."""
    coded = words.dictionary_encode()
    own = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return own[coded.indices.to_numpy(zero_copy_only=False)]


_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def window_marks(marks: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive values of ``marks``."""
    if len(marks) < size:
        return np.zeros(0, np.uint64)
    up = np.full(len(marks), _STEP)
    up[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks * np.cumprod(up), dtype=np.uint64)])
    down = np.full(len(marks) - size + 1, _BACK)
    down[0] = 1
    return mix((sums[size:] - sums[:-size]) * np.cumprod(down))


def columns_of(batches: Iterator[pa.RecordBatch], names: dict[str, str]) -> dict[str, np.ndarray]:
    """Packed binary columns of all ``batches`` as one array each, by dtype."""
    parts: dict[str, list[bytes]] = {name: [] for name in names}
    for batch in batches:
        for name in names:
            parts[name] += batch.column(name).to_pylist()
    return {name: np.frombuffer(b"".join(parts[name]), kind) for name, kind in names.items()}


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node
    that its links reach.

    Each round hangs nodes on their smallest neighbour and contracts the links
    to those, which at least halves the nodes that still have links. All steps
    are joins and aggregates; rounds grow with the logarithm of the longest
    chain.
    """
    links = keep(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.select(F.explode(F.expr("array(struct(a as node, b as other), struct(b as node, a as other))")).alias("x"))
        nearest = both.select("x.node", "x.other").groupBy("node").agg(F.min("other").alias("least"))
        hung = keep(nearest.select("node", F.least("node", "least").alias("up")), "parents")
        above = hung.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = keep(hung.join(above, "up").select("node", "top"), "grandparents")
        roots = keep(
            roots.join(jumped.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("top", "component").alias("component")),
            "components",
        )
        links = keep(
            links.join(jumped.select(F.col("node").alias("a"), F.col("top").alias("c")), "a")
            .join(jumped.select(F.col("node").alias("b"), F.col("top").alias("d")), "b")
            .filter("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(),
            "links",
        )
    return roots
