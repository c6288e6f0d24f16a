"""Near-duplicate embeddings by collision-counting projections.

Each unit vector is projected on several random directions. Two vectors that are
close fall within a narrow window of each other on almost all directions; others
on some only. So the number of directions on which a pair collides tells which
pairs are worth an exact cosine. Window and passing count follow from the
similarity asked for and the recall wanted.

Within a label, vectors are sorted by the first direction and cut into blocks;
a block meets only blocks whose range comes near enough. What a pair of blocks
returns grows with its vectors, not with its links: a sum of links and one link
towards the component's root for each vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import components, keep
from homelake.sources.tables import read_table

SIMILARITY = 0.93
RECALL = 0.999
DIRECTIONS = 16
BLOCK_ROWS = 2_000
PAIRS_AT_ONCE = 100_000


def passing_count(directions: int, recall: float) -> int:
    """The highest count that pairs at the similarity asked for reach with
    probability ``recall``, if each direction sees them collide as often as a
    normal value lies within two deviations."""
    p = math.erf(2 / math.sqrt(2))
    tail, count = 0.0, directions + 1
    while tail < recall:
        count -= 1
        tail += math.comb(directions, count) * p**count * (1 - p) ** (directions - count)
    return count


def directions_of(size: int, count: int) -> np.ndarray:
    """Random directions, the same in every task."""
    return np.random.default_rng(size).normal(size=(size, count))


def _units(vectors: bytes, size: int) -> np.ndarray:
    x = np.frombuffer(vectors, np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that each one reaches over the links a-b."""
    root = np.arange(nodes)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_vectors(
    table: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link when their cosine is ``similarity`` or more.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is
    the smallest id that links lead to; a vector is ``kept`` if that is its own.

    Vectors that are null, zero or hold a null or non-finite component, and
    rows with a null label, link with nothing. Vectors of different sizes don't
    link. Equal vectors are compared once and counted each. A null id is never
    the smallest. Other columns are ignored; an empty table gives an empty result.
    """
    window = 2 * math.sqrt(2 - 2 * similarity)
    least = passing_count(DIRECTIONS, recall)
    vector = F.col("v")
    usable = F.col("label").isNotNull() & vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumns({
        "k1": F.when(F.col("usable"), F.xxhash64("label", "v")), "k2": F.when(F.col("usable"), F.xxhash64("v", F.lit(1), "label")),
    })
    distinct = rows.filter("usable").groupBy("k1", "k2").agg(
        F.any_value("label").alias("label"), F.any_value("v").alias("v"), F.count("*").alias("copies"), F.min("id").alias("smallest")
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = []
            for v in batch.column("v").to_pylist():
                unit = _units(np.array(v, np.float64).tobytes(), len(v))
                first.append((float((unit @ directions_of(len(v), DIRECTIONS))[0, 0]), np.array(v, np.float64).tobytes(), len(v)))
            place, packed, size = zip(*first, strict=True) if first else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("k1", "k2", "label", "copies", "smallest")), pa.array(place, pa.float64()), pa.array(packed, pa.binary()), pa.array(size, pa.int32())],
                names=["k1", "k2", "label", "copies", "smallest", "place", "vector", "size"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = f"k1 long, k2 long, label {kinds['label']}, copies long, smallest {kinds['smallest']}, place double, vector binary, size int"
    placed = keep(distinct.mapInArrow(project, schema).withColumn("node", F.monotonically_increasing_id()), "placed-vectors")
    blocks = -(-placed.count() // BLOCK_ROWS) or 1
    ordered = placed.repartitionByRange(blocks, "label", "size", "place").withColumn("part", F.spark_partition_id())
    packed = ordered.groupBy("part", "label", "size").agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("rows"), F.min("place").alias("low"), F.max("place").alias("high")
    )  # one block: about BLOCK_ROWS vectors
    block = keep(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    edge = block.select("block", "label", "size", "low", "high")
    near = F.expr(f"x.label = y.label and x.size = y.size and x.block <= y.block and x.low <= y.high + {2 * window} and y.low <= x.high + {2 * window}")
    meetings = edge.alias("x").join(edge.alias("y"), near).select(F.col("x.block").alias("a"), F.col("y.block").alias("b"), "x.size")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size, same = batch.column("size")[i].as_py(), batch.column("a")[i] == batch.column("b")[i]
                sides = []
                for c in ("x", "y"):
                    own = batch.column(c)[i].values
                    unit = _units(b"".join(own.field("vector").to_pylist()), size)
                    sides.append((own.field("node").to_numpy(), own.field("copies").to_numpy(), unit, unit @ directions_of(size, DIRECTIONS)))
                (n1, c1, u1, p1), (n2, c2, u2, p2) = sides
                hits = np.zeros((len(n1), len(n2)), np.uint8)
                for j in range(DIRECTIONS):
                    hits += np.abs(p1[:, j, None] - p2[None, :, j]) <= window
                a, b = np.nonzero(np.triu(hits >= least, 1) if same else hits >= least)
                step = range(0, len(a), PAIRS_AT_ONCE)
                close = [np.einsum("ij,ij->i", u1[a[k : k + PAIRS_AT_ONCE]], u2[b[k : k + PAIRS_AT_ONCE]]) >= similarity for k in step]
                close = np.concatenate(close) if close else np.zeros(0, bool)
                a, b = a[close], b[close] + (0 if same else len(n1))
                node, copies = (n1, c1) if same else (np.append(n1, n2), np.append(c1, c2))
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                linked = np.flatnonzero(links)
                root = _roots(a, b, len(node))
                yield pa.RecordBatch.from_pydict({"node": pa.array(node[linked]), "root": pa.array(node[root[linked]]), "links": pa.array(links[linked].astype(np.int64))})

    side = lambda key, rows: block.select(F.col("block").alias(key), F.col("rows").alias(rows))
    pairs = meetings.join(side("a", "x"), "a").join(side("b", "y"), "b").repartition("a", "b")
    found = keep(pairs.mapInArrow(compare, "node long, root long, links long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = placed.select("k1", "k2", "node", "copies", "smallest").join(links, "node", "left").join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    first = nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = nodes.join(first, "component").select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(known, ["k1", "k2"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        (~F.col("usable") | F.col("id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links and its group of near copies."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
