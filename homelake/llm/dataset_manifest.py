"""A Merkle manifest of a table: one root hash, and a proof for every row.

Each row is a leaf; every ``fanout`` consecutive nodes are hashed together until
one is left. The rows of a group (a language, say) form a tree of their own, and
the groups' roots form the tree above. Whoever holds the root can check one row
with its proof, without the rest of the table.

Levels are built by pivoting: an aggregate spreads the nodes below one parent
over columns, one per slot. All columns joined give the parent's hash; all but
a node's own give its siblings. One aggregate pivots a block of several levels,
so that a table of billions of rows takes about ten exchanges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homelake.llm.common import keep

BLOCK_SLOTS = 16
"""Most nodes that one aggregate pivots into columns."""


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in UTF-8 bytes, a
    colon and its text; null is ``-``. No two different rows join alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to through its ``proof``."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place within ``tree`` by ``order``, and
    ``size``, the rows of that tree.

    Rows are sorted over all tasks and numbered within each; what came before
    a task is summed from one small row per task and tree.
    """
    placed = keep(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("place", F.monotonically_increasing_id()),
        "sorted-leaves",
    ).withColumn("task", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = runs.select(
        "tree", "task", (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    return placed.join(starts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _block(nodes: DataFrame, fanout: int, deep: int, done: int) -> DataFrame:
    """One row per block of ``fanout ** deep`` nodes: tree, ``at`` of the block,
    size, the digests of each level in ``levels`` and the block's own digest.

    ``done`` levels lie below. A tree stops growing when one node is left; from
    there on its node is passed on as it is.
    """
    slots = fanout**deep
    slot = F.col("at") % slots
    wide = nodes.groupBy("tree", "size", F.floor(F.col("at") / slots).alias("at")).agg(
        *[F.max(F.when(slot == i, F.col("digest"))).alias(f"level_0_{i}") for i in range(slots)]
    )
    for level in range(deep):
        below = [F.col(f"level_{level}_{i}") for i in range(fanout ** (deep - level))]
        above = {}
        for i in range(len(below) // fanout):
            run = below[i * fanout : (i + 1) * fanout]
            joined = F.sha2(F.concat(run[0], *[F.coalesce(node, F.lit("")) for node in run[1:]]), 256)
            above[f"level_{level + 1}_{i}"] = F.when(F.col("size") > fanout ** (done + level), joined).otherwise(run[0])
        wide = wide.withColumns(above)
    levels = F.array(*[F.array(*[f"level_{level}_{i}" for i in range(fanout ** (deep - level))]) for level in range(deep)])
    return wide.select("tree", "size", "at", levels.alias("levels"), F.col(f"level_{deep}_0").alias("digest"))


def _siblings(fanout: int, deep: int, done: int) -> Column:
    """The proof steps of node ``node_at`` within its block of ``levels``."""
    steps = []
    for level in range(deep):
        place = F.floor(F.col("node_at") % fanout**deep / fanout**level)
        first = place - place % fanout
        nodes = F.col("levels")[level]
        before = F.array_join(F.slice(nodes, (first + 1).cast("int"), (place - first).cast("int")), "")
        after = F.array_join(F.slice(nodes, (place + 2).cast("int"), (first + fanout - 1 - place).cast("int")), "")
        steps.append(F.when(F.col("size") > fanout ** (done + level), F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


def _hash_trees(leaves: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` (tree, at, size, digest, ...) with the ``top`` of their tree
    and their ``proof`` up to it."""
    deep = 1
    while fanout ** (deep + 1) <= BLOCK_SLOTS:
        deep += 1
    largest = leaves.agg(F.max("size")).first()[0] or 1
    blocks, nodes, done = [], leaves, 0
    while not blocks or fanout**done < largest:
        blocks.append(keep(_block(nodes, fanout, deep, done), "tree-blocks"))
        nodes, done = blocks[-1].select("tree", "size", "at", "digest"), done + deep
    above = blocks.pop().withColumns({"top": F.col("digest"), "proof": F.expr("cast(array() as array<struct<before: string, after: string>>)")})
    for rows in [*reversed(blocks), leaves]:
        done -= deep
        up = above.select("tree", F.col("at").alias("block_at"), "levels", "top", F.col("proof").alias("rest"))
        own = rows.withColumns({"node_at": F.col("at"), "block_at": F.floor(F.col("at") / fanout**deep)})
        if "levels" in rows.columns:
            own = own.withColumnRenamed("levels", "own_levels")
        joined = own.join(up, ["tree", "block_at"]).withColumn("proof", F.concat(_siblings(fanout, deep, done), "rest"))
        above = joined.drop("levels", "rest", "node_at", "block_at").withColumnRenamed("own_levels", "levels")
    return above


def manifest(rows: DataFrame, digest: Column, id_col: str, group_col: str, carry: dict[str, Column] | None = None, fanout: int = 2) -> DataFrame:
    """One row per row of ``rows``: id, ``leaf`` (its ``digest``), ``subroot``
    (the root of its group), ``root``, ``proof`` and the columns ``carry``.

    Leaves stand in the order of their id (null first; equal ids by digest).
    Groups stand in the order of their text (null first, byte by byte). A last
    run may be shorter than ``fanout``, and a node alone in it is hashed alone;
    a group of one row has its leaf as root. ``proof`` has one step per level,
    with the digests left and right of the node; ``folded`` applies it.

    Repeated rows are leaves of their own. Columns that are not named are
    ignored; an empty table gives an empty result.
    """
    # Trees are named by text, so that the null group has a name too.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    carried = F.struct(F.col(id_col).alias("id"), *[c.alias(name) for name, c in (carry or {}).items()])
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), digest.alias("digest"), carried.alias("row"))
    proven = keep(_hash_trees(_numbered(leaves, ["id", "digest"]).drop("id"), fanout), "proven-leaves")

    tops = proven.groupBy(F.col("tree").alias("name")).agg(F.first("top").alias("digest")).withColumn("tree", F.lit(0))
    roots = keep(_hash_trees(_numbered(tops, ["name"]), fanout), "group-roots")
    last = roots.select(F.col("name").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return proven.join(last, "tree").select(
        F.col("row.id").alias(id_col),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("proof", "rest").alias("proof"),
        *[F.col("row")[name].alias(name) for name in carry or {}],
    )
