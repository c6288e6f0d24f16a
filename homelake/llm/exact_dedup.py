"""Exact de-duplication of documents by deterministic block naming.

Each text is cut into blocks of a fixed size. Equal blocks get one integer
name, found by sorting the distinct blocks. Then the names of adjacent blocks
are paired and each distinct pair is named in turn, which halves the number of
names per document in every round, until one name is left. Two documents end
with the same name in the same round exactly if their texts are equal: a name
stands for contents that were compared, not for a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import ASCII_SPACE, keep
from homelake.sources.tables import read_table

BLOCK_CHARS = 16_384


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, " ")


def block_mark(block: Column) -> Column:
    """The 64-bit mark under which a block looks up its name."""
    return F.xxhash64(block)


def _block_names(blocks: DataFrame) -> DataFrame:
    """(mark, name, block) for the distinct blocks: sorted, then numbered.

    Map tasks combine their own copies before the exchange, so a block that a
    third of all rows share costs one copy per task. ``block`` is set only
    where different blocks share a mark.
    """
    return keep(
        blocks.groupBy("mark")
        .agg(F.sort_array(F.collect_set("block")).alias("same_mark"))
        .sortWithinPartitions("mark")
        .select("mark", F.explode("same_mark").alias("block"), (F.size("same_mark") > 1).alias("clash"))
        .select("mark", F.monotonically_increasing_id().alias("name"), F.when(F.col("clash"), F.col("block")).alias("block")),
        "block-names",
    )


def _pair_names(pairs: DataFrame) -> DataFrame:
    """(left, right, name) for the distinct pairs: sorted, then numbered."""
    distinct = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    return keep(distinct.withColumn("name", F.monotonically_increasing_id()), "pair-names")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``, telling which row of its equal texts stays.

    Texts are equal when they are identical after ``normalised``. Returns the
    id, ``keep_id`` (smallest id among the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    A null text is an empty one. Null ids are allowed and never the smallest;
    a group in which every id is null keeps one of its rows. Rows that repeat
    id and text are counted one by one, and one of them at most stays. Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    pieces = F.when(F.length("text") <= block_chars, F.array("text")).otherwise(
        F.expr(f"regexp_extract_all(text, '(?s).{{1,{block_chars}}}', 0)")
    )
    blocks = (
        texts.select("id", F.sha2("text", 256).alias("sha"), pieces.alias("blocks"))
        .select("id", "sha", F.size("blocks").alias("n"), F.posexplode("blocks").alias("at", "block"))
        .withColumn("mark", block_mark(F.col("block")))
    )
    names = _block_names(blocks)
    if names.filter("block IS NOT NULL").isEmpty():
        looked_up = blocks.drop("block").join(names.drop("block"), "mark")
    else:
        known = names.withColumnRenamed("block", "known")
        looked_up = blocks.join(known, "mark").filter("known IS NULL OR known = block")
    # Rows that repeat an id and a text are one entry with a count from here on.
    named = keep(looked_up.groupBy("id", "sha", "n", "at", "name").agg(F.count("*").alias("copies")), "named-blocks")

    done = named.filter("n = 1").select("id", "sha", "copies", F.lit(0).alias("round"), "name")
    left = named.filter("n > 1")
    longest = left.agg(F.max("n")).first()[0] or 1
    for step in range(1, (longest - 1).bit_length() + 1):
        pairs = left.groupBy("id", "sha", "n", "copies", F.shiftright("at", 1).alias("at")).agg(
            F.max(F.expr("if(at % 2 = 0, name, null)")).alias("left"),
            F.coalesce(F.max(F.expr("if(at % 2 = 1, name, null)")), F.lit(-1)).alias("right"),
        )
        renamed = keep(
            pairs.join(_pair_names(pairs), ["left", "right"]).select(
                "id", "sha", F.expr("cast((n + 1) div 2 as int)").alias("n"), "at", "name", "copies"
            ),
            "named-pairs",
        )
        done = done.unionByName(renamed.filter("n = 1").select("id", "sha", "copies", F.lit(step).alias("round"), "name"))
        left = renamed.filter("n > 1")

    groups = done.groupBy("round", "name").agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        done.join(groups, ["round", "name"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
