"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again,
so a stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import keep
from homelake.llm.line_dedup import drop_repeated_lines
from homelake.llm.ngram_join import near_duplicates
from homelake.llm.packing import pack_documents
from homelake.llm.personal_data import replace_personal_data
from homelake.llm.quality import score_quality
from homelake.llm.tokens import tokenizer_definition
from homelake.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    accepted = score_quality(docs, read_table(spark, tables_dir, "labels")).filter("predicted = 1").select("doc_id")
    return docs.join(accepted.distinct(), "doc_id", "left_semi").select(docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without lines that another one has; those left without
    any line go."""
    left = drop_repeated_lines(docs).filter(r"lines_dropped = 0 or text rlike '\\S'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    first = near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    new = replace_personal_data(docs, key="corpus")
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences."""
    return pack_documents(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_known_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
