"""Document quality scores from a kernel model over document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text, so that a linear fit on them is a kernel fit. Each partition sums
its share of the normal equations; the driver solves one small system whose
size does not depend on the data. Isotonic regression on scores of rows that a
fold's model did not see turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.llm.common import keep
from homelake.sources.tables import read_table

FEATURES = 128
FOLDS = 4
CELLS = 2_000


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text's form, none of which grows without bound."""
    t = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(t), F.lit(1))
    count = lambda pattern: F.regexp_count(t, F.lit(pattern))
    words = F.greatest(count(r"\S+"), F.lit(1))
    split = F.split(t, r"\s+")
    return {
        "log_chars": F.log1p(F.length(t)) / 12,
        "upper": count(r"\p{Lu}") / n,
        "digits": count(r"\p{Nd}") / n,
        "marks": count(r"[^\s\p{L}\p{N}.,]") / n,
        "doubled_marks": count(r"([^\s\p{L}\p{N}])\1") / words,
        "pipes": count(r"[|<>{}]") / words,
        "stops": count(r"[.,](?=\s|$)") / words,
        "word_length": F.least(n / words, F.lit(40)) / 20,
        "lines": F.least((count(r"\n") + 1) / words, F.lit(1)),
        "distinct_words": F.size(F.array_distinct(split)) / F.sqrt(words.cast("double")) / 20,
        "distinct_share": F.size(F.array_distinct(split)) / words,
    }


def _expand(stats: np.ndarray, features: int, width: float) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(7)
    turn = rng.normal(size=(stats.shape[1], features)) / width
    shift = rng.uniform(0, 2 * np.pi, features)
    return np.hstack([np.cos(stats @ turn + shift) * np.sqrt(2 / features), np.ones((len(stats), 1))])


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


@dataclass(frozen=True)
class QualityModel:
    """Fitted values over standardised statistics, and their calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray
    width: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probabilities of label 1, from 0 to 1."""
        x = _expand((stats - self.centre) / self.scale, len(self.weights) - 1, self.width)
        return np.interp(x @ self.weights, self.edges, self.levels)


def fit_quality(stats: DataFrame, names: list[str], label: str, features: int = FEATURES, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit on every row of ``stats`` (its columns ``names``, ``label`` 0 or 1
    and ``fold``); rows without a label are left out.

    With no labelled rows at all every score is 0.5.
    """
    known = stats.filter(F.col(label).isin(0, 1))
    of = known.agg(*[f(n) for n in names for f in (F.avg, F.stddev_pop)]).first()
    if of[0] is None:
        return QualityModel(np.zeros(len(names)), np.ones(len(names)), np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]), width)
    centre, scale = np.array(of[::2], dtype=float), np.maximum(np.array(of[1::2], dtype=float), 1e-6)
    size = features + 1
    upper = np.triu_indices(size)

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            x = _expand((part[names].to_numpy(float) - centre) / scale, features, width)
            y = part[label].to_numpy(float)
            for fold in np.unique(part["fold"]):
                at = part["fold"].to_numpy() == fold
                own = np.concatenate([(x[at].T @ x[at])[upper], x[at].T @ y[at], [at.sum()]])
                total[fold] = total.get(fold, 0) + own
        for fold, own in total.items():
            yield pd.DataFrame({"fold": fold, "at": np.arange(len(own)), "value": own})

    summed = known.mapInPandas(sums, "fold int, at int, value double").groupBy("fold", "at").agg(F.sum("value").alias("value")).toPandas()
    # One system per fold: features**2 / 2 numbers each, whatever the number of rows.
    by_fold = {fold: own.sort_values("at")["value"].to_numpy() for fold, own in summed.groupby("fold")}
    everything = sum(by_fold.values())

    def solve(equations: np.ndarray) -> np.ndarray:
        a = np.zeros((size, size))
        a[upper] = equations[: len(upper[0])]
        a = a + np.triu(a, 1).T + ridge * max(equations[-1], 1) / features * np.eye(size)
        return np.linalg.solve(a, equations[len(upper[0]) : -1])

    unseen = {fold: solve(everything - own if len(by_fold) > 1 else own) for fold, own in by_fold.items()}

    def fitted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            x = _expand((part[names].to_numpy(float) - centre) / scale, features, width)
            weights = np.array([unseen[f] for f in part["fold"]]).reshape(len(part), size)
            value = np.clip((x * weights).sum(axis=1), -1, 2)
            cell = np.floor((value + 1) / 3 * CELLS).clip(0, CELLS - 1).astype("int32")
            yield pd.DataFrame({"cell": cell, "label": part[label].to_numpy(float)})

    cells = (
        known.mapInPandas(fitted, "cell int, label double")
        .groupBy("cell").agg(F.avg("label").alias("share"), F.count("*").alias("rows"))
        .orderBy("cell").toPandas()
    )  # CELLS rows at most
    levels = _isotonic(cells["share"].to_numpy(), cells["rows"].to_numpy(float)).clip(0, 1)
    edges = (cells["cell"].to_numpy() + 0.5) / CELLS * 3 - 1
    return QualityModel(centre, scale, solve(everything), edges, levels, width)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Every row of ``docs`` with ``held_out``, ``score`` and ``predicted``.

    Learns from labelled rows whose ``crc32(id as text) % 5`` is not 0; the
    others are held out. Only statistics of the text enter a score. ``score``
    is the probability of label 1; ``predicted`` is 1 from ``threshold`` up.

    Null and empty texts are scored like any other, as texts of length 0. Rows
    with a null id are scored and held out. Labels other than 0 and 1 are not
    learned from; an id labelled twice counts with its higher label. Without
    labels every score is 0.5. Repeated rows each get their score.
    """
    stats = text_statistics(F.col(text_col))
    names = list(stats)
    part = F.crc32(F.col(id_col).cast("string").cast("binary")) % 5
    held = F.coalesce(part == 0, F.lit(True))
    rows = keep(docs.select(F.col(id_col).alias("id"), held.alias("held_out"), *[c.cast("double").alias(n) for n, c in stats.items()]), "text-statistics")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    learn = rows.filter("not held_out").join(marks, "id").withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    model = fit_quality(learn, names, "label")

    def scored(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[["id", "held_out"]].assign(score=model.score(part[names].to_numpy(float)))

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(scored, f"id {kind}, held_out boolean, score double").select(
        F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
