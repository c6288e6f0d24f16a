"""Embedding links against the full matrix of cosines."""

from __future__ import annotations

import numpy as np

from homelake.llm.vector_links import linked_vectors


def test_links_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    vectors = [c + rng.normal(size=32) * s for c in centres for s in (0.0, 0.1, 0.25)] + [centres[0]]
    rows = [(i, v.tolist(), i % 2 if i < 80 else 0) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 32, 1), (202, [float("nan")] * 32, 1), (203, [None] * 32, 1), (204, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.where(linked, root[None, :], len(vectors)).min(axis=1)
    assert found == {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(vectors))} | {i: (0, i, True) for i in range(200, 205)}
