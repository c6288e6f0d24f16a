"""Row proofs against a plain construction of the same tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from homelake.llm.dataset_manifest import folded, manifest, proof_text, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and the siblings of each, by level."""
    siblings = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for i, p in enumerate(places):
            run = runs[p // fanout]
            siblings[i].append("".join(run[: p % fanout] + run[p % fanout + 1 :]))
        places = [p // fanout for p in places]
        nodes = [sha(*run) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_proofs_equal_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 2, "de": 37, "en": 300, "é": 5, "z": 17}
    rows = [(i * 7 % 1000 if i % 50 else None, f"text é {i}" if i % 9 else None, lang, "clash") for lang, n in sizes.items() for i in range(n)]
    rows += [rows[5]] * 2
    table = spark.createDataFrame(rows, "id long, text string, lang string, tree string").repartition(5)
    digest = row_digest(F.col("id"), F.col("text"), F.col("lang"))
    found = manifest(table, digest, "id", "lang", carry={"digest": F.col("text")}, fanout=fanout)
    got = found.select("id", "leaf", "subroot", "root", proof_text(F.col("proof")), folded(F.col("leaf"), F.col("proof")), "digest").collect()

    tops, below = [], []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        top, siblings = tree([leaf(*r[:3]) for r in own], fanout)
        tops.append(top)
        below.append((own, siblings))
    root, above = tree(tops, fanout)
    want = [(r[0], leaf(*r[:3]), top, root, "".join(s + over), root, r[1]) for top, (own, sib), over in zip(tops, below, above, strict=True) for r, s in zip(own, sib, strict=True)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_a_changed_row_misses_the_root(spark):
    table = spark.createDataFrame([(i, f"t{i}", "en") for i in range(9)], "id long, text string, lang string")
    seen = row_digest(F.col("id"), F.when(F.col("id") == 4, "other").otherwise(F.col("text")))
    found = manifest(table, row_digest(F.col("id"), F.col("text")), "id", "lang", carry={"seen": seen})
    assert [r.id for r in found.filter(folded(F.col("seen"), F.col("proof")) != F.col("root")).collect()] == [4]


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a", None)], "id long, text string, lang string")
    only = manifest(table, row_digest(F.col("text")), "id", "lang").first()
    assert (only.leaf, only.subroot, only.root, only.proof) == (leaf("a"), leaf("a"), leaf("a"), [])
    assert manifest(table.limit(0), row_digest(F.col("text")), "id", "lang").count() == 0
