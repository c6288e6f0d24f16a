"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

from homelake.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(300)] + ["a" * 3000, "a" * 3001, "a" * 2999 + "é"]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 4, 7, 20, 50]))] + [None, ""]
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)).collect()

    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 5 and c >= 3}
    by_word = {w: sorted((-n[x], x) for x in n if near(w, x)) for w in n}
    form = {w: (x[0][1] if x and -x[0][0] >= 2 * n[w] else None) for w, x in by_word.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(by_word[w]), n.get(form[w])) for w in n}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(form[w] and form[form[w]] for w in n)


def test_a_large_block_is_compared_in_pieces(monkeypatch):
    block = [(f"ab{x}{y}ef", ord(x)) for x in "abcdefg" for y in "uvwxyz"]
    whole = sorted(spelling._near_in_block(6, 1, block))
    monkeypatch.setattr(spelling, "MOST_BITS", 5)
    assert sorted(spelling._near_in_block(6, 1, block)) == whole
    assert {count for _, count, *_ in whole} == {11}


def test_words_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Über-ÜBER don't x1Y", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert sorted(r.word for r in spelling.words_of(docs).collect()) == sorted(["Über", "Über", "don", "t", "x", "y"])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
