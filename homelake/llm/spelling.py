"""Groups words with their spelling variants: words one letter apart, the rarer
one named after the more frequent.

Words that differ by one letter agree in two thirds of their letters. So each
word is filed under its letters without the first, the middle and the last
third, and only words filed alike are compared, in that third alone. There they
are compared all at once: for each place and letter, one bit per word tells who
has it. Reading a word letter by letter, four such sets are kept, of the words
that agree so far, and of those with one letter changed, missing or extra so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homelake.llm.common import keep

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MOST_BITS = 65_536
"""Most words in one set of bits; a larger block is compared set by set."""


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``word``) for every run of letters in every text, A-Z in lower case."""
    runs = F.regexp_extract_all(text_col, F.lit(LETTER_RUN), F.lit(0))
    found = docs.select(F.col(id_col), F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class PositionIndex:
    """Some texts, as sets of bits by place and letter."""

    def __init__(self, texts: list[str]):
        self.has: dict[tuple[int, str], int] = {}
        self.long: dict[int, int] = {}
        for number, text in enumerate(texts):
            bit = 1 << number
            self.long[len(text)] = self.long.get(len(text), 0) | bit
            for place, letter in enumerate(text):
                self.has[place, letter] = self.has.get((place, letter), 0) | bit
        self.all = (1 << len(texts)) - 1

    def near(self, text: str) -> tuple[int, int, int]:
        """The texts that ``text`` becomes by one changed, one left out and one
        added letter."""
        equal, changed, shorter, longer = self.all, 0, 0, 0
        has = self.has.get
        for place, letter in enumerate(text):
            same = has((place, letter), 0)
            changed = changed & same | equal & ~same
            shorter = shorter & has((place - 1, letter), 0) | equal
            longer = (longer | equal) & has((place + 1, letter), 0)
            equal &= same
        size = len(text)
        of = self.long.get
        return changed & of(size, 0), shorter & of(size - 1, 0), (longer | equal) & of(size + 1, 0)


def _numbers(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _near_in_block(size: int, part: int, block: list[tuple[str, int]]) -> Iterator[tuple]:
    """(word, near words, the most frequent of them, its n) within a block: words
    of ``size`` letters or one more that agree but for third ``part``.

    Pairs of words that are both longer belong to blocks of the next size. A
    pair that earlier parts have in one block too is left to those.
    """
    first, second = size // 3, 2 * size // 3
    begin = [0, first, second][part]
    after = [size - first, size - second, 0][part]

    def seen(a: str, b: str) -> bool:
        return part > 0 and a[first - size :] == b[first - size :] or (
            part > 1 and a[:first] == b[:first] and a[second - size :] == b[second - size :]
        )

    found: dict[str, tuple] = {}
    for start in range(0, len(block), MOST_BITS):
        some = block[start : start + MOST_BITS]
        index = PositionIndex([w[begin : len(w) - after] for w, _ in some])
        for word, _ in block:
            changed, shorter, longer = index.near(word[begin : len(word) - after])
            for number in _numbers(changed | longer if len(word) == size else shorter):
                other, n = some[number]
                if not seen(word, other):
                    count, best = found.get(word, (0, (0, "")))
                    found[word] = count + 1, min(best, (-n, other))
    for word, (count, (minus_n, other)) in found.items():
        yield word, count, other, -minus_n


NEAR_SCHEMA = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_near_in_block`` for each block of rows sorted by block."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    out: list[tuple] = []
    for (size, part, _), block in groupby(rows, key=lambda row: row[:3]):
        words = [row[3:] for row in block]
        if len(words) > 1:
            out += _near_in_block(size, part, words)
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), NEAR_SCHEMA.types, strict=True)], schema=NEAR_SCHEMA)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), NEAR_SCHEMA.types, strict=True)], schema=NEAR_SCHEMA)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word of ``vocabulary`` (``word``, ``n``; words once each) that has
    words one letter apart: how many (``n_near``), and the one with the largest n
    (``near``, ``near_n``; of equal n the first in code-point order)."""
    blocks = vocabulary.select("word", "n", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("size")).withColumns(
        {"first": F.expr("size div 3"), "second": F.expr("2 * size div 3")}
    )
    kept = F.expr("""posexplode(array(
        right(word, cast(size - first as int)),
        concat(left(word, cast(first as int)), right(word, cast(size - second as int))),
        left(word, cast(second as int))))""")
    filed = blocks.select("size", kept.alias("part", "kept"), "word", "n")
    order = ["size", "part", "kept"]
    sorted_blocks = filed.repartition(*order).sortWithinPartitions(*order).select("size", "part", "kept", "word", "n")
    found = sorted_blocks.mapInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.minus_n")).alias("near_n")
    )


def spelling_variants(words: DataFrame, word_col: str = "word", least_letters: int = 5, least_n: int = 3, times: int = 2) -> DataFrame:
    """One row per distinct word of ``words`` (one row per occurrence) that has
    ``least_letters`` code points and ``least_n`` occurrences or more.

    ``n`` counts the word and ``n_near`` the words that one inserted, deleted or
    replaced code point away. ``form`` is the near word with the largest n (of
    equal ones the first in code-point order), if that is at least ``times`` the
    word's own; ``form_n`` is its n. ``root`` is where following the forms ends,
    the word itself if it has none.

    Null words are not counted; other columns are ignored; an empty table gives
    an empty result.
    """
    counts = words.select(F.col(word_col).alias("word")).filter("word IS NOT NULL").groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = keep(counts.filter((F.length("word") >= least_letters) & (F.col("n") >= least_n)), "vocabulary")
    named = F.col("near_n") >= times * F.col("n")
    forms = keep(
        vocabulary.join(near_words(vocabulary), "word", "left").select(
            "word", F.when(named, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(named, F.col("near_n")).alias("form_n")
        ),
        "word-forms",
    )
    # A form's n is ``times`` the word's, so the ways to the root are short, and
    # each round halves what is left of them.
    steps = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = keep(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    roots = steps.select("word", "root")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
