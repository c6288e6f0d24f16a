"""Corpus operators on small made-up texts, against brute force where it exists."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homelake.llm import exact_dedup
from homelake.llm.chunk_encoding import SLICE_BYTES, encode_documents, repaired_bounds
from homelake.llm.ngram_join import near_duplicates
from homelake.llm.packing import pack_documents, plan_sequences
from homelake.llm.personal_data import replace_personal_data
from homelake.llm.quality import score_quality
from homelake.llm.repeated_passages import remove_repeated_passages
from homelake.llm.tokens import tokenizer_definition
from homelake.llm.url_rules import JUNK_RULES, SITE_RULES, judge_urls

SCHEMA = "doc_id long, text string, mark string, id string"
SPACE = "[\x20\x09-\x0d]+"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Odd texts: null, empty, white space, copies, near copies, runs, one long text."""
    base, shared = words(1, 200), words(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [
        None, "", " \t\n", "one two", "one  two", "ONE two", " ".join(base), " ".join(base), " ".join(near), "same " * 90,
        " ".join([*words(3, 80), *shared, *words(4, 50)]), "\n".join([*words(5, 40), *shared]), " ".join(words(6, 9000)),
        "tail <|endoftext|> \u00a0 of\x00 it  ", "it's 12345 日本語 <|endoftext|>",
    ]
    return [(i, t, "x", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs, rows, monkeypatch):
    groups: dict[str, list[int]] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(SPACE, " ", t or ""), []).append(i)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, block_chars=50).collect()} == want
    # Blocks that share a mark are told apart by their contents.
    monkeypatch.setattr(exact_dedup, "block_mark", lambda block: exact_dedup.F.length(block).cast("long"))
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, block_chars=5000).collect()} == want


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(table).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]


def test_repeated_passages(docs, rows):
    split = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t, *_ in rows}
    count: dict[tuple, int] = {}
    for w in split.values():
        for i in range(len(w) - 34):
            count[tuple(w[i : i + 35])] = count.get(tuple(w[i : i + 35]), 0) + 1
    want = set()
    for d, w in split.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.add((d, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    assert {tuple(r) for r in remove_repeated_passages(docs).collect()} == want


def test_near_duplicates(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert {tuple(r) for r in near_duplicates(docs).collect()} == {(i, len(sets[i]), root[i]) for i in sets}


def test_encoding_matches_the_library(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: r for r in encode_documents(docs, tokenizer_definition("byte_bpe_50k.json")).collect()}
    for i, t, *_ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded_sha256 == hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_encoding_needs_little_memory_at_once():
    text = np.frombuffer(b"some words " * (SLICE_BYTES // 11), np.uint8)
    tracemalloc.start()
    repaired_bounds(text, np.array([len(text)]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 100_000_000


def test_packing_places_every_piece_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), capacity=512).toPandas()
    want = set()
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(i, k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512].tobytes())) for k in range(0, len(ids), 512)}
    assert set(found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == want
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 512


def test_sequences_are_nearly_full():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 900, 20_000), return_counts=True)
    plan = plan_sequences(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 2048)
    assert sum(uses for _, uses in plan) <= 1.002 * (lengths @ counts) / 2048 + 1
    assert sum(uses * len(members) for members, uses in plan) == counts.sum()


def test_personal_data_keeps_kind_and_identity(spark):
    # Names, numbers and addresses are made up for this test.
    text = "Ask Mrs. Keller, ann.b7@mail.example.com or +1 (243) 555-5526, from 97.51.17.173 with 9807915762804490."
    table = spark.createDataFrame([(1, text), (2, f"{text} Mr. Keller"), (3, None), (4, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(table, "secret").collect()}
    assert found[3] is None and found[4] == "nothing here"
    assert not re.search(r"Keller|ann\.b7|243|97\.51|98079", found[1] + found[2])
    assert re.fullmatch(r"Ask Mrs\. \w+, [a-p]{3}\.[a-p]\d@example\.\w+ or \+1 \(\d{3}\) \d{3}-\d{4}, from 10(\.\d+){3} with \d{16}\.", found[1])
    assert found[2].startswith(found[1])


def test_personal_data_in_many_forms(spark):
    # All names, numbers and addresses are made up for this test or are published examples.
    forms = [
        "Mr John Smith", "Mrs. Anna Schmidt", "Herr Ludwig van der Berg", "Mr. John F. Carter", "г-н Иванов", "госпожа Анна Петрова", "κύριος Παπαδόπουλος",
        "+44 20 7946 0958", "+49 30 12345678", "+33 1 23 45 67 89", "5551234567", "2001:db8::8a2e:370:7334", "2001:db8:0:0:1:0:0:1",
        "3782 822463 10005", "王小明@example.com", "محمد@example.com", "Mr Smith", "Mr. Smith",
    ]
    table = spark.createDataFrame([(i, f"so {x}, then") for i, x in enumerate(forms)], "doc_id long, text string")
    found = {r.doc_id: r.text.removeprefix("so ").removesuffix(", then") for r in replace_personal_data(table, "secret").collect()}
    for i, x in enumerate(forms):
        known = set(re.findall(r"\w{4,}", x.split("@")[0])) - {"Herr", "госпожа", "κύριος", "2001"} if "@" not in x else {x.split("@")[0]}
        assert found[i] != x and not any(k in found[i] for k in known), (x, found[i])
        assert ":" in x or "@" in x or len(found[i].split()) == len(x.split()), (x, found[i])
    assert found[16].removeprefix("Mr ") == found[17].removeprefix("Mr. ")


def test_quality_separates_held_out_texts(spark):
    table = spark.createDataFrame([(i, " ".join(words(i, 50)) if i % 2 else "!! ".join(words(i, 50)).upper()) for i in range(300)] + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    found = score_quality(table, labels).toPandas()
    assert len(found) == 302 and found["score"].between(0, 1).all()
    held = found[found["held_out"] & (found["doc_id"] < 300)]
    assert (held["predicted"] == held["doc_id"] % 2).mean() > 0.95


def test_url_rules(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"), "x://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "x://notnet/": ("notnet", "/", None, "allow"), "x://a.org/fr/#t": ("a.org", "/fr/", "org/fr/", "allow"), "x://b.net": ("b.net", "", None, "allow"),
        "x://casino-win.example.com/en/": ("casino-win.example.com", "/en/", None, "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in judge_urls(table, SITE_RULES, JUNK_RULES).orderBy("page_id").collect()] == list(urls.values())


def test_odd_hosts_and_words_in_any_case(spark):
    """Made-up URLs: a host with a line feed, words of junk sites and words that hold them."""
    want = {
        "http://a\nb.net/x": ("net/", "block"), "http://bnet/x": (None, "allow"), "http://A.Example.net/en/y#/de/": ("example.net/en/", "allow"),
        "http://x.io/my_Casino/": (None, "block"), "http://free-bets.com": (None, "block"), "http://alphabets.com/ADSORB/": (None, "allow"), "no url": (None, "allow"),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(want)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, SITE_RULES, JUNK_RULES).collect()}
    assert [found[i] for i in range(len(want))] == list(want.values())
