"""Encoding of text pieces that recur, each distinct piece once."""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

KNOWN_PIECES = 600_000
JOINED = 100
SEPARATOR = " \x00 "
MARKS = ".,;:!?*#$%&"
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer in ``folder`` (default: ``TOKENIZER_DIR``).

    It is read once where the job starts and travels with the tasks, so that
    executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def piece_encoder(definition: str, join_words: bool = False) -> PieceEncoder:
    """This process's encoder for a tokenizer definition."""
    return PieceEncoder(definition, join_words)


class PieceEncoder:
    """Encodes distinct pieces and remembers them, up to KNOWN_PIECES.

    ``join_words`` is for tokenizers whose tokens never span white space: many
    words then go through one call, with a word of one token between them. If
    the tokenizer also parts letters from the marks after them, or lowers case,
    words that differ only in those are encoded once.
    """

    def __init__(self, definition: str, join_words: bool = False):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.between = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids if join_words else []
        self.known: dict[str, bytes] = {"": b""}
        self.marks, self.lowers = "", False
        if len(self.between) == 1:
            parted = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str("a" + MARKS)
            self.marks = MARKS if parted and parted[0][1] == (0, 1) else ""
            self.lowers = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("AZ") == "az"
            self.model_only = Tokenizer(self.tokenizer.model)
            self.model_only.pre_tokenizer = WhitespaceSplit()
            self.letters = {ord(c): self._written(c) for c in LETTERS + "\x00"}
            self.all_letters = re.compile(f"[{LETTERS}]+").fullmatch
            sample = [LETTERS[i : i + n] for n in (1, 2, 5, len(LETTERS)) for i in range(len(LETTERS))]
            self.letters_alike = all(map(np.array_equal, self._joined(sample, plain=True), self._joined(sample)))

    def _halves(self, word: str) -> tuple[str, str]:
        """``word`` in two parts that are encoded apart: letters and final marks."""
        stem = word.rstrip(self.marks) if self.marks else word
        if not (stem and stem[-1] < "\u0100" and stem[-1].isalpha()):
            return word, ""
        tail = word[len(stem) :]
        return (stem.lower() if self.lowers and stem.isascii() and stem.isalpha() else stem), tail

    def _written(self, text: str) -> str:
        """``text`` in the characters that the tokenizer's model reads."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)) if self.tokenizer.pre_tokenizer else normal

    def _each(self, pieces: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in (tokenizer or self.tokenizer).encode_batch_fast(pieces, add_special_tokens=False)]

    def _joined(self, words: list[str], plain: bool = False) -> list[np.ndarray]:
        """The ids of each word; ``plain`` ones are all letters and go to the
        model without the tokenizer's own preparation, which costs more."""
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        texts = [SEPARATOR.join(g) for g in groups]
        coded = self._each([t.translate(self.letters) for t in texts], self.model_only) if plain else self._each(texts)
        out = []
        for group, ids in zip(groups, coded, strict=True):
            cuts = np.flatnonzero(ids == self.between[0])
            if len(cuts) == len(group) - 1:
                edges = [0, *cuts.tolist(), len(ids)]
                out += [ids[a + (a > 0 or i > 0) : b] for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            else:  # a word of the text holds the separating token itself
                out += self._each(group)
        return out

    def _learn(self, words: list[str]) -> None:
        for plain in (True, False):
            own = [w for w in words if (self.all_letters(w) is not None) == plain]
            self.known.update(zip(own, [x.tobytes() for x in self._joined(own, plain and self.letters_alike)], strict=True))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in one array, and the number of ids of each."""
        if len(self.known) > KNOWN_PIECES:
            self.known = {"": b""}
        known = self.known
        new = [p for p in pieces if p not in known]
        if len(self.between) == 1:
            halves = [self._halves(p) for p in new]
            parts = [p for p in dict.fromkeys(chain.from_iterable(halves)) if p not in known]
            self._learn(parts)
            known.update((p, known[stem] + known[tail]) for p, (stem, tail) in zip(new, halves, strict=True))
        else:
            known.update(zip(new, [x.tobytes() for x in self._each(new)], strict=True))
        ids = [known[p] for p in pieces]
        return np.frombuffer(b"".join(ids), dtype="<u4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


def gather(values: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` (one after another, ``lengths`` long) in ``order``,
    and the end of each in the result."""
    starts = np.cumsum(lengths) - lengths
    own = lengths[order]
    ends = np.cumsum(own)
    at = np.repeat(starts[order] - (ends - own), own) + np.arange(ends[-1] if len(ends) else 0)
    return values[at], ends


def whole_texts(column: pa.Array) -> pa.Array:
    """The texts, null as empty, in a buffer of their own."""
    return pa.concat_arrays([pc.fill_null(column, "").cast(pa.string()), pa.array([], pa.string())])
