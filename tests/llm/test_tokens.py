"""Words encoded in parts against the tokenizer's own encoding of whole words."""

import random

import pytest
from tokenizers import Tokenizer

from homelake.llm.tokens import LETTERS, PieceEncoder, tokenizer_definition

ODD_WORDS = ["", "It's.", "'S.", "a.'s", "ΑΣ.", "İ.", "É.", "é.", "A5!", "...", "a.b.", "a\x00.", "ẞ!", "<|ENDOFTEXT|>", "<|endoftext|>."]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_have_the_ids_of_the_tokenizer(name):
    definition = tokenizer_definition(name)
    draw = random.Random(5)
    words = ODD_WORDS + ["".join(draw.choices(alphabet, k=draw.randint(1, 9))) for alphabet in (LETTERS + "abc" * 40, "aB'.,!é́Σ1<|>İ") for _ in range(5000)]
    ids, lengths = PieceEncoder(definition, join_words=name.startswith("word")).encode(words)
    ends = lengths.cumsum()
    own = [ids[end - n : end].tolist() for end, n in zip(ends, lengths, strict=True)]
    assert own == [x.ids for x in Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)]
