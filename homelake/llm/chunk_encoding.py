"""Byte-pair encoding of documents with reuse of recurring chunks.

A rolling hash over the bytes cuts texts into chunks by content alone, so that
equal passages fall into equal chunks wherever they stand, and each distinct
chunk is encoded once. A cut may split what the tokenizer would merge. So each
join is repaired: the stretch from the last point before the cut to the first
point after it at which both sides must agree with the encoding of the whole
text is encoded on its own. Such a point lies between a visible character and
white space, which no token of a byte-level vocabulary spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homelake.llm.common import slices
from homelake.llm.tokens import gather, piece_encoder, tokenizer_definition, whole_texts
from homelake.sources.tables import read_table

CHUNK_BYTES = 16
#: Bytes of text encoded at once; working arrays take about forty times as much memory.
SLICE_BYTES = 2_000_000
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)


def content_cuts(data: np.ndarray, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Positions after which a hash of the last eight bytes says to cut; about
    one in ``mean``, a power of two."""
    h = _GEAR[data]
    for step in (1, 2, 4):
        longer = h.copy()
        longer[step:] += h[:-step] << np.uint32(step)
        h = longer
    return np.flatnonzero(h >> np.uint32(33 - mean.bit_length()) == 0) + 1


def repaired_bounds(data: np.ndarray, ends: np.ndarray, mean: int = CHUNK_BYTES) -> np.ndarray:
    """Bounds of the pieces to encode: texts' ends, and on either side of each
    cut the nearest point at which the encoding of a whole text breaks."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[1:-1] = space[1:] & ~space[:-1] & (data[:-1] < 128) & (data[:-1] > 32)
    breaks[ends] = breaks[0] = True
    points = np.flatnonzero(breaks)
    following = np.cumsum(breaks) - breaks  # the number of points before each position
    at = following[content_cuts(data, mean)]
    chosen = np.zeros(len(data) + 1, dtype=bool)
    chosen[points[at]] = chosen[points[np.maximum(at - 1, 0)]] = True
    chosen[ends] = chosen[0] = True
    return np.flatnonzero(chosen)


def byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """The number of bytes that each id stands for: byte-level vocabularies
    write a token with one character per byte."""
    sizes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, at in tokenizer.get_vocab().items():
        sizes[at] = len(token)
    return sizes


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per document: id, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers), ``decoded_sha256`` (of the text
    that they decode to) and, ``with_ids``, the ids themselves as bytes.

    ``definition`` is the JSON text of a byte-level BPE tokenizer without
    normalisation. A null text is an empty one, without ids. Null ids and
    repeated rows are encoded like any others; texts of any length are encoded
    whole. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(definition)
        token_bytes = byte_lengths(encoder.tokenizer)
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = whole_texts(batch.column("text"))
            ends = np.frombuffer(texts.buffers()[1], np.int32)[1 : len(texts) + 1]
            size = int(ends[-1])
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:size]
            bounds = repaired_bounds(data, ends) if size else np.array([0])
            pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), texts.buffers()[2] or pa.py_buffer(b""))
            coded = pieces.dictionary_encode()
            order = coded.indices.to_numpy(zero_copy_only=False)
            found, lengths = encoder.encode(coded.dictionary.to_pylist())
            ids, id_ends = gather(found, lengths, order)
            # Pieces are whole characters, so their texts in a row are the text of their ids in a row.
            plain = np.frombuffer(encoder.tokenizer.decode(found.tolist(), skip_special_tokens=False).encode(), np.uint8)
            sizes = np.diff(np.append(0, np.cumsum(token_bytes[found]))[np.append(0, np.cumsum(lengths))])
            out, out_ends = gather(plain, sizes, order)
            out_ends = np.append(0, out_ends)
            last = np.searchsorted(bounds, ends)
            first = np.append(0, last[:-1])
            id_ends = np.append(0, id_ends)
            own = [ids[id_ends[a] : id_ends[b]].tobytes() for a, b in zip(first, last, strict=True)]
            rows = {
                "id": batch.column("id"),
                "n_tokens": pa.array([len(x) // 4 for x in own], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in own],
                "decoded_sha256": [hashlib.sha256(out[out_ends[a] : out_ends[b]]).hexdigest() for a, b in zip(first, last, strict=True)],
            }
            yield pa.RecordBatch.from_pydict(rows | ({"ids": pa.array(own, pa.binary())} if with_ids else {}))

    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte-pair encoding of every document, as counts and digests."""
    return encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), with_ids=False)
