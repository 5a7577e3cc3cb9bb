"""Encode texts with a published byte-level BPE tokenizer, each shared chunk once.

A rolling hash of the last bytes decides where a text is cut, so passages that
documents share fall into the same chunks wherever they stand. A task encodes a
chunk when it first meets it and remembers the ids. Near a cut the ids can differ
from those of the whole text, so every join is encoded again, from the last place
before the cut to the first one after it where both encodings must agree: the
tokenizer never puts a visible character and a space behind it into one token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmart.llm.arrow import text_slices, utf8_texts

# Bytes that the rolling hash covers, and one cut in so many places.
HASH_BYTES = 32
CHUNK_BYTES = 1024
# Bytes that a task remembers, about, and what an entry takes besides its text: a bound on memory only.
REMEMBERED_BYTES = 192 << 20
ENTRY_BYTES = 200

_BYTE_HASHES = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], dtype=np.uint32)
_first_agreed = re.compile(rb"(?<=[!-~])(?=[ \n])").search
# White space with the visible run behind it. Python also counts four control characters as space.
_spans = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+").findall
_last_agreed = re.compile(rb".*(?<=[!-~])(?=[ \n])", re.S).match


def cut_chunks(text: bytes) -> list[bytes]:
    """The chunks of a text, in order. Characters stay whole."""
    data = np.frombuffer(text, np.uint8)
    rolled, span = _BYTE_HASHES[data], 1
    while span < HASH_BYTES and len(data) > span:
        rolled[span:] += rolled[:-span] << np.uint32(span)
        span *= 2
    cuts = np.flatnonzero(rolled < np.uint32((1 << 32) // CHUNK_BYTES)) + 1
    cuts = cuts[cuts < len(data)]
    while (inside := data[cuts] >> 6 == 2).any():
        cuts = cuts + inside
        cuts = cuts[cuts < len(data)]
    ends = [0, *np.unique(cuts).tolist(), len(data)]
    return [text[start:end] for start, end in zip(ends, ends[1:])]


@dataclass
class _Chunk:
    """Text before the first and from the last place where encodings agree, and the ids between."""

    head: bytes
    ids: bytes
    tail: bytes


class ChunkEncoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The vocabulary spells bytes as characters; texts that hold every byte of UTF-8 show which.
        byte_of = {}
        for code in [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0x10000, 0x110000, 0x8000)]:
            spelled = "".join(s for s, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code)))
            byte_of.update(zip(spelled, chr(code).encode()))
        added = {number: token.content.encode() for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        vocabulary = {number: token for token, number in self.tokenizer.get_vocab().items()}
        # Bytes that no text holds have no spelling, and their tokens never occur.
        self.token_bytes = [added.get(i) or bytes(byte_of.get(c, 0) for c in vocabulary.get(i, ""))
                            for i in range(max(vocabulary) + 1)]
        self.token_lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self.numerals = [str(i) for i in range(len(self.token_bytes))]
        self.spans: dict[str, bytes] = {}
        self.chunks: dict[bytes, _Chunk | None] = {}
        self.joins: dict[bytes, bytes] = {b"": b""}
        self.remembered = 0

    def _encode(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part. No token crosses from one span to the next, so new spans alone meet the tokenizer."""
        spans = [_spans(part.decode()) for part in parts]
        fresh = list(set().union(*spans).difference(self.spans))
        for span, encoding in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            self.spans[span] = np.array(encoding.ids, "<u4").tobytes()
        self.remembered += sum(map(len, fresh)) + ENTRY_BYTES * len(fresh)
        return [b"".join(map(self.spans.__getitem__, found)) for found in spans]

    def _chunk(self, data: bytes, ids: bytes) -> _Chunk | None:
        """None if the chunk has no place where encodings agree."""
        found = _first_agreed(data)
        if found is None:
            return None
        first, last = found.start(), _last_agreed(data).end()
        ends = np.cumsum(self.token_lengths[np.frombuffer(ids, "<u4")])
        start, end = np.searchsorted(ends, [first, last], side="right").tolist()
        return _Chunk(data[:first], ids[4 * start:4 * end], data[last:])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if self.remembered > REMEMBERED_BYTES:
            self.spans, self.chunks, self.joins, self.remembered = {}, {}, {b"": b""}, 0
        cut = [cut_chunks(text) for text in texts]
        fresh = list(set().union(*cut).difference(self.chunks))
        self.chunks.update(zip(fresh, map(self._chunk, fresh, self._encode(fresh))))
        # Each text as joins and the ids of chunks between them, in turns.
        plans = []
        for chunks in cut:
            plan, waiting = [], []
            for data in chunks:
                chunk = self.chunks[data]
                if chunk is None:
                    waiting.append(data)
                else:
                    plan += [b"".join([*waiting, chunk.head]), chunk.ids]
                    waiting = [chunk.tail]
            plans.append([*plan, b"".join(waiting)])
        joins = list(set().union(*(plan[::2] for plan in plans)).difference(self.joins))
        self.joins.update(zip(joins, self._encode(joins)))
        self.remembered += sum(len(part) + ENTRY_BYTES for part in [*fresh, *joins])
        for plan in plans:
            plan[::2] = map(self.joins.__getitem__, plan[::2])
        return list(map(b"".join, plans))

    def decode(self, ids: bytes) -> bytes:
        """The text of the ids in UTF-8; bytes that form no character are replaced."""
        found = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return found.decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode_by_chunks(docs: DataFrame, tokenizer_path: str, text_col: str = "text", id_col: str = "doc_id",
                     with_ids: bool = True) -> DataFrame:
    """One row per document: its id, ``token_ids`` array<int> (left out unless ``with_ids``), ``n_tokens``,
    ``ids_sha256`` over the decimal ids joined by commas, and ``decoded_sha256`` over the text they decode to.

    Ids are those that the tokenizer file gives the whole text; the strings of its
    special tokens become these tokens. A null text counts as empty and has no
    tokens. ``tokenizer_path`` is read where this is called.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = "token_ids array<int>, " if with_ids else ""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(shared.value)
        for part in text_slices(batches, "_text"):
            encoded = encoder.encode(utf8_texts(part, "_text"))
            listed = [np.frombuffer(ids, "<u4") for ids in encoded]
            numerals = [",".join(map(encoder.numerals.__getitem__, ids.tolist())).encode() for ids in listed]
            columns = [part["_id"], *([pa.array(listed, pa.list_(pa.int32()))] if with_ids else []),
                       pa.array([len(ids) for ids in listed], pa.int64()),
                       pa.array([hashlib.sha256(text).hexdigest() for text in numerals]),
                       pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in encoded])]
            yield pa.RecordBatch.from_arrays(
                columns, names=[id_col, *(["token_ids"] if with_ids else []), "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {fields}n_tokens bigint, "
                "ids_sha256 string, decoded_sha256 string")
