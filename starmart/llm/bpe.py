"""Byte-level BPE with a published vocabulary: encode texts to token ids and decode them.

A text is split by the vocabulary's pattern and every piece is merged on its
own. A segment tree over the byte positions of a piece keeps, for each live
position, the rank of the pair that starts there; its root is the leftmost
pair of lowest rank. A merge changes two leaves and removes one, each in a
logarithmic number of steps. Pieces of similar length are merged together,
one merge of each piece per step, so the tree updates run as array operations.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import text_slices, texts

# Split pattern published with the vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
NONE = int(np.iinfo(np.int64).max)
# From this length on a piece is merged alone: too few are as long to share array operations.
LONG_PIECE = 512
# Pieces remembered by a task, and tree cells and ids handled at a time: bounds on memory only.
# The trees of one step fit in a core's cache.
REMEMBERED_PIECES = 400_000
TREE_CELLS = 1 << 15
DECODED_IDS = 1 << 16


class Vocabulary:
    """Bytes of every token, and for each pair of tokens the id of the token they merge to."""

    def __init__(self, rank_file: bytes):
        self.ids = {base64.b64decode(token): int(rank)
                    for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.size = max(self.ids.values()) + 1
        tokens = [b""] * self.size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_lengths = np.array([len(token) for token in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; NONE where the two tokens do not merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) >= LONG_PIECE:
                out[i] = self._merge_long(piece)
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, TREE_CELLS // width)
            for start in range(0, len(members), step):
                chosen = members[start:start + step]
                for i, ids in zip(chosen, self._merge([pieces[i] for i in chosen], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        # One more column than positions: the end of a piece, where no pair starts.
        token = np.full((count, width + 1), -1, dtype=np.int64)
        inside = np.arange(width) < lengths[:, None]
        token[:, :width][inside] = self.byte_ids[padded.reshape(count, width)[inside]]
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        # A leaf holds rank * width + position: the smallest one is the leftmost of lowest rank.
        tree = np.full((count, 2 * width), NONE, dtype=np.int64)
        row, at = np.nonzero(np.arange(width - 1) < lengths[:, None] - 1)
        rank = self.ranks(token[row, at], token[row, at + 1])
        found = rank != NONE
        tree[row[found], width + at[found]] = rank[found] * width + at[found]
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
        # Flat views: piece r has its cells from r * (width + 1) on, its tree from r * 2 * width on.
        nodes, cells, nexts, lasts = (part.reshape(-1) for part in (tree, token, after, before))
        live = np.arange(count)
        while True:
            root = nodes.take(live * 2 * width + 1)
            merging = root != NONE
            live, root = live[merging], root[merging]
            if not len(live):
                break
            rank, at = np.divmod(root, width)
            first = live * (width + 1)
            gone = nexts.take(first + at)
            following, previous = nexts.take(first + gone), lasts.take(first + at)
            cells[first + at] = rank
            cells[first + gone] = -1
            nexts[first + at] = following
            lasts[first + following] = at
            led = previous >= 0
            # The pairs that the merged token starts and ends.
            left = np.concatenate([at, previous[led]])
            right = cells.take(np.concatenate([first + following, (first + at)[led]]))
            start = np.concatenate([first, first[led]])
            rank = np.where(right >= 0, self.ranks(cells.take(start + left), np.maximum(right, 0)), NONE)
            value = np.where(rank != NONE, rank * width + left, NONE)
            leaves = np.concatenate([live, live[led], live]) * 2 * width
            self._set_leaves(nodes, width, leaves, np.concatenate([left, gone]),
                             np.concatenate([value, np.full(len(live), NONE)]))
        ids = token[token >= 0].astype("<u4").tobytes()
        ends = (4 * np.cumsum((token >= 0).sum(axis=1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one piece, with plain lists for the tree."""
        count = len(piece)
        width = 1 << (count - 1).bit_length()
        token = self.byte_ids[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        tree = [NONE] * (2 * width)

        def leaf(at: int) -> int:
            if after[at] == count:
                return NONE
            rank = self.pairs.get(token[at] * self.size + token[after[at]])
            return NONE if rank is None else rank * width + at

        for at in range(count):
            tree[width + at] = leaf(at)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone] = rank, -1
            after[at] = after[gone]
            if after[gone] < count:
                before[after[gone]] = at
            for changed in (gone, at, before[at]):
                if changed >= 0:
                    node = width + changed
                    tree[node] = NONE if changed == gone else leaf(changed)
                    while node > 1:
                        node //= 2
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in token if t >= 0], dtype="<u4").tobytes()

    @staticmethod
    def _set_leaves(nodes, width, tree, at, value) -> None:
        node = width + at
        nodes[tree + node] = value
        while width > 1:
            width //= 2
            node = node // 2
            child = tree + 2 * node
            nodes[tree + node] = np.minimum(nodes.take(child), nodes.take(child + 1))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens, gathered from one array that holds every token's bytes."""
        found = np.frombuffer(ids, dtype="<u4")
        parts = []
        for block in (found[i:i + DECODED_IDS] for i in range(0, len(found), DECODED_IDS)):
            lengths = self.token_lengths[block]
            ends = np.cumsum(lengths)
            shift = self.token_starts[block] - (ends - lengths)
            parts.append(self.token_bytes[np.arange(ends[-1]) + np.repeat(shift, lengths)].tobytes())
        return b"".join(parts)


@lru_cache(maxsize=2)
def load_vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


class Encoder:
    """Encodes texts piece by piece and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, batch: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in batch]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        fresh = list(set().union(*pieces).difference(self.known))
        encoded = self.vocabulary.encode_pieces([piece.encode() for piece in fresh])
        self.known.update(zip(fresh, encoded))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]


def encode_documents(docs: DataFrame, rank_file_path: str, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",), with_ids: bool = True) -> DataFrame:
    """Columns ``keep`` plus the encoding of each whole text.

    ``token_ids`` array<int> (left out unless ``with_ids``), ``n_tokens``,
    ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers and
    ``decoded_sha256`` over the bytes the ids decode to. A null text counts as
    empty and has no tokens. ``rank_file_path`` is read where this is called.
    """
    with open(rank_file_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*keep, F.col(text_col).alias("_text"))
    fields = "token_ids array<int>, " if with_ids else ""
    schema = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(shared.value)
        encoder = Encoder(vocabulary)
        for part in text_slices(batches, "_text"):
            encoded = encoder.encode(texts(part, "_text"))
            columns = [part.column(i) for i in range(len(keep))]
            if with_ids:
                values = np.frombuffer(b"".join(encoded), dtype="<i4")
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
            columns += [
                pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                pa.array([hashlib.sha256(vocabulary.decode(ids)).hexdigest() for ids in encoded]),
            ]
            names = [*keep, *(["token_ids"] if with_ids else []),
                     "n_tokens", "ids_sha256", "decoded_sha256"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return kept.mapInArrow(
        encode, f"{schema}{fields}n_tokens bigint, ids_sha256 string, decoded_sha256 string")
