"""Byte-level BPE encoding and decoding of documents.

Each piece of text (a word with its space, a number, punctuation) starts as
single bytes.  A segment tree over its byte positions keeps the smallest merge
rank of two neighbours and, among equals, the leftmost.  The root names the next
merge.  A merge changes three leaves and the nodes above them.  Many pieces
are merged side by side, one row of NumPy arrays each.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .batches import map_batches, texts_of

# The pattern that splits a text into pieces for this vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No piece crosses the place before such a space, so texts are cut there first.
CUT = re.compile(r"(?<=\S) (?=\S)")
CACHE = 600_000  # stretches of text whose ids a worker keeps
CELLS = 1 << 19  # leaves of the trees that are merged side by side
SIZE = 1 << 20  # bytes of texts or ids that are worked on at a time
NONE = np.iinfo(np.int64).max

ENCODED = "doc_id long, ids array<int>"
DECODED = "doc_id long, n_tokens long, ids_text string, decoded binary"


class ByteBPE:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        pairs = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            for at in range(1, len(token)):
                left, right = self.ranks.get(token[:at]), self.ranks.get(token[at:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern = regex.compile(PIECES)
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two neighbours would merge into, or NONE."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """The ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        for row, piece in enumerate(pieces):
            ids[row, : len(piece)] = self.byte_ids[np.frombuffer(piece, np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, np.int64)
        rank = self._rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(rank < NONE, rank * width + np.arange(width), NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            root = tree[rows, 1]
            at, new = root % width, root // width
            gone = after[rows, at]
            right = after[rows, gone]
            left = before[rows, at]
            right = np.minimum(right, width)
            ids[rows, at] = new
            ids[rows, gone] = -1
            after[rows, at] = right
            before[rows, right] = at
            # The merged token has new neighbours on both sides, and one leaf is gone.
            with_right = self._rank(new, ids[rows, right])
            with_left = self._rank(ids[rows, left], new)
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = np.where(with_right < NONE, with_right * width + at, NONE)
            has_left = left < width
            tree[rows[has_left], width + left[has_left]] = np.where(
                with_left < NONE, with_left * width + left, NONE
            )[has_left]
            nodes = width + np.stack([np.where(has_left, left, at), at, gone])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < NONE]
        return [row[row >= 0] for row in ids]

    def encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        found, widths = {}, {}
        for piece in pieces:
            if piece in self.ranks:
                found[piece] = np.uint32(self.ranks[piece]).tobytes()
            else:
                widths.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, group in widths.items():
            step = max(1, CELLS // width)
            for at in range(0, len(group), step):
                some = group[at : at + step]
                found.update((p, ids.astype("<u4").tobytes()) for p, ids in zip(some, self._merge(some, width)))
        return found

    def _learn(self, known: dict[str, bytes], stretches: set[str], before: str) -> None:
        new = [s for s in stretches if s not in known]
        split = [[p.encode() for p in self.pattern.findall(before + s)] for s in new]
        ids = self.encode_pieces({piece for pieces in split for piece in pieces})
        known.update((s, b"".join(map(ids.__getitem__, pieces))) for s, pieces in zip(new, split))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.first) + len(self.later) > CACHE:
            self.first.clear()
            self.later.clear()
        cut = [CUT.split(text) for text in texts]
        self._learn(self.first, {stretches[0] for stretches in cut}, "")
        self._learn(self.later, {s for stretches in cut for s in stretches[1:]}, " ")
        return [
            np.frombuffer(self.first[c[0]] + b"".join(map(self.later.__getitem__, c[1:])), "<u4") for c in cut
        ]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@cache
def codec(path: str) -> ByteBPE:
    """The codec of a rank file, loaded once per worker."""
    return ByteBPE(path)


@cache
def decimals(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def _path(ranks: str | None) -> str:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoded(path: str, batch: pa.RecordBatch) -> dict:
    ids = codec(path).encode(texts_of(batch))
    ends = np.cumsum([0, *map(len, ids)])
    flat = pa.array(np.concatenate(ids).view(np.int32))
    return {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)}


def _decoded(path: str, batch: pa.RecordBatch) -> dict:
    bpe = codec(path)
    numbers = decimals(len(bpe.tokens))
    rows = [row.values.to_numpy().tolist() if row.is_valid else [] for row in batch.column("ids")]
    return {
        "doc_id": batch.column("doc_id"),
        "n_tokens": [len(row) for row in rows],
        "ids_text": [" ".join(map(numbers.__getitem__, row)) for row in rows],
        "decoded": [bpe.decode(row) for row in rows],
    }


def encode_documents(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, ids`` for each row of ``documents`` (``doc_id, text``): the text's token ids.

    ``ranks`` is a rank file that every executor can open, by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.  There are no special
    tokens; their strings are ordinary text.  A null text has no ids.
    """
    path = _path(ranks)
    return map_batches(documents.select("doc_id", "text"), lambda batch: _encoded(path, batch), ENCODED, SIZE)


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_text, decoded`` for each row of ``encoded`` (``doc_id, ids``).

    ``decoded`` holds the text's UTF-8 bytes, ``ids_text`` the decimal ids
    joined by a space.  Null ids count as none.
    """
    path = _path(ranks)
    return map_batches(encoded.select("doc_id", "ids"), lambda batch: _decoded(path, batch), DECODED, SIZE)


def encode_and_decode(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """What ``decode_documents`` returns for the ids of ``encode_documents``, in one pass.

    The ids don't leave the Python worker in between, so each task needs one worker, not two.
    """
    path = _path(ranks)

    def build(batch):
        return _decoded(path, pa.RecordBatch.from_pydict(_encoded(path, batch)))

    return map_batches(documents.select("doc_id", "text"), build, DECODED, SIZE)
