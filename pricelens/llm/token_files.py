"""Token ids of documents in compressed binary shards, and back.

A shard holds blocks of 65,536 ids.  Each block is transposed into planes: the
lowest byte (or bit) of every id, then the next one, and so on.  Neighbouring
values of a plane are alike, so each plane is compressed by itself with
zstandard.  The index at the end of a shard names the place of every block and
the ids and lengths of the documents, so a reader can start at any block.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.files import filesystem
from .batches import stored

BLOCK = 65_536
END = np.uint32(1).tobytes()  # the id after each document
CACHE = 1_000_000  # words whose ids a worker keeps
NO_ID = -(2**63)  # stands for a null document id in a shard


class WordEncoder(dict):
    """Token ids of words as little-endian 32-bit integers, from a ``tokenizers`` file.

    The tokenizer drops white space and ignores case, so a text's ids are those
    of its words one after another.  Each word is encoded once and kept.
    Strings of special tokens in a text count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in (b",", b".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]  # the tokenizer parts letters and punctuation
        elif word.isalpha():  # ASCII letters only, which the tokenizer hands to its model as they are
            ids = np.array([token.id for token in self.model.tokenize(word.decode())], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHE:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().lower().split()))


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def to_planes(values: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed byte planes (or bit planes) of an array of integers."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    if bits:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1)
    else:
        planes = planes.T
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], count: int, kind: str, bits: bool = False) -> np.ndarray:
    """The array that ``to_planes`` was given: ``count`` values of NumPy type ``kind``."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(expand(plane), np.uint8) for plane in planes])
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=count).T, axis=1, bitorder="little")
    else:
        rows = np.ascontiguousarray(rows.T)
    return rows.reshape(-1).view(kind)


class ShardWriter:
    """Appends documents to a shard, block by block."""

    def __init__(self, out, bits: bool = False):
        self.out, self.bits, self.place = out, bits, 0
        self.blocks, self.waiting, self.documents = [], [], []
        self.n_waiting = self.n_tokens = 0

    def _put(self, values: np.ndarray) -> list:
        planes = to_planes(values, self.bits)
        start = self.place
        for plane in planes:
            self.out.write(plane)
            self.place += len(plane)
        return [start, len(values), [len(plane) for plane in planes]]

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.n_tokens += len(ids) // 4
        self.waiting.append(ids)
        self.n_waiting += len(ids) // 4
        if self.n_waiting >= BLOCK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, upto: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, upto, BLOCK):
            self.blocks.append(self._put(ids[at : min(at + BLOCK, upto)]))
        self.waiting, self.n_waiting = [ids[upto:].tobytes()], len(ids) - upto

    def close(self) -> None:
        if self.n_waiting:
            self._flush(self.n_waiting)
        documents = self._put(np.array(self.documents, "<i8").reshape(-1))
        index = {"blocks": self.blocks, "documents": documents, "bits": self.bits}
        footer = zstandard.compress(json.dumps(index).encode())
        self.out.write(footer + len(footer).to_bytes(8, "little"))


def read_shard(file) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids, holding one block and one document at a time."""
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "little")
    index = json.loads(zstandard.decompress(file.read_at(length, size - 8 - length)))

    def block(start, count, lengths, kind):
        data, planes = file.read_at(sum(lengths), start), []
        for n in lengths:
            planes.append(data[:n])
            data = data[n:]
        return from_planes(planes, count, kind, index["bits"])

    blocks = (block(*entry, "<u4").tobytes() for entry in index["blocks"])
    have = b""
    at = 0
    for doc_id, n_tokens in block(*index["documents"], "<i8").reshape(-1, 2).tolist():
        parts, missing = [], 4 * n_tokens
        while missing:
            if at == len(have):
                have, at = next(blocks), 0
            part = have[at : at + missing]
            parts.append(part)
            at += len(part)
            missing -= len(part)
        yield (None if doc_id == NO_ID else doc_id), b"".join(parts)


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None, bits: bool = False) -> DataFrame:
    """Encode ``documents`` (``doc_id, text``) and write shards in ascending ``doc_id`` order.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open, by
    default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.  A null text is
    empty and has only the end id.  Null ids come first; rows that share an id
    follow one another, ordered by their text.  Returns the written shards:
    ``path, start`` (ids before the shard) ``, n_documents, n_tokens``.

    A shard has a name of its own for each attempt of its task, and only those
    of successful attempts are returned, so lost executors do no harm.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_package(documents.sparkSession)
    driver_fs, path = filesystem(folder)
    driver_fs.create_dir(path, recursive=True)

    def write(batches):
        batches = (batch for batch in batches if batch.num_rows)
        first = next(batches, None)
        if first is None:
            return
        store, path = filesystem(folder)
        name = f"{uuid.uuid4().hex}.tokens"
        encoder = _encoder(tokenizer)
        with store.open_output_stream(f"{path}/{name}") as out:
            writer = ShardWriter(out, bits)
            for batch in chain([first], batches):
                _add(writer, encoder, batch)
            writer.close()
        yield pa.RecordBatch.from_pydict({
            "path": [f"{folder.rstrip('/')}/{name}"],
            "part": pa.array([_part()], pa.int32()),
            "n_documents": [len(writer.documents)],
            "n_tokens": [writer.n_tokens],
        })

    ordered = (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    )
    shards = stored(
        ordered.mapInArrow(write, "path string, part int, n_documents long, n_tokens long"), "token-shards"
    )
    # One row per shard, so this running sum doesn't grow with the documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return shards.select("path", start.alias("start"), "n_documents", "n_tokens")


def _part() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def _add(writer: ShardWriter, encoder: WordEncoder, batch: pa.RecordBatch) -> None:
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        writer.add(doc_id, encoder.encode(text.as_py() or "") + END)


def read_tokens(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``shards`` (``path, start``).

    ``start`` counts the ids of all documents before this one.  ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    ship_package(shards.sparkSession)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, place = filesystem(path)
                rows, size = [], 0
                with store.open_input_file(place) as file:
                    for doc_id, ids in read_shard(file):
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > 1 << 24:
                            yield _documents(rows)
                            rows, size = [], 0
                if rows:
                    yield _documents(rows)

    spread = shards.select("path", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
