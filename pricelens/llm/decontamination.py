"""Find passages of test questions and answers in documents.

An Aho-Corasick automaton holds every run of ten words of the test items, in
lower case and without punctuation.  It reads each document once, in the same
form, and reports all runs that occur.  Their places are mapped back to the
original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_batches, stored

WINDOW = 10  # words
LETTERS = 8_000_000  # of all windows in one automaton, which takes about 45 bytes for each
PART = 8 << 20  # bytes of text that are searched at a time

# Letters, digits and everything beyond ASCII are parts of words.
_FORM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

_HITS = "array<struct<item_id: string, first_word: int, end_word: int>>"


def _windows(data: bytes) -> set[bytes]:
    """The runs of WINDOW words of an item, or all its words if there are fewer, with a space at both ends."""
    words = data.translate(_FORM).split()
    return {b" %s " % b" ".join(words[i : i + WINDOW]) for i in range(max(1, len(words) - WINDOW + 1)) if words}


def _blocks(items: DataFrame):
    """The items' windows, with the item's id, in parts that fit one automaton; and whether a part is the last."""

    def cut(batch):
        pairs = [
            (item, window)
            for item, data in zip(batch.column("item_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist())
            for window in _windows(data or b"")
        ]
        return {"item_id": [item for item, _ in pairs], "window": [window for _, window in pairs]}

    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = stored(map_batches(items, cut, "item_id string, window binary").distinct(), "test-windows")
    letters = windows.agg(F.coalesce(F.sum(F.length("window")), F.lit(0))).first()[0]
    n_blocks = 1 + letters // LETTERS
    for block in range(n_blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(n_blocks)) == block).collect()
        yield [(bytes(row.window), row.item_id) for row in rows], block == n_blocks - 1


class _Search:
    """Finds the windows of some test items; built once per Python worker."""

    def __init__(self, windows: list[tuple[bytes, str | None]]):
        self.automaton = ahocorasick.Automaton()
        for window, item in windows:
            window = window.decode("latin-1")  # a character for each byte
            known = self.automaton.get(window, None)
            if known is None:
                self.automaton.add_word(window, (window.count(" ") - 1, [item]))
            else:
                known[1].append(item)
        if windows:
            self.automaton.make_automaton()

    def find(self, data: bytes) -> list[tuple[str | None, int, int]]:
        """The item, first word and end of each window that occurs; neighbouring windows of an item are joined."""
        if not len(self.automaton):
            return []
        text = f" {b' '.join(data.translate(_FORM).split()).decode('latin-1')} "
        spaces, runs, hits = None, {}, []
        for place, (size, items) in self.automaton.iter(text):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
            end = int(np.searchsorted(spaces, place))
            for item in items:
                run = runs.get(item)
                if run is not None and end - size <= run[1]:
                    run[1] = end
                else:
                    if run is not None:
                        hits.append((item, *run))
                    runs[item] = [end - size, end]
        return hits + [(item, *run) for item, run in runs.items()]


@lru_cache(1)
def _search(shared) -> _Search:
    return _Search(shared.value)


def _word_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, in code points."""
    inside = np.frombuffer(b" " + data.translate(_FORM) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.r_[0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)]
    return characters[edges[::2]], characters[edges[1::2]]


def find_test_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, passages`` for each row of ``documents`` (``doc_id, text``).

    ``items`` has ``item_id`` and ``text``.  A word is hit when it lies in a run of
    ten words that also stands in an item; an item of fewer words must occur
    whole.  ``item_ids`` are those of the items found, as sorted strings, each
    once.  ``passages`` are the stretches of hit words, as start and end in code
    points of the original text.

    A null text has no words.  An item without an id marks words but isn't
    listed, and items with one id count as one.  Further columns are ignored.
    Test sets too large for one automaton are searched part by part.
    """
    found = documents.select("doc_id", "text", F.array().cast(_HITS).alias("hits"))
    context = documents.sparkSession.sparkContext
    for windows, is_last in _blocks(items):
        shared = context.broadcast(windows)

        def search(batch, shared=shared):
            finder = _search(shared)
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            hits = [
                known + [{"item_id": i, "first_word": a, "end_word": b} for i, a, b in finder.find(data or b"")]
                for known, data in zip(batch.column("hits").to_pylist(), texts)
            ]
            return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "hits": hits}

        if not is_last:
            found = stored(map_batches(found, search, f"doc_id long, text string, hits {_HITS}", PART), "searched-documents")

    def report(batch):
        columns = search(batch)
        result = {"doc_id": columns["doc_id"], "n_words": [], "n_hit": [], "item_ids": [], "passages": []}
        for data, hits in zip(columns["text"].cast(pa.binary()).to_pylist(), columns["hits"]):
            data = data or b""
            words = len(data.translate(_FORM).split())
            passages, n_hit = [], 0
            if hits:
                change = np.zeros(words + 1, np.int64)
                np.add.at(change, [hit["first_word"] for hit in hits], 1)
                np.add.at(change, [hit["end_word"] for hit in hits], -1)
                hit_words = np.r_[False, np.cumsum(change) > 0]
                edges = np.flatnonzero(hit_words[1:] != hit_words[:-1])
                starts, ends = _word_places(data)
                passages = [{"start": starts[a], "end": ends[b - 1]} for a, b in zip(edges[::2], edges[1::2])]
                n_hit = int(hit_words.sum())
            result["n_words"].append(words)
            result["n_hit"].append(n_hit)
            result["item_ids"].append(sorted({hit["item_id"] for hit in hits} - {None}))
            result["passages"].append(passages)
        return result

    schema = "doc_id long, n_words long, n_hit long, item_ids array<string>, passages array<struct<start: long, end: long>>"
    return map_batches(found, report, schema, PART)
