"""Quality rules for documents from how a public tokenizer splits them.

Ordinary text of a language has a typical number of characters per token, few
tokens that stand for single bytes, and varied tokens.  Since the figures change
with the length of a text, their bands come from all documents of a language and
of similar length.  A document outside one of its bands is rejected, and so is
one that fails a basic rule: too few words, or too many words in repeated
five-word windows.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import map_batches, stored, texts_of
from .words import window_hashes, word_hashes

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CACHE = 800_000  # words whose token ids a worker keeps
# How many times the distance from the median to the 84th percentile a figure may lie from the median.  Junk has fewer
# characters per token and less varied tokens, so it hardly moves that distance.
REACH = 3.5
FEW = 5  # with so many documents of a language and length, that distance counts twice, as it is uncertain
FIGURES = ("chars_per_token", "byte_share", "token_variety")
FLOOR = {"chars_per_token": 0.03, "byte_share": 0.01, "token_variety": 0.01}  # least such distance
RARE = 2.5  # byte tokens that the distance allows for in any text: a single emoji takes up to four


class Fertility(dict):
    """Token ids of words by a ``sentencepiece`` model, each encoded once."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = np.array(self.model.encode(word.decode(), num_threads=1), "<i4").tobytes()
        return ids

    def measure(self, words: list[bytes], word_chars: int) -> tuple[float, float, float] | tuple[None, None, None]:
        """Characters per token, share of byte tokens, and entropy as a share of its largest value."""
        if len(self) > CACHE:
            self.clear()
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")
        if not len(ids):
            return None, None, None
        counts = np.unique(ids, return_counts=True)[1] / len(ids)
        entropy = -float(counts @ np.log2(counts)) / np.log2(len(ids)) if len(ids) > 1 else 1.0
        return word_chars / len(ids), float(self.is_byte[ids].mean()), entropy


@cache
def fertility(path: str) -> Fertility:
    """The tokenizer of a model file, loaded once per worker."""
    return Fertility(path)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that the text has twice or more."""
    windows = window_hashes(word_hashes(words), width)
    if len(windows) < 2:
        return 0
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[at] > 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def measure_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """The columns of ``documents`` (``doc_id, text, lang`` are used) as ``row``, with the counts and
    tokenizer figures of each text; see ``apply_quality_rules``."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def build(batch):
        tokenizer, rows = fertility(path), []
        for text in texts_of(batch):
            words = text.encode().split()
            chars = len(text) - sum(map(text.count, WHITE))
            lines = [line for line in text.split("\n") if line.strip(WHITE)]
            rows.append((
                len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(words), *tokenizer.measure(words, chars),
            ))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *FIGURES)
        return {"doc_id": batch.column("doc_id"), "lang": batch.column("lang")} | dict(zip(names, zip(*rows)))

    return map_batches(
        documents.select("doc_id", "lang", "text"), build,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, chars_per_token double, byte_share double, token_variety double",
    )


def _bands(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted figures per language and length class."""
    spread = [F.percentile_approx(name, [0.5, 0.84], 2000).alias(name) for name in FIGURES]
    bands = measured.where("not base_failed").groupBy("lang", "length_class").agg(F.count("*").alias("n"), *spread)
    ends = []
    for name in FIGURES:
        middle, high = F.col(name)[0], F.col(name)[1]
        least = F.lit(FLOOR[name])
        if name == "byte_share":
            least = F.greatest(least, RARE / F.pow(F.lit(2.0), F.col("length_class") / 2))
        reach = REACH * (1 + FEW / F.col("n")) * F.greatest(high - middle, least)
        ends += [(middle - reach).alias(f"{name}_low"), (middle + reach).alias(f"{name}_high")]
    return bands.select("lang", "length_class", *ends)


def apply_quality_rules(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Counts, tokenizer figures and the verdict ``kept`` for each row of ``documents``.

    Uses ``doc_id``, ``text`` and ``lang``; ``model`` is a ``sentencepiece`` file
    that every executor can open, by default ``piece_bpe_32k.model`` in the folder
    TOKENIZER_DIR.  Words are runs of anything but ASCII white space.  A null
    text has none and fails.  Documents without a language form one of their own.
    """
    failed = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"
    # Two classes for each doubling of the number of tokens.
    length_class = F.floor(2 * F.log2(F.col("word_chars") / F.col("chars_per_token")) + 1e-9)
    measured = stored(
        measure_documents(documents, model).withColumn("base_failed", F.expr(failed))
        .withColumn("lang", F.coalesce("lang", F.lit(""))).withColumn("length_class", length_class),
        "fertility",
    )
    within = F.lit(True)
    for name in FIGURES:
        within &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    bands = broadcast_if_small(stored(_bands(measured), "fertility-bands"))
    return (
        measured.join(bands, ["lang", "length_class"], "left")
        .withColumn("kept", ~F.col("base_failed") & within)
        .select(*measured.drop("length_class").columns, "kept")
    )
