"""Phrases whose words stand together much more often than their parts do apart.

Each word opens a window: the word and up to three that follow it in the same
piece of text.  Only these longest windows are counted, filled up where the
piece ends; a rollup over their columns then gives the counts of all shorter
phrases, since every phrase is the beginning of the windows at its places.

A window may also end early, where its words are too rare together: no phrase
with a rare word, pair or triple in it can be frequent.  Words are therefore
counted first, by hash, then pairs of frequent words and triples of frequent
pairs, and the frequent ones are marked in a filter of fixed size.  Several may
share a mark; that makes a few windows longer than needed and changes no result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import map_tasks, stored
from .words import window_hashes, word_hashes

WORDS = ["w1", "w2", "w3", "w4"]
SCALE = 2_000_000  # a phrase whose parts never stand apart scores half of this
MARKS = 1 << 27  # of the filter for frequent words, pairs and triples: 16 MB
REGION = 1 << 16  # marks that are counted together
PART = 4 << 20  # bytes of text that are split at a time
HELD = 1 << 20  # words that a task counts together

# A-Z become a-z; marks that end a piece of text become full stops.
_FORM = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


class _Numbers(dict):
    """Numbers words as they appear; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(parts):
    """The words of a task, many at a time: their vocabulary and, per language, the texts as word numbers."""
    words, texts, held = _Numbers(), defaultdict(list), 0
    for part in parts:
        by_lang = defaultdict(list)
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
            by_lang[lang].append(text or b"")
        for lang, some in by_lang.items():
            split = b".".join(some).translate(_FORM).replace(b".", b" . ").split()
            texts[lang].append(np.fromiter(map(words.__getitem__, split), np.int64, len(split)))
            texts[lang].append(np.zeros(len(WORDS), np.int64))
            held += len(split)
        if held >= HELD:
            yield list(words), {lang: np.concatenate(some) for lang, some in texts.items()}
            words, texts, held = _Numbers(), defaultdict(list), 0
    yield list(words), {lang: np.concatenate(some) for lang, some in texts.items()}


def _possible(hashes: np.ndarray, text: np.ndarray, size: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``size`` words from each place on, and whether they are of one piece with no rare phrase inside."""
    if size == 1:
        inside = text > 0
    else:
        shorter = _frequent(hashes, text, size - 1, marks)
        inside = shorter[:-1] & shorter[1:]
    return window_hashes(hashes[text], size), inside


def _frequent(hashes: np.ndarray, text: np.ndarray, size: int, marks: np.ndarray) -> np.ndarray:
    """Whether the ``size`` words from each place on are marked as a frequent phrase."""
    found, inside = _possible(hashes, text, size, marks)
    at = (found & np.uint64(MARKS - 1)).astype(np.int64)
    return inside & (marks[at >> 3] >> (at & 7) & 1 > 0)


def _packed_counts(phrases: np.ndarray, least: int) -> dict:
    """How often each phrase occurs, in four bytes each: a binary for every region of the filter.

    A phrase is known by its mark and eight more bits of its hash, its count by
    a share of ``least``, rounded up, so that the sum is never too low.
    """
    keys = (phrases & np.uint64(MARKS - 1)) << np.uint64(8) | (phrases >> np.uint64(MARKS.bit_length() - 1)) & np.uint64(255)
    keys, counts = np.unique(keys, return_counts=True)
    shares = -(-np.minimum(counts, least) // _unit(least))
    packed = ((keys & np.uint64(0xFFFFFF)) << np.uint64(8) | shares.astype(np.uint64)).astype("<u4")
    regions = (keys >> np.uint64(24)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, regions[1:] != regions[:-1]][: len(regions)])
    return {
        "region": regions[starts],
        "counts": [packed[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(packed)])],
    }


def _unit(least: int) -> int:
    return max(1, -(-least // 255))


def _marked(group: pa.Table, least: int) -> pa.Table:
    """The marks of a region whose phrases occur at least ``least`` times."""
    packed = np.sort(np.frombuffer(b"".join(group.column("counts").to_pylist()), "<u4"))
    phrases = packed >> 8
    starts = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    often = np.add.reduceat(packed & 255, starts, dtype=np.int64) * _unit(least) >= least
    marks = np.zeros(REGION, np.uint8)
    marks[phrases[starts[often]] >> 8] = 1
    found = group.slice(0, int(often.any()))
    return pa.table({
        "region": found.column("region"),
        "bits": pa.array([np.packbits(marks, bitorder="little").tobytes()] * len(found), pa.binary()),
    })


def _frequent_phrases(documents: DataFrame, size: int, least: int, marks: np.ndarray) -> np.ndarray:
    """Marks for the phrases of ``size`` words that occur at least ``least`` times, whatever the language."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def count(parts):
        for words, texts in _numbered(parts):
            hashes = word_hashes(words)
            found = [np.zeros(0, np.uint64)]
            for text in texts.values():
                phrases, possible = _possible(hashes, text, size, shared.value)
                found.append(phrases[possible])
            yield _packed_counts(np.concatenate(found), least)

    counts = map_tasks(documents, count, "region long, counts binary", PART)
    regions = counts.groupBy("region").applyInArrow(lambda group: _marked(group, least), "region long, bits binary")
    found = np.zeros((MARKS // REGION, REGION // 8), np.uint8)
    for region, bits in regions.collect():  # the whole filter at most
        found[region] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def _windows(documents: DataFrame, marks: np.ndarray) -> DataFrame:
    """``lang``, the columns WORDS and ``n``: how often each longest window occurs; one that ends early has empty words."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def count(parts):
        marks = shared.value
        for words, texts in _numbered(parts):
            hashes = word_hashes(words)
            names = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
            for lang, text in texts.items():
                starts = np.flatnonzero(text)
                single, pairs, triples = (_frequent(hashes, text, size, marks) for size in (1, 2, 3))
                first, second = text[starts] * single[starts], text[starts + 1] * pairs[starts]
                third, fourth = text[starts + 2] * triples[starts], text[starts + 3] * (triples[starts] & triples[starts + 1])
                front, back = first << 32 | second, third << 32 | fourth
                order = np.lexsort((back, front))
                front, back = front[order], back[order]
                new = np.flatnonzero(np.r_[True, (front[1:] != front[:-1]) | (back[1:] != back[:-1])][: len(front)])
                numbers = [front[new] >> 32, front[new] & 0xFFFFFFFF, back[new] >> 32, back[new] & 0xFFFFFFFF]
                yield {
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(new)),
                    "n": np.diff([*new, len(front)]),
                    **{name: names.take(pa.array(some)) for name, some in zip(WORDS, numbers)},
                }

    return map_tasks(documents, count, "lang string, " + "".join(f"{w} string, " for w in WORDS) + "n long", PART)


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """``lang, words, f``: every phrase of up to four words that occurs at least ``least`` times.

    The row with null ``words`` has the number of all words of the language.
    """
    marks = np.zeros(MARKS // 8, np.uint8)
    for size in (1, 2, 3):
        marks |= _frequent_phrases(documents, size, least, marks)
    # Summed before the rollup, which makes a row of each window for every shorter phrase.
    windows = _windows(documents, marks).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    counts = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f")).where("lang is not null")
    phrase = F.array_compact(F.array(*WORDS))
    return counts.where(~F.array_contains(phrase, "") & (F.col("w1").isNull() | (F.col("f") >= least))).select(
        "lang", F.when(F.col("w1").isNotNull(), phrase).alias("words"), "f"
    )


def _text(words) -> Column:
    return F.array_join(words, " ")


def _inner_phrases(words):
    """The contiguous phrases of two words or more inside a longer one."""
    n = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), n - 1), lambda size: F.transform(
        F.sequence(F.lit(1), n - size + 1), lambda at: _text(F.slice(words, at, size)))))


def mine_collocations(documents: DataFrame, least: int = 30, containment: int = 80, k: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``k`` best phrases of two to four words per language.

    ``documents`` has ``lang`` and ``text``; further columns are ignored.  Texts
    lose the case of A-Z and are cut into pieces at ``.,;:!?`` and line ends, and
    the pieces into words at spaces and tabs.  ``a`` is how often the phrase
    occurs, ``least`` times or more.  Cut in two, its parts occur ``l`` and ``r``
    times; the cut with the lowest floor(2000000 * a / (l + r)) gives the
    ``score``, the earlier one if equal.  ``n`` counts all words of the language.
    A phrase is left out if a longer one around it occurs at least
    ``containment`` per cent as often.  Equal scores are ranked by ``a``, then by
    the phrase's bytes.

    A null text has no words, a null language is ``und``, and repeated rows
    count each time.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(phrase_counts(documents, least), "phrase-counts")
    phrases = counts.where("words is not null").withColumn("phrase", _text("words"))
    known = phrases.select("lang", "phrase", "f")
    longest = (
        phrases.where(F.size("words") > 2)
        .select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "f")
        .groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    )
    candidates = (
        phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")
        .join(longest, ["lang", "phrase"], "left")
        .where(F.col("around").isNull() | (100 * F.col("around") < containment * F.col("a")))
    )
    cuts = candidates.select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    ).select(
        "lang", "phrase", "a", "cut", _text(F.slice("words", F.lit(1), F.col("cut"))).alias("first"),
        _text(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest"),
    )
    scored = (
        cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr(f"cast(a as decimal(19, 0)) * {SCALE} div (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = counts.where("words is null").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
