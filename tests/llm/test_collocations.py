"""Collocations against plain counting.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from pricelens.llm import collocations


def plain(rows, least, containment, k):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if a < least or len(words) < 2:
            continue
        scores = []
        for cut in range(1, len(words)):
            l, r = counts[(lang, *words[:cut])], counts[(lang, *words[cut:])]
            scores.append((2_000_000 * a // (l + r), cut, l, r))
        score, _, l, r = min(scores)
        found[(lang, *words)] = (a, l, r, score)
    dropped = {
        (lang, *words[i : i + size])
        for (lang, *words), (a, *_) in found.items() for size in range(2, len(words)) for i in range(len(words) - size + 1)
        if 100 * a >= containment * found[(lang, *words[i : i + size])][0]
    }
    result = []
    for name in sorted(totals):
        best = [(-score, -a, " ".join(w).encode(), l, r) for (lang, *w), (a, l, r, score) in found.items()
                if lang == name and (lang, *w) not in dropped]
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:k], 1):
            result.append((name, rank, phrase.decode(), -a, l, r, totals[name], -score))
    return result


def made_up_texts():
    draw = random.Random(3)
    common = ["the", "of", "New", "York", "ÉTÉ", "x\x00y", "über", "a-b", "\xa0", "10"]
    rows = [("en", None), (None, ""), ("de", " .,\n\t"), (None, "new york, new york new york"), ("xx", "alone")]
    for i in range(400):
        words = [draw.choice(common) if draw.random() < 0.8 else "w%d" % draw.randrange(500) for _ in range(draw.randrange(60))]
        text = "".join(w + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", "; "]) for w in words)
        rows.append((draw.choice(["en", "en", "de", None, "und"]), text + "bon jour le monde"))
    return rows + [("en", "san serif type face " * 3000), rows[10], rows[10]]


@pytest.mark.parametrize("held", [1 << 22, 500])
def test_phrases_equal_those_of_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "PART", 1 << 14)
    rows = made_up_texts()
    documents = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "'x' as w1", "2 as words")
    found = collocations.mine_collocations(documents, least=5, containment=80, k=150).collect()
    assert sorted(map(tuple, found)) == plain(rows, 5, 80, 150)


def test_no_rows(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("least", [1, 30, 255, 256, 1000])
def test_counts_take_four_bytes_a_phrase_and_mark_every_frequent_one(least):
    draw = np.random.default_rng(5)
    phrases = draw.integers(0, 2**64, 3000, np.uint64)
    times = np.r_[least, least - 1, least // 2 + 1, draw.integers(0, 4, 2997)]
    tasks = [np.repeat(phrases, times // 2), np.repeat(phrases, times - times // 2)]
    packed = [collocations._packed_counts(task, least) for task in tasks]
    assert sum(map(len, (c for p in packed for c in p["counts"]))) <= 4 * sum(len(np.unique(task)) for task in tasks)

    rows = pa.table({"region": np.concatenate([p["region"] for p in packed]), "counts": [c for p in packed for c in p["counts"]]})
    marked = set()
    for region in set(rows.column("region").to_pylist()):
        found = collocations._marked(rows.filter(pa.compute.equal(rows.column("region"), region)), least)
        for bits in found.column("bits").to_pylist():
            marks = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
            marked |= {region * collocations.REGION + int(mark) for mark in marks}
    frequent = {int(p) % collocations.MARKS for p, n in zip(phrases, times) if n >= least}
    assert frequent <= marked
    if least <= 255:
        assert frequent == marked
