"""The search for test items against plain comparison.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from pricelens.llm import decontamination
from pricelens.llm.decontamination import find_test_items


def words_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)]


def plain(documents, items):
    result = []
    for doc_id, text in documents:
        places = words_of(text)
        words, hit, found = [w for w, *_ in places], set(), set()
        for item_id, item in items:
            wanted = [w for w, *_ in words_of(item)]
            size = min(10, len(wanted))
            for i in range(len(wanted) - size + 1 if wanted else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == wanted[i : i + size]:
                        hit.update(range(at, at + size))
                        found |= {str(item_id)} - {"None"}
        passages = [
            (places[a][1], places[next(b for b in range(a, len(words) + 1) if b not in hit) - 1][2])
            for a in sorted(hit) if a - 1 not in hit
        ]
        result.append(str((doc_id, len(words), len(hit), sorted(found), passages)))
    return sorted(result)


def made_up_rows():
    draw = random.Random(9)
    word = lambda: draw.choice(["Über", "naïve", "été", "x1", "日本", "the", "of", "a"]) if draw.random() < 0.7 else "w%d" % draw.randrange(40)
    items = [(i, " ".join(word() for _ in range(draw.randrange(8, 30)))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "?!"), (23, "Paris, 1889"), (23, "two names"), (None, "no id at all"), items[0], (110, items[1][1])]
    documents = [(0, None), (1, ""), (2, " ,. "), (3, "PARIS (1889) paris 1889"), (4, "has no id at all, 2 two names."), (5, "1889")]
    for i in range(6, 60):
        parts = [word() for _ in range(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            quoted = draw.choice(items)[1] or ""
            parts.append(draw.choice([quoted, quoted.upper(), re.sub(" ", " - ", quoted), quoted[5:], quoted * 2]))
            parts += [word() for _ in range(draw.randrange(3))]
        documents.append((i, draw.choice([" ", ", ", "\n"]).join(parts)))
    return documents + [documents[9], (None, items[3][1]), (99, "filler " * 20_000 + items[2][1])], items


@pytest.mark.parametrize("letters", [8_000_000, 3000])
def test_passages_equal_those_of_plain_comparison(spark, monkeypatch, letters):
    monkeypatch.setattr(decontamination, "LETTERS", letters)
    documents, items = made_up_rows()
    found = find_test_items(
        spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as hits", "2 as item_id"),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as window"),
    )
    rows = [str((r.doc_id, r.n_words, r.n_hit, r.item_ids, [tuple(p) for p in r.passages])) for r in found.collect()]
    assert sorted(rows) == plain(documents, items)


def test_no_items_and_no_documents(spark):
    items, documents = "item_id long, text string", "doc_id long, text string"
    one = spark.createDataFrame([(1, "a few words")], documents)
    assert find_test_items(spark.createDataFrame([], documents), spark.createDataFrame([], items)).collect() == []
    assert [tuple(r) for r in find_test_items(one, spark.createDataFrame([], items)).collect()] == [(1, 3, 0, [], [])]
