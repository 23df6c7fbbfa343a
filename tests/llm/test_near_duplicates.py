"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pricelens.llm import near_duplicates
from pricelens.llm.components import connected_components
from pricelens.llm.near_duplicates import near_duplicate_groups


def brute_force(rows):
    """(doc_id, set size, smallest linked doc_id) of each row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        ids = [x for x in (smallest.get(g), doc_id) if x is not None]
        smallest[g] = min(ids, default=None)
    return sorted((str(d), len(s), str(smallest[g])) for (d, _), s, g in zip(rows, sets, group))


def result(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in df.collect())


def made_up_corpus():
    """Invented texts: copies, chains of edits, a shared passage, short and odd ones."""
    draw = random.Random(7)
    word = lambda: "w%d" % draw.randrange(3000)
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t ", "one", "One", "one two three four", "one two three four five", "é x É x"]
    for _ in range(12):
        base = [word() for _ in range(draw.randrange(8, 120))]
        for _ in range(draw.randrange(1, 9)):
            base = list(base)
            for _ in range(draw.randrange(0, 4)):
                base[draw.randrange(len(base))] = word()
            texts.append(" ".join(base))
    original = [word() for _ in range(200)]
    for _ in range(60):  # a group around one text whose members are not all similar to one another
        copy = list(original)
        for at in draw.sample(range(200), 5):
            copy[at] = word()
        texts.append(" ".join(copy))
    for extra in range(0, 60, 2):
        texts.append(" ".join(passage + [word() for _ in range(extra)]))
    texts += [texts[-1]] * 3 + [texts[20].upper()]
    draw.shuffle(texts)
    rows = [(i * 3 % 1000, text) for i, text in enumerate(texts)]
    return rows + [(None, texts[30]), (None, "a text that only a row without an id has"), rows[5]]


@pytest.mark.parametrize("wide", [16, 3])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, wide):
    monkeypatch.setattr(near_duplicates, "WIDE", wide)
    rows = made_up_corpus()
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as shingle")
    assert result(near_duplicate_groups(documents)) == brute_force(rows)


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)


def test_both_ends_of_the_pairs_read_one_shuffle_of_shingles(spark):
    texts = [(i, f"made up text number {i} of a few words") for i in range(4)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    nodes = [near_duplicates.set_id(near_duplicates.shingle_set(text)) for _, text in texts]
    pairs = spark.createDataFrame([(nodes[0], nodes[1]), (nodes[2], nodes[3])], "a long, b long")
    values = near_duplicates._of_nodes(documents, documents.selectExpr("doc_id as holder"), len, "int")
    found = near_duplicates._with_values(pairs, values)
    assert len(found.collect()) == 2
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
