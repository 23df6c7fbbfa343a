"""Suggested mappings and matches for offers without a code."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from pricelens.operators import matching
from pricelens.operators import offers as O
from pricelens.operators.matching import match_uncoded_offers
from pricelens.operators.suggestions import suggest_mappings
from pricelens.plans import suggestions

from .conftest import assert_same_rows


@pytest.mark.parametrize("name", ["match_uncoded_offers", "suggest_list_mappings"])
def test_queries_equal_their_reference(spark, tables, name):
    assert_same_rows(getattr(suggestions, name)(spark, tables), tables, getattr(suggestions, f"{name.upper()}_SQL"))


def test_matches_equal_a_comparison_of_all_pairs(spark):
    # Made-up descriptions; "pz" is in nearly all of them.
    words = ["viti", "Dadi", "inox", "M6", "zincate", "ottone"]
    texts = [" ".join(w for w, used in zip(words, some) if used) + " pz" for some in product([0, 1], repeat=6)]
    rows = [("", t.upper() if i % 3 else f"{t} {t}") for i, t in enumerate(texts)] + [("", None), ("", " \t"), ("", "pz")]
    rows += [(f"k{i % 17}", t) for i, t in enumerate(texts) if i % 5] + [("k1", None), ("k2", "")]
    split = lambda t: set((t or "").lower().split())
    expected = set()
    for text in {t for k, t in rows if not k and split(t)}:
        scores = {}
        for key, other in rows:
            if key and split(other):
                scores[key] = max(scores.get(key, 0), len(split(text) & split(other)) / len(split(text) | split(other)))
        best = max(scores.values())
        expected |= {(text, k, s, rows.count(("", text))) for k, s in scores.items() if s == best >= 0.8}
    found = match_uncoded_offers(spark.createDataFrame(rows, "item_key string, description string")).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def test_every_suggestion_is_usable(spark, tables):
    registry, sheet_rows = suggestions.comparison.inputs(spark, tables)
    suggested = suggest_mappings(registry, sheet_rows).where("header_idx is not null").selectExpr("*", "1L as source_ord")
    checked = O.mapping_check(suggested, sheet_rows).collect()
    assert checked and all(row.usable for row in checked)


def test_a_list_ends_at_its_last_filled_row(spark):
    # A made-up list whose last row has empty text only.
    registry = spark.createDataFrame(
        [("a.xlsx", 1, 0, "code", "price", "name")],
        "source string, source_ord long, header_idx int, item_col string, price_col string, description_col string",
    )
    rows = [("a.xlsx", 0, ["code", "price", "name"]), ("a.xlsx", 1, ["1", "2.5", "bolt"]), ("a.xlsx", 2, ["", None, ""])]
    found = O.normalized_offers(registry, spark.createDataFrame(rows, "source string, row_idx long, cells array<string>"))
    assert [r.item for r in found.collect()] == ["1"]


def test_short_descriptions_of_frequent_words_meet_few_others(spark):
    # Made-up goods: every word is in a quarter of the descriptions, and no two are similar.
    words = [[f"{kind}{i}" for i in range(4)] for kind in ("brand", "good", "size", "line", "pack")]
    rows = [(" ".join(some), list(some)) for some in product(*words)]
    sets = spark.createDataFrame(rows, "set_id string, words array<string>")
    counts = sets.selectExpr("explode(words) AS word").groupBy("word").agg(F.count("*").alias("n_sets"))
    ranked = matching._ranked(sets, counts)
    # Each meets only itself.
    assert matching._short_pairs(ranked, ranked, 80).count() == len(rows)


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_of_any_length_are_found(spark, percent):
    # Made-up sets around the length from which one word at a time is compared.
    draw = random.Random(7)
    base = [f"w{i}" for i in range(24)]
    sets = [frozenset(draw.sample(base[: n + 2], n)) for n in range(1, 23) for _ in range(4)]
    sets = {" ".join(sorted(s)): s for s in sets}
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "set_id string, words array<string>")
    expected = {
        (a, b) for a, x in sets.items() for b, y in sets.items() if 100 * len(x & y) >= percent * len(x | y)
    }
    found = matching.similar_sets(rows, rows, percent).collect()
    assert {(r.left_id, r.right_id) for r in found} == expected and len(found) == len(expected)
