"""Lists that their supplier has replaced: withdrawal, outdated prices, trends and refreshed orders."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from pricelens.functions.text import is_ordered, typed_amount
from pricelens.operators import replacements as P
from pricelens.operators.offers import best_offers, normalized_offers
from pricelens.operators.worksheet import apply_edits, refresh_records, sorted_worksheet
from pricelens.plans import comparison, orders, replacements

from .conftest import assert_same_rows

QUERIES = ["outdated_winners", "price_trend_alerts", "withdraw_replaced_lists"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_queries_equal_their_reference(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(replacements, name)(spark, tables), tables, getattr(replacements, f"{name.upper()}_SQL"))


OFFERS = ("source string, source_ord long, row_idx long, item_key string, item string, description string, "
          "price decimal(18,6)")


def test_any_withdrawal_equals_a_full_comparison(spark):
    # Made-up lists; "hot" is in all of them, so its runners-up run out.
    pick = random.Random(3)
    rows = [(f"{i}.xlsx", i, r, key, key, None, Decimal(pick.randint(0, 9)))
            for i in range(12) for r, key in enumerate(["hot", "hot", *pick.sample("abcdefgh", 3)])]
    offers = spark.createDataFrame(rows + rows[:9], OFFERS)
    per_list = P.list_offers(offers)
    leading = P.leading_offers(per_list, kept=2)
    for n in (0, 1, 5, 11, 12):
        gone = [f"{i}.xlsx" for i in pick.sample(range(12), n)]
        withdrawn = spark.createDataFrame([(source,) for source in gone], "source string")
        found = P.withdraw_lists(leading, per_list, withdrawn).collect()
        assert sorted(found) == sorted(best_offers(offers.where(~offers.source.isin(gone))).collect())


def test_price_trends_need_every_one_of_the_last_lists(spark):
    # Made-up prices of four successive lists of one supplier; None: not listed.
    items = {"up": (1, 2, 3, 4), "level": (1, 2, 2, 3), "missing": (1, 2, None, 3), "new": (None, 2, 3, 4), "down": (4, 3, 2, 1)}
    rows = [(f"/{i}/a.xlsx", i, r, key, key, None, Decimal(prices[i]))
            for i in range(4) for r, (key, prices) in enumerate(items.items()) if prices[i] is not None]
    found = P.price_trend_alerts(spark.createDataFrame(rows, OFFERS)).collect()
    assert [tuple(r) for r in found] == [("a.xlsx", "up", 1, "/3/a.xlsx", 4)]


def test_records_without_a_current_offer_stay_as_they_are(spark):
    # Made-up records: a known code, the code "NA", a blank item and an unknown one.
    records = [("s.csv", i, item, "text", None, "call", "2", "old.xlsx") for i, item in enumerate([" 007 ", "NA", " ", "zz"])]
    schema = ("path string, row_no long, item string, description string, price decimal(18,6), price_raw string, "
              "quantity string, source_file string")
    best = spark.createDataFrame([(k, Decimal(1), "/x/new.xlsx") for k in ("7", "na", "")],
                                 "item_key string, price decimal(18,6), source string")
    found = refresh_records(spark.createDataFrame(records, schema), best).orderBy("row_no").collect()
    assert [(r.item_key, r.matched, r.price, r.price_raw, r.source_file) for r in found] == [
        ("7", True, 1, None, "new.xlsx"), ("na", True, 1, None, "new.xlsx"),
        ("", False, None, "call", "old.xlsx"), ("zz", False, None, "call", "old.xlsx"),
    ]


def test_outdated_winners_reads_its_offers_once(spark, tables):
    offers = P.list_offers(comparison.repeated_offers(spark, tables))
    assert offers.inputFiles() and not P.outdated_winners(offers).inputFiles()
