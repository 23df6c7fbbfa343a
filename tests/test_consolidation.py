"""The choice of few suppliers for an order, against trying every addition and exchange."""

from __future__ import annotations

import glob
import random
from decimal import Decimal

from pricelens.operators import consolidation
from pricelens.plans import comparison, exports, orders


def worth(chosen, amounts, prices) -> tuple:
    """Lines filled by some suppliers, and minus their cost."""
    least = [(amount, min((prices[s][k] for s in chosen if k in prices[s]), default=None)) for k, amount in amounts.items()]
    filled = [(amount, price) for amount, price in least if price is not None]
    return len(filled), -sum(amount * price for amount, price in filled)


def is_settled(chosen, amounts, prices, most) -> bool:
    """Whether no added and no exchanged supplier makes the choice better."""
    others = set(prices) - set(chosen)
    changed = [{*chosen, s} for s in others if len(chosen) < most]
    changed += [{*chosen, s} - {gone} for s in others for gone in chosen]
    return all(worth(c, amounts, prices) <= worth(chosen, amounts, prices) for c in changed)


def test_no_addition_or_exchange_is_better(spark):
    pick = random.Random(5)
    for most in (1, 2, 3):
        # Made-up suppliers; item 9 is offered by none.
        amounts = {str(k): Decimal(pick.randint(1, 5)) for k in range(10)}
        prices = {f"s{s}": {str(k): Decimal(pick.randint(0, 9)) for k in pick.sample(range(9), 4)} for s in range(7)}
        offers = [(f"/x/{s}", k, p + extra) for s, some in prices.items() for k, p in some.items() for extra in (0, 1)]
        lines = spark.createDataFrame(list(amounts.items()), "item_key string, amount decimal(18,6)")
        offered = consolidation.supplier_prices(
            lines, spark.createDataFrame(offers, "source string, item_key string, price decimal(18,6)")
        ).cache()
        chosen = consolidation.choose_suppliers(offered, most)
        assert 0 < len(chosen) <= most and is_settled(chosen, amounts, prices, most)
        split = consolidation.split_order(lines, offered, chosen).collect()
        assert len(split) == 10 and (
            sum(r.source_file is not None for r in split), -sum(r.cost or 0 for r in split)
        ) == worth(chosen, amounts, prices)
        assert consolidation.choose_suppliers(offered.limit(0), most) == []


def test_the_whole_order_is_split(spark, tables, tmp_path):
    found = exports.consolidate_order(spark, tables, str(tmp_path)).collect()
    edited = orders.apply_order_edits(spark, tables, f"{tmp_path}/edited").where("item_key <> ''")
    amounts = {r.item_key: r.amount for r in exports.order_lines(edited).collect()}
    assert {r.item_key: r.amount for r in found} == amounts and len(found) == len(amounts)
    prices = {}
    for r in comparison.repeated_offers(spark, tables).select("source", "item_key", "price").collect():
        own = prices.setdefault(r.source.rsplit("/")[-1], {})
        own[r.item_key] = min(r.price, own.get(r.item_key, r.price))
    chosen = {r.source_file for r in found if r.source_file}
    assert len(chosen) <= 5 and is_settled(chosen, amounts, prices, 5)
    assert len(glob.glob(f"{tmp_path}/supplier_orders/*/source_file=*")) == len(chosen)
