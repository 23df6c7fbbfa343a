"""Splitting an order over few suppliers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T

COST = "decimal(38,12)"


def supplier_prices(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """``item_key, amount, supplier, price``: each supplier's lowest price for every order line it can fill.

    ``lines`` has ``item_key, amount``, one row per item.  A supplier is a file name.
    """
    prices = offers.groupBy("item_key", T.source_name("source").alias("supplier")).agg(F.min("price").alias("price"))
    return lines.select("item_key", "amount").join(prices, "item_key")


def _least(columns: list[Column]) -> Column:
    return reduce(lambda a, b: F.coalesce(F.least(a, b), a, b), columns, F.lit(None).cast(T.PRICE_TYPE))


def _best_step(prices: DataFrame, chosen: list[str]) -> DataFrame:
    """For every way to leave out at most one chosen supplier, the best supplier to take in.

    One row per supplier left out (null: none), with the order lines and the cost of the
    new choice.  Each chosen supplier's prices become a column, so one join and one
    aggregation by supplier weigh all exchanges at once.
    """
    mine = [F.min(F.when(F.col("supplier") == name, F.col("price"))).alias(f"p{i}") for i, name in enumerate(chosen)]
    held = prices.where(F.col("supplier").isin(chosen)).groupBy("item_key", "amount").agg(F.lit(1).alias("one"), *mine)
    # The price of a line without supplier i; i = len(chosen) leaves nobody out.
    variants = range(len(chosen) + 1)
    without = [_least([F.col(f"p{j}") for j in range(len(chosen)) if j != i]) for i in variants]
    cost = lambda price: F.coalesce(F.sum(price * F.col("amount")), F.lit(0)).cast(COST)
    base = held.agg(*(F.struct(F.count(price).alias("n"), cost(price).alias("cost")).alias(f"v{i}")
                      for i, price in enumerate(without))).first()
    offered = prices.where(~F.col("supplier").isin(chosen)).join(held.drop("amount"), "item_key", "left")
    gained = offered.groupBy("supplier").agg(*(
        F.struct(
            F.count(F.when(price.isNull(), 1)).alias("n"),
            cost(F.when(price.isNull(), F.col("price")).otherwise(F.least("price", price) - price)).alias("cost"),
        ).alias(f"g{i}") for i, price in enumerate(without)
    ))
    options = F.array(*(
        F.struct(
            (F.col(f"g{i}.n") + base[i].n).alias("n_lines"),
            (-(F.col(f"g{i}.cost") + F.lit(base[i].cost))).cast(COST).alias("saved"),
            F.lit(chosen[i] if i < len(chosen) else None).cast("string").alias("out"),
        ) for i in variants
    ))
    return gained.select("supplier", F.inline(options))


def choose_suppliers(prices: DataFrame, most: int = 5) -> list[str]:
    """At most ``most`` suppliers that fill many order lines at a low cost.

    More lines are better, then a lower total.  Each step adds a supplier or
    exchanges one, whichever is best, until neither makes the choice better.
    ``prices`` are rows of :func:`supplier_prices`, read anew in each step, which returns two rows.
    """
    chosen: list[str] = []
    reached = (0, 0)
    while True:
        steps = _best_step(prices, chosen)
        if len(chosen) == most:
            steps = steps.where(F.col("out").isNotNull())
        step = steps.orderBy(F.desc("n_lines"), F.desc("saved"), "supplier", "out").first()
        if step is None or (step.n_lines, step.saved) <= reached:
            return chosen
        reached = step.n_lines, step.saved
        chosen = [name for name in chosen if name != step.out] + [step.supplier]


def split_order(lines: DataFrame, prices: DataFrame, chosen: list[str]) -> DataFrame:
    """Every order line with the chosen supplier that has its lowest price; null where none offers it."""
    cheapest = prices.where(F.col("supplier").isin(chosen)).groupBy("item_key").agg(
        F.min(F.struct("price", "supplier")).alias("to")
    )
    return lines.join(cheapest, "item_key", "left").select(
        "item_key", "amount", F.col("to.supplier").alias("source_file"), "to.price",
        (F.col("to.price") * F.col("amount")).cast(COST).alias("cost"),
    )
