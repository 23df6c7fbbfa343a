"""Price lists that their supplier has replaced: outdated prices, price trends and withdrawal.

A supplier is a file name; its later lists replace the earlier ones.  All jobs
here start from :func:`list_offers`, one row per list and item.  That grouping
has a partial phase, so an item that fills a third of all rows is reduced to
one row per list before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import materialize
from .analysis import supplier_price_changes
from .joins import broadcast_if_small

# Offers kept per item and order; an item is looked up again once all of them are withdrawn.
KEPT_OFFERS = 4


def list_offers(offers: DataFrame) -> DataFrame:
    """Per list and item: the cheapest offer (``offer``) and the first row (``first``), as orderable structs."""
    return offers.groupBy("source", "item_key").agg(
        F.min(F.struct("price", "source_ord", "row_idx", "item", "description", "source")).alias("offer"),
        F.min(F.struct("source_ord", "row_idx")).alias("first"),
    )


def best_of_lists(offers: DataFrame) -> DataFrame:
    """The cheapest offer of every item among rows of :func:`list_offers`, as ``best_offers`` gives it."""
    found = offers.groupBy("item_key").agg(F.min("offer").alias("w"), F.min("first").alias("f"))
    return found.select(
        "item_key", "w.item", "w.description", "w.price", "w.source", "w.source_ord", "w.row_idx",
        F.col("f.source_ord").alias("first_source_ord"), F.col("f.row_idx").alias("first_row_idx"),
    )


def newest_lists(offers: DataFrame) -> DataFrame:
    """``supplier, newest_source, newest_ord``: the last list with offers of every file name."""
    lists = offers.groupBy("source").agg(F.max("first.source_ord").alias("source_ord"))
    return lists.groupBy(T.source_name("source").alias("supplier")).agg(
        F.max_by("source", "source_ord").alias("newest_source"), F.max("source_ord").alias("newest_ord")
    )


def replaced_lists(registry: DataFrame, newest: DataFrame) -> DataFrame:
    """Registered lists older than their supplier's newest list with offers."""
    return (
        registry.select("source", "source_ord", T.source_name("source").alias("supplier"))
        .join(newest, "supplier")
        .where(F.col("source_ord") < F.col("newest_ord"))
        .select("source", "source_ord", "newest_source")
    )


def outdated_winners(offers: DataFrame) -> DataFrame:
    """Items whose cheapest offer stands in a replaced list, with today's prices.

    ``offers`` are rows of :func:`list_offers`.  ``newest_price`` is what the
    winning supplier asks now, ``current_price`` the lowest among the newest
    lists of all suppliers; null where nobody lists the item any more.
    """
    # Used four times below, so the sheet rows behind them are read once.
    offers = materialize(offers)
    newest = broadcast_if_small(newest_lists(offers))
    coded = offers.where(F.col("item_key") != "").withColumn("supplier", T.source_name("source"))
    dated = coded.join(newest, "supplier").withColumn("is_newest", F.col("source") == F.col("newest_source"))
    winners = (
        dated.groupBy("item_key")
        .agg(
            F.min(F.struct("offer", "newest_source")).alias("won"),
            F.min(F.when(F.col("is_newest"), F.col("offer"))).alias("current"),
        )
        .where(F.col("won.offer.source") != F.col("won.newest_source"))
        .select("item_key", "won.offer", "won.newest_source", "current")
    )
    today = dated.where("is_newest").select("item_key", "newest_source", F.col("offer.price").alias("newest_price"))
    return winners.join(today, ["item_key", "newest_source"], "left").select(
        "item_key", "offer.source", "offer.price", "newest_source", "newest_price",
        F.col("current.source").alias("current_source"), F.col("current.price").alias("current_price"),
    )


def price_trend_alerts(offers: DataFrame, n_lists: int = 3) -> DataFrame:
    """Items whose price rose in every one of the last ``n_lists`` lists of a supplier.

    ``offers`` are plain offer rows.  An item missing from one of these lists, or without
    an earlier price, gives no row.
    """
    lists = offers.groupBy("source", "source_ord").agg(F.lit(1)).select("source", "source_ord")
    latest = Window.partitionBy(T.source_name("source")).orderBy(F.desc("source_ord"))
    recent = lists.select("source", F.row_number().over(latest).alias("age")).where(F.col("age") <= n_lists)
    rises = supplier_price_changes(offers).where("change > 0").join(broadcast_if_small(recent), "source")
    return (
        rises.groupBy("source_file", "item_key")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max_by("prev_price", "age").alias("start_price"),
            F.min_by("source", "age").alias("latest_source"),
            F.min_by("price", "age").alias("latest_price"),
        )
        .where(F.col("n") == n_lists)
        .drop("n")
    )


def leading_offers(offers: DataFrame, kept: int = KEPT_OFFERS) -> DataFrame:
    """The stored winners with their runners-up: per item the ``kept`` lists that
    are cheapest (``offer``) and the ``kept`` that have it first (``first``).

    Spark cuts each ranking before its shuffle, so an item in every list
    sends at most ``kept`` rows per task.
    """
    def leading(name: str, other: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("item_key").orderBy(name))
        empty = F.lit(None).cast(offers.schema[other].dataType).alias(other)
        return offers.withColumn("rank", rank).where(F.col("rank") <= kept).select("item_key", "source", name, empty)

    return leading("offer", "first").unionByName(leading("first", "offer"))


def withdraw_lists(leading: DataFrame, offers: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The cheapest offers without the lists in ``withdrawn`` (``source``), as ``best_offers`` gives them.

    The cheapest runner-up that remains takes over.  Only items that have
    lost all their stored offers are looked up again in ``offers``, the
    rows of :func:`list_offers`; those that no other list has disappear.
    """
    gone = broadcast_if_small(withdrawn.select("source"))
    remain = lambda rows: best_of_lists(rows.join(gone, "source", "left_anti"))
    settled = remain(leading).where(F.col("source").isNotNull() & F.col("first_source_ord").isNotNull())
    exhausted = leading.select("item_key").distinct().join(settled, "item_key", "left_anti")
    return settled.unionByName(remain(offers.join(exhausted, "item_key", "left_semi")))
