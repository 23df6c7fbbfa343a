"""Reports over offers and winners: coverage, spreads, ties, duplicates, quality.

Most reports first reduce offers to one row per (source, item key).  That
grouping has a partial phase, so a code listed in every list, or many times
in one list, is cut down before any shuffle; later steps then work on at most
one row per source and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T


def per_source_key(offers: DataFrame) -> DataFrame:
    """One row per (source, item_key): its lowest price, offer count and price sum."""
    return offers.groupBy("source", "source_ord", "item_key").agg(
        F.min("price").alias("price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("price_sum"),
    )


def list_prices(offers: DataFrame) -> DataFrame:
    """The lowest price of each list for every item, as offers without their row and texts (null).

    Their winners have the same prices and sources as those of all offers.
    """
    return per_source_key(offers).select(
        "source", "source_ord", F.lit(None).cast("bigint").alias("row_idx"), "item_key",
        F.lit(None).cast("string").alias("item"), F.lit(None).cast("string").alias("description"), "price",
    )


def supplier_win_counts(offers: DataFrame, best: DataFrame) -> DataFrame:
    """Per list: offers made, distinct keys listed, keys won and the win share."""
    per_source = per_source_key(offers).groupBy("source", "source_ord").agg(
        F.sum("n").alias("n_offers"), F.count(F.lit(1)).alias("n_keys")
    )
    wins = best.groupBy("source").agg(F.count(F.lit(1)).alias("n_wins"))
    return (
        per_source.join(wins, "source", "left")
        .select(
            "source", "source_ord", "n_offers", "n_keys",
            F.coalesce(F.col("n_wins"), F.lit(0)).alias("n_wins"),
        )
        .withColumn("win_share", F.col("n_wins").cast("double") / F.col("n_keys").cast("double"))
    )


def item_price_spread(offers: DataFrame) -> DataFrame:
    """Per item: offer and source counts, price range and mean, and the cheapest
    price from any source other than the winner's (the best alternative).

    The winning source has the lowest price, then the lowest ``source_ord``
    (the row tie-break never crosses sources).  It is found by an aggregate and
    joined back to the per-(source, key) rows, so an item that every list has
    is reduced before each shuffle and can be split in the join.
    """
    psk = per_source_key(offers)
    winners = psk.groupBy("item_key").agg(F.min(F.struct("price", "source_ord", "source")).alias("_win"))
    marked = psk.join(winners, "item_key")
    other = F.col("source") != F.col("_win.source")
    return (
        marked.groupBy("item_key")
        .agg(
            F.sum("n").alias("n_offers"),
            F.count(F.lit(1)).alias("n_sources"),
            F.min("price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            (F.sum("price_sum").cast("double") / F.sum("n").cast("double")).alias("avg_price"),
            F.min(F.when(other, F.col("price"))).alias("next_price"),
        )
        .withColumn("saving", (F.col("next_price") - F.col("min_price")).cast("decimal(19,6)"))
    )


def items_listed_once(offers: DataFrame) -> DataFrame:
    """Items (code set) that only one source offers: no alternative supplier."""
    psk = per_source_key(offers.where(F.col("item_key") != ""))
    return (
        psk.groupBy("item_key")
        .agg(
            F.count(F.lit(1)).alias("n_sources"),
            F.min("source").alias("source"),
            F.sum("n").alias("n_offers"),
            F.min("price").alias("price"),
        )
        .where(F.col("n_sources") == 1)
        .select("item_key", "source", "n_offers", "price")
    )


def key_merge_report(offers_with_cells: DataFrame) -> DataFrame:
    """Keys that join differently written codes (padding, case, zeros, fractions).

    ``offers_with_cells`` are accepted offers with their raw ``item_cell``.
    Cells are first reduced to distinct (key, cell) pairs, so the collected
    array holds one entry per spelling, not per row.
    """
    spellings = offers_with_cells.groupBy("item_key", "item_cell").agg(F.count(F.lit(1)).alias("n"))
    return (
        spellings.groupBy("item_key")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.sum("n").alias("n_offers"),
            F.sort_array(F.collect_list("item_cell")).alias("cells"),
        )
        .where(F.col("n_cells") >= 2)
    )


def description_conflicts(offers: DataFrame) -> DataFrame:
    """Items (code set) whose suppliers describe them in two or more ways."""
    described = offers.where(F.col("description").isNotNull()).select(
        "item_key", F.lower(T.strip("description")).alias("form"), F.struct("source").alias("source")
    )
    # A filter on the key would evaluate the rules for codes a second time, so the
    # counts leave uncoded offers out.  The structs make a missing source count as one.
    coded = F.col("item_key") != ""
    return (
        described.groupBy("item_key")
        .agg(
            F.count_distinct(F.when(coded, F.col("form"))).alias("n_forms"),
            F.count_distinct(F.when(coded, F.col("source"))).alias("n_sources"),
        )
        .where(F.col("n_forms") >= 2)
    )


def duplicate_offers_within_list(offers: DataFrame) -> DataFrame:
    """Items listed more than once in the same list, with their rows and prices."""
    return (
        offers.groupBy("source", "item_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.sort_array(F.collect_list("row_idx")).alias("rows"),
        )
        .where(F.col("n_rows") >= 2)
    )


def list_quality_report(layouts: DataFrame, offers_all: DataFrame) -> DataFrame:
    """Per usable list: rows, blank rows, rows without code, blank prices
    counted as zero, rejected prices and accepted offers.

    ``offers_all`` holds every mapped row (de-duplicated) with its cells and a
    null price when rejected.
    """
    accepted = F.col("price").isNotNull()
    counts = offers_all.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(
            F.when(F.col("item_cell").isNull() & F.col("price_cell").isNull() & F.col("description").isNull(), 1)
        ).alias("n_blank_rows"),
        F.count(F.when(accepted & (F.col("item_key") == ""), 1)).alias("n_no_code"),
        F.count(F.when(accepted & T.is_blank("price_cell"), 1)).alias("n_blank_price"),
        F.count(F.when(~accepted, 1)).alias("n_rejected"),
        F.count(F.when(accepted, 1)).alias("n_offers"),
    )
    used = layouts.where("mapped").select("source")
    zero = F.lit(0).cast("bigint")
    return used.join(counts, "source", "left").select(
        "source",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("n_rows", "n_blank_rows", "n_no_code", "n_blank_price", "n_rejected", "n_offers")],
    )


def zero_price_winners(best: DataFrame, mapped: DataFrame) -> DataFrame:
    """Items won at a price of zero or below, and whether the price cell was blank."""
    zero = best.where(F.col("price") <= 0).select("item_key", "source", "row_idx", "price")
    cells = mapped.select("source", "row_idx", "price_cell").distinct()
    return zero.join(cells, ["source", "row_idx"], "left").select(
        "item_key", "source", "row_idx", "price", T.is_blank("price_cell").alias("blank_price")
    )


def supplier_price_index(offers: DataFrame, best: DataFrame) -> DataFrame:
    """Per source: the mean ratio of its price to the winning price over the
    items (code set) it lists whose winning price is above zero."""
    psk = per_source_key(offers)
    # Uncoded offers find no winning price.  A filter on the key, or one for null keys
    # as a plain equality brings, would evaluate the rules for codes a second time.
    coded_price = F.when(F.col("item_key") != "", F.col("price"))
    win = best.where(coded_price > 0).select(F.col("item_key").alias("win_key"), F.col("price").alias("win_price"))
    return (
        psk.join(win, F.col("item_key").eqNullSafe(F.col("win_key")))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.avg(F.col("price").cast("double") / F.col("win_price").cast("double")).alias("price_index"),
        )
    )


def order_lines(edited: DataFrame) -> DataFrame:
    """Worksheet rows with a typed quantity amount above zero."""
    return edited.withColumn("amount", T.typed_amount("quantity")).where(F.col("amount") > 0)


def single_supplier_basket_cost(offers: DataFrame, edited: DataFrame) -> DataFrame:
    """What the current order would cost at each single source, and how many
    order lines that source cannot supply."""
    lines = order_lines(edited).select("item_key", "amount")
    n_lines = lines.count()
    psk = per_source_key(offers).select("source", "item_key", "price")
    sources = psk.select("source").distinct()
    available = (
        psk.join(lines, "item_key")
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_available"),
            F.sum(F.col("price") * F.col("amount")).cast("decimal(38,12)").alias("basket_cost"),
        )
    )
    return (
        sources.join(available, "source", "left")
        .select(
            "source",
            F.coalesce(F.col("n_available"), F.lit(0).cast("bigint")).alias("n_available"),
            (F.lit(n_lines) - F.coalesce(F.col("n_available"), F.lit(0))).cast("bigint").alias("n_missing"),
            F.coalesce(F.col("basket_cost"), F.lit(0).cast("decimal(38,12)")).alias("basket_cost"),
        )
    )


def supplier_price_changes(offers: DataFrame) -> DataFrame:
    """Price change of each item between successive lists of one file name.

    Lists sharing a base name are ordered by ``source_ord``; the previous
    price is that of the latest earlier list offering the same key.  The
    window holds one row per list of that file name and key.
    """
    psk = per_source_key(offers.where(F.col("item_key") != "")).withColumn(
        "source_file", T.source_name("source")
    )
    w = Window.partitionBy("source_file", "item_key").orderBy("source_ord")
    return (
        psk.withColumn("prev_source", F.lag("source").over(w))
        .withColumn("prev_price", F.lag("price").over(w))
        .where(F.col("prev_source").isNotNull())
        .select(
            "source", "item_key", "source_file", "prev_source", "prev_price", "price",
            (F.col("price") - F.col("prev_price")).cast("decimal(19,6)").alias("change"),
        )
    )


def order_savings(offers: DataFrame, edited: DataFrame) -> DataFrame:
    """Per ordered line: what buying at the worksheet price saves against the
    mean offer price of the item."""
    lines = order_lines(edited).where(F.col("price").isNotNull()).select("item_key", "amount", "price")
    means = per_source_key(offers).groupBy("item_key").agg(
        (F.sum("price_sum").cast("double") / F.sum("n").cast("double")).alias("avg_price")
    )
    return lines.join(means, "item_key", "left").select(
        "item_key", "amount", "price", "avg_price",
        ((F.col("avg_price") - F.col("price").cast("double")) * F.col("amount").cast("double")).alias("saving"),
    )


def tied_best_offers(offers: DataFrame, best: DataFrame) -> DataFrame:
    """Items with two or more offers at the lowest price, and which one wins.

    Offers are first counted per (key, source, price), so a key listed many
    times at the same price collapses before it meets the winners; only then
    are the counts at the winning price joined and summed.
    """
    win = best.select("item_key", F.col("price").alias("price"), F.col("source").alias("winner"))
    counted = offers.groupBy("item_key", "source", "source_ord", "price").agg(F.count(F.lit(1)).alias("n"))
    at_min = counted.join(win, ["item_key", "price"])
    return (
        at_min.groupBy("item_key", "winner")
        .agg(
            F.sum("n").alias("n_tied"),
            F.count(F.lit(1)).alias("n_tied_sources"),
            F.sort_array(F.collect_list(F.struct("source_ord", "source"))).alias("s"),
        )
        .where(F.col("n_tied") >= 2)
        .select("item_key", "n_tied", "n_tied_sources", F.col("s.source").alias("sources"), "winner")
    )


def supplier_spend_share(edited: DataFrame) -> DataFrame:
    """Per supplier file: its total, its share of the order's value and of its
    order lines (rows with a typed amount above zero).

    The two grand totals are single numbers computed first; per-file rows
    then need no further shuffle.
    """
    from .worksheet import supplier_totals

    totals = supplier_totals(edited).select("source_file", "total")
    lines = order_lines(edited).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    grand = totals.agg(F.sum("total")).first()[0]
    n_all = lines.agg(F.sum("n_lines")).first()[0] or 0
    joined = totals.join(lines, "source_file", "full").select(
        "source_file",
        F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,12)")).alias("total"),
        F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint")).alias("n_lines"),
    )
    share = (
        F.col("total").cast("double") / F.lit(float(grand))
        if grand not in (None, 0)
        else F.lit(None).cast("double")
    )
    line_share = (
        F.col("n_lines").cast("double") / F.lit(float(n_all)) if n_all else F.lit(None).cast("double")
    )
    return joined.select("source_file", "total", share.alias("share"), "n_lines", line_share.alias("line_share"))


# Offers within this fraction above the worksheet price count as close alternatives.
CLOSE_PRICE_MARGIN = "1.05"


def order_coverage(offers: DataFrame, edited: DataFrame, margin: str = CLOSE_PRICE_MARGIN) -> DataFrame:
    """Per order line: how many sources offer the item, and how many of them
    offer it within ``margin`` of the worksheet price (a price of zero or
    below, or none, has no close alternatives counted)."""
    lines = order_lines(edited).select("position", "item_key", "amount", "price")
    psk = per_source_key(offers).select("item_key", "source", F.col("price").alias("offer_price"))
    limit = F.col("price") * F.lit(margin).cast("decimal(4,2)")
    return (
        lines.join(psk, "item_key", "left")
        .groupBy("position", "item_key", "amount", "price")
        .agg(
            F.count("source").alias("n_sources"),
            F.count(F.when((F.col("price") > 0) & (F.col("offer_price") <= limit), 1)).alias("n_close"),
        )
    )


def price_history(offers: DataFrame) -> DataFrame:
    """Per item key (code set) and supplier base name: the lowest price in each
    successive list of that name, in registration order.

    Offers are first reduced to one row per (list, key), so the collected
    history holds one entry per list sharing the base name.
    """
    psk = per_source_key(offers.where(F.col("item_key") != "")).withColumn(
        "source_file", T.source_name("source")
    )
    return (
        psk.groupBy("item_key", "source_file")
        .agg(
            F.count(F.lit(1)).alias("n_lists"),
            F.sort_array(F.collect_list(F.struct("source_ord", "source", "price"))).alias("history"),
        )
        .select(
            "item_key", "source_file", "n_lists",
            F.col("history.price").alias("prices"),
            F.col("history.source").alias("sources"),
            F.element_at(F.col("history.price"), 1).alias("first_price"),
            F.element_at(F.col("history.price"), -1).alias("last_price"),
        )
    )
