"""From raw sheet rows to offers and the cheapest offer per item.

The path of a comparison:

1. :func:`source_layouts` finds, per registered list, its header row, the
   positions of the chosen item, price and description columns, and its last
   non-empty row.  This is one row per source, so it is broadcast to the scan
   of the sheet rows when the registry is small enough.
2. :func:`mapped_columns` picks the three cells of every data row.
3. :func:`normalized_offers` turns them into item keys and decimal prices;
   :func:`ingest_rejects` collects what cannot be used.
4. :func:`best_offers` keeps the cheapest offer per item key with a fixed tie
   rule, in one aggregation with a map-side partial step, so a key that fills
   a large share of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .joins import DEFAULT_BROADCAST_ROWS

ROLES = ("item", "price", "description")

OFFER_COLUMNS = ("source", "source_ord", "row_idx", "item_key", "item", "description", "price")
BEST_COLUMNS = (
    "item_key", "item", "description", "price", "source", "source_ord", "row_idx",
    "first_source_ord", "first_row_idx",
)


def registry_is_small(registry: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when per-source rows derived from ``registry`` may be broadcast."""
    return registry.select(F.lit(1)).limit(max_rows + 1).count() <= max_rows


def mapping_set(df: DataFrame) -> F.Column:
    """True when the item, price and description columns are all chosen."""
    return F.col("item_col").isNotNull() & F.col("price_col").isNotNull() & F.col("description_col").isNotNull()


def has_value(cells: str = "cells") -> F.Column:
    """True when the array holds an element that is neither null nor empty text.

    ``array_max`` skips nulls and is null for an empty array, and unlike a
    lambda over the elements it runs in generated code."""
    return F.coalesce(F.array_max(F.col(cells)) > "", F.lit(False))


def source_stats(sheet_rows: DataFrame) -> DataFrame:
    """Per source: whether it has rows and its last row with a filled cell.

    A plain grouped aggregate: each task first reduces its rows to one per
    source, so a source with a third of all rows costs no more than others.
    """
    return sheet_rows.groupBy("source").agg(
        F.max(F.when(has_value(), F.col("row_idx"))).alias("last_row"),
        F.lit(True).alias("has_rows"),
    )


def source_layouts(registry: DataFrame, sheet_rows: DataFrame, small: bool | None = None) -> DataFrame:
    """One row per registry row with its header and mapped column positions.

    Columns: ``source, source_ord, header_idx, item_col, price_col,
    description_col, header, item_pos, price_pos, description_pos,
    has_rows, last_row, mapped``.  Positions are 1-based, the first cell
    equal to the chosen name exactly; null when the name is unset, the header
    row is absent or the name is not in it.  ``mapped`` is true when all three
    positions exist.
    """
    reg = registry.select(
        "source", "source_ord", "header_idx", "item_col", "price_col", "description_col"
    )
    keys = reg.select("source", F.col("header_idx").cast("bigint").alias("row_idx"))
    if small is None:
        small = registry_is_small(registry)
    if small:
        keys = F.broadcast(keys)
    headers = (
        sheet_rows.join(keys, ["source", "row_idx"], "left_semi")
        .distinct()
        .select("source", F.col("row_idx").alias("_hidx"), F.col("cells").alias("header"))
    )
    stats = source_stats(sheet_rows)

    def position(name_col: str) -> F.Column:
        pos = F.array_position(F.col("header"), F.col(name_col))
        return F.when(pos > 0, pos.cast("int"))

    layout = (
        reg.join(headers, (reg.source == headers.source) & (reg.header_idx == headers._hidx), "left")
        .drop(headers.source)
        .drop("_hidx")
        .join(stats, "source", "left")
        .select(
            "source", "source_ord", "header_idx", "item_col", "price_col", "description_col",
            "header",
            position("item_col").alias("item_pos"),
            position("price_col").alias("price_pos"),
            position("description_col").alias("description_pos"),
            F.coalesce(F.col("has_rows"), F.lit(False)).alias("has_rows"),
            "last_row",
        )
    )
    return layout.withColumn(
        "mapped",
        F.col("item_pos").isNotNull() & F.col("price_pos").isNotNull() & F.col("description_pos").isNotNull(),
    )


def mapping_check(registry: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per registered list: its header row and where each chosen name is found."""
    return source_layouts(registry, sheet_rows).select(
        "source", "header_idx", "header", "item_pos", "price_pos", "description_pos",
        F.col("mapped").alias("usable"),
    )


def mapped_columns(
    registry: DataFrame,
    sheet_rows: DataFrame,
    layouts: DataFrame | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """The item, price and description cells of every data row of usable lists.

    Data rows are those after the header row, up to the last row with a
    cell that is neither null nor empty text (blank rows before it are kept).  Cells equal to a
    missing-value token become null.  With ``dedupe`` a physical row that was
    delivered twice counts once; callers that only take minima can skip that
    shuffle, since copies are identical.
    """
    small = registry_is_small(registry)
    if layouts is None:
        layouts = source_layouts(registry, sheet_rows, small)
    usable = layouts.where("mapped").select(
        "source", "source_ord", "header_idx", "item_pos", "price_pos", "description_pos", "last_row"
    )
    # One layout row per registry row: the registry's size bounds the broadcast.
    if small:
        usable = F.broadcast(usable)

    def cell(pos: str) -> F.Column:
        return T.na_to_null(F.get(F.col("cells"), F.col(pos) - 1))

    rows = (
        sheet_rows.join(usable, "source")
        .where((F.col("row_idx") > F.col("header_idx")) & (F.col("row_idx") <= F.col("last_row")))
        .select(
            "source", "source_ord", "row_idx",
            cell("item_pos").alias("item_cell"),
            cell("price_pos").alias("price_cell"),
            cell("description_pos").alias("description_cell"),
        )
    )
    # Copies of a row are equal in every column, so a hash-based distinct
    # removes them (dropDuplicates on two keys would sort to pick a copy).
    return rows.distinct() if dedupe else rows


def without_copies(mapped: DataFrame) -> DataFrame:
    """Each physical row once, for reports that don't show descriptions.

    Descriptions can be long, so the shuffle that removes copies leaves them
    out: ``description_cell`` becomes null.
    """
    return mapped.drop("description_cell").distinct().withColumn("description_cell", F.lit(None).cast("string"))


def union_offers(*offer_frames: DataFrame) -> DataFrame:
    """All offers of several lists in one relation; duplicates stay.

    Each frame has the offer columns; ``source_ord`` must already place the
    lists in registration order.
    """
    frames = [f.select(*OFFER_COLUMNS) for f in offer_frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def offers_from_mapped(mapped: DataFrame, blank_price: str = "zero") -> DataFrame:
    """Offer rows (all mapped rows, rejected prices included as null price).

    The rules are those of :func:`~pricelens.functions.text.item_key`,
    :func:`~pricelens.functions.text.item_display` and
    :func:`~pricelens.functions.text.offer_price`, evaluated in two steps so
    that each cell is trimmed and tested against the number pattern once
    (expressions inside conditional branches are not shared otherwise).

    ``blank_price`` decides what a missing or blank price means: ``"zero"``
    (the default) makes it an offer at 0 that beats every positive price;
    ``"skip"`` drops the row, neither offer nor reject.
    """
    if blank_price not in ("zero", "skip"):
        raise ValueError("blank_price is 'zero' or 'skip'")
    base = ["source", "source_ord", "row_idx", "item_cell", "price_cell", "description_cell"]
    trimmed = mapped.select(
        *base, T.strip("item_cell").alias("_si"), T.strip("price_cell").alias("_sp")
    ).select(
        *base, "_si", "_sp",
        F.when(F.col("_si").rlike(T.PLAIN_DECIMAL), T.integer_part(F.col("_si"))).alias("_ip"),
        F.col("_sp").rlike(T.PLAIN_DECIMAL).alias("_np"),
    )
    if blank_price == "skip":
        trimmed = trimmed.where(F.col("price_cell").isNotNull() & (F.col("_sp") != ""))
    missing = F.col("item_cell").isNull()
    return trimmed.select(
        "source", "source_ord", "row_idx",
        F.when(missing, F.lit("")).when(F.col("_ip").isNotNull(), F.col("_ip")).otherwise(F.lower("_si")).alias("item_key"),
        F.when(missing, F.lit("")).when(F.col("_ip").isNotNull(), F.col("_ip")).otherwise(F.col("item_cell")).alias("item"),
        F.col("description_cell").alias("description"),
        F.when(F.col("price_cell").isNull() | (F.col("_sp") == ""), F.lit(0).cast(T.PRICE_TYPE))
        .when(F.col("_np"), F.col("_sp").try_cast(T.PRICE_TYPE))
        .otherwise(F.lit(None).cast(T.PRICE_TYPE))
        .alias("price"),
        "item_cell", "price_cell",
    )


def normalized_offers(
    registry: DataFrame, sheet_rows: DataFrame, dedupe: bool = True, blank_price: str = "zero"
) -> DataFrame:
    """All accepted offers of all usable lists in one relation."""
    mapped = mapped_columns(registry, sheet_rows, dedupe=dedupe)
    return offers_from_mapped(mapped, blank_price).where(F.col("price").isNotNull()).select(*OFFER_COLUMNS)


# Reasons given for rejected lists and rows.
REASON_NO_ROWS = "no sheet rows for this path"
REASON_NO_HEADER = "no row at header_idx"
REASON_NAME_NOT_IN_HEADER = "a mapped column name is not in the header row"
REASON_PRICE = "price cell is not a plain decimal"


def source_rejects(layouts: DataFrame) -> DataFrame:
    """Registered lists with a complete mapping that cannot be read or mapped."""
    return layouts.where(mapping_set(layouts) & ~F.col("mapped")).select(
        "source",
        F.lit("source").alias("stage"),
        F.when(F.col("has_rows"), F.col("header_idx").cast("bigint")).alias("position"),
        F.when(~F.col("has_rows"), F.lit(REASON_NO_ROWS))
        .when(F.col("header").isNull(), F.lit(REASON_NO_HEADER))
        .otherwise(F.lit(REASON_NAME_NOT_IN_HEADER))
        .alias("reason"),
    )


def price_rejects(offers_all: DataFrame) -> DataFrame:
    """Mapped rows whose price cell is neither blank nor a plain decimal."""
    return offers_all.where(F.col("price").isNull()).select(
        "source",
        F.lit("price").alias("stage"),
        F.col("row_idx").alias("position"),
        F.lit(REASON_PRICE).alias("reason"),
    )


def ingest_rejects(registry: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Lists that cannot be read or mapped, and rows whose price does not parse."""
    layouts = source_layouts(registry, sheet_rows)
    offers_all = offers_from_mapped(mapped_columns(registry, sheet_rows, layouts, dedupe=False))
    return source_rejects(layouts).unionByName(
        price_rejects(offers_all).distinct()
    )


def best_offers(offers: DataFrame) -> DataFrame:
    """The cheapest offer for every item key.

    The winner has the lowest price; ties go to the lowest ``source_ord``,
    then the lowest ``row_idx``.  ``first_source_ord``/``first_row_idx`` give
    the key's first appearance over all its offers.  Both are minima over
    structs, so repeated copies of a row do not change the answer and the
    aggregation runs in a partial and a final phase around one shuffle.

    Rows without a price are no offers and are left out here: a filter before
    the aggregation would evaluate the price rules a second time.
    """
    priced = F.col("price").isNotNull()
    agg = offers.groupBy("item_key").agg(
        F.min(F.when(priced, F.struct("price", "source_ord", "row_idx", "item", "description", "source"))).alias("w"),
        F.min(F.when(priced, F.struct("source_ord", "row_idx"))).alias("f"),
    )
    return agg.where(F.col("w").isNotNull()).select(
        "item_key",
        "w.item", "w.description", "w.price", "w.source", "w.source_ord", "w.row_idx",
        F.col("f.source_ord").alias("first_source_ord"),
        F.col("f.row_idx").alias("first_row_idx"),
    )


def merge_best_offers(best: DataFrame, new_offers: DataFrame) -> DataFrame:
    """Stored winners updated with offers of newly added lists.

    Each stored winner stands for all older offers of its key: it is the
    cheapest of them under the tie rule, and it carries their first
    appearance.  Taking the minimum again over stored winners and new offers
    therefore equals comparing everything from scratch.
    """
    stored = best.select(
        "item_key",
        F.struct("price", "source_ord", "row_idx", "item", "description", "source").alias("w"),
        F.struct(F.col("first_source_ord").alias("source_ord"), F.col("first_row_idx").alias("row_idx")).alias("f"),
    )
    fresh = new_offers.select(
        "item_key",
        F.struct("price", "source_ord", "row_idx", "item", "description", "source").alias("w"),
        F.struct("source_ord", "row_idx").alias("f"),
    )
    agg = stored.unionByName(fresh).groupBy("item_key").agg(F.min("w").alias("w"), F.min("f").alias("f"))
    return agg.select(
        "item_key",
        "w.item", "w.description", "w.price", "w.source", "w.source_ord", "w.row_idx",
        F.col("f.source_ord").alias("first_source_ord"),
        F.col("f.row_idx").alias("first_row_idx"),
    )
