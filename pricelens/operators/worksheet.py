"""The order worksheet: winners in a fixed row order, edits, totals and search.

A worksheet row is keyed by its item key.  Its ``position`` is fixed once,
when the winners are sorted, and edits never change it, so every later step
(totals, exports, search) can order by position without sorting text again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import materialize
from .ranking import with_position

WORKSHEET_FIELDS = ("item", "description", "price", "quantity", "source_file")
EDITED_COLUMNS = ("position", "item_key", "item", "description", "price", "price_raw", "quantity", "source_file")


def sorted_worksheet(best: DataFrame) -> DataFrame:
    """Project winners into worksheet rows and number them in worksheet order.

    Order: description in lower case ('nan' when missing) by code points,
    ties by the key's first appearance (first_source_ord, first_row_idx),
    which is unique per key.  Positions are 1..n without gaps.
    """
    rows = best.select(
        "item_key", "item", "description", "price",
        F.lit("").alias("quantity"),
        T.source_name("source").alias("source_file"),
        F.coalesce(F.lower("description"), F.lit("nan")).alias("sort_text"),
        "first_source_ord", "first_row_idx",
    )
    ranked = with_position(rows, ["sort_text", "first_source_ord", "first_row_idx"])
    return ranked.select(
        "position", "item_key", "item", "description", "price", "quantity", "source_file", "sort_text"
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """The last edit of every (row_key, field), one row per row_key.

    Only the five worksheet fields apply, spelled exactly.  The edit with the
    highest ``seq`` wins whatever its timestamp; a repeated delivery has the
    same seq and value, so it changes nothing.  A null value counts as ''.
    One grouped aggregate with a partial phase: a row edited very often costs
    one row per task before the shuffle.
    """
    valid = edits.where(F.col("field").isin(*WORKSHEET_FIELDS))
    aggs = []
    for field in WORKSHEET_FIELDS:
        seq = F.when(F.col("field") == field, F.col("seq"))
        aggs.append(F.max(seq).alias(f"{field}_seq"))
        aggs.append(F.max_by(F.coalesce(F.col("value"), F.lit("")), seq).alias(f"{field}_value"))
    return valid.groupBy("row_key").agg(*aggs)


def apply_edits(worksheet: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edit log to the worksheet; the last edit of each cell wins.

    Edits of keys that are not in the worksheet are ignored.  A price edit
    sets ``price`` to the typed amount and ``price_raw`` to the text when it
    does not parse; it never picks a new winner or moves the row.  Both sides
    have one row per key, so the join cannot skew.  A worksheet that already has
    price texts that do not parse (``price_raw``) keeps them where no price is typed.
    """
    price_raw = F.col("price_raw") if "price_raw" in worksheet.columns else F.lit(None).cast("string")
    last = latest_edits(edits)
    joined = worksheet.join(last, worksheet.item_key == last.row_key, "left")

    def edited(field: str, current: F.Column) -> F.Column:
        return F.when(F.col(f"{field}_seq").isNotNull(), F.col(f"{field}_value")).otherwise(current)

    price_edited = F.col("price_seq").isNotNull()
    new_price = T.typed_amount(F.col("price_value"))
    return joined.select(
        "position", "item_key",
        edited("item", F.col("item")).alias("item"),
        edited("description", F.col("description")).alias("description"),
        F.when(price_edited, new_price).otherwise(F.col("price")).alias("price"),
        F.when(price_edited, F.when(new_price.isNull(), F.col("price_value"))).otherwise(price_raw).alias("price_raw"),
        edited("quantity", F.col("quantity")).alias("quantity"),
        edited("source_file", F.col("source_file")).alias("source_file"),
    )


def refresh_records(records: DataFrame, best: DataFrame) -> DataFrame:
    """Saved order records with today's price and supplier file of their items.

    The item text is read as typed, so ``NA`` is a code.  Records whose item
    is blank or in no list stay as they are.  ``best`` has one row per item, so
    records of one item can never multiply.
    """
    matched = F.col("now").isNotNull()
    current = best.where(F.col("item_key") != "").select("item_key", F.struct("price", "source").alias("now"))
    return records.withColumn("item_key", T.item_key("item")).join(current, "item_key", "left").select(
        "path", "row_no", "item_key", matched.alias("matched"), "item", "description",
        F.col("price").alias("saved_price"),
        F.when(matched, F.col("now.price")).otherwise(F.col("price")).alias("price"),
        F.when(~matched, F.col("price_raw")).alias("price_raw"),
        "quantity",
        F.when(matched, T.source_name("now.source")).otherwise(F.col("source_file")).alias("source_file"),
    )


def changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Order lines whose price or supplier file differs between two edited worksheets, or that only one has.

    ``status`` is 'changed', 'new' or 'gone'.  Both sides have one row per item.
    """
    side = lambda rows, name: rows.select(
        "item_key", F.struct("price", "source_file", "quantity", T.is_ordered("quantity").alias("ordered")).alias(name)
    )
    cells = lambda name: F.struct(f"{name}.price", f"{name}.source_file")
    return (
        side(old, "old").join(side(new, "new"), "item_key", "full")
        .where(F.coalesce("old.ordered", F.lit(False)) | F.coalesce("new.ordered", F.lit(False)))
        .where(F.col("old").isNull() | F.col("new").isNull() | ~cells("old").eqNullSafe(cells("new")))
        .select(
            "item_key",
            F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed").alias("status"),
            F.when(F.col("new").isNull(), F.col("old.quantity")).otherwise(F.col("new.quantity")).alias("quantity"),
            F.col("old.price").alias("old_price"), F.col("old.source_file").alias("old_source_file"),
            F.col("new.price").alias("new_price"), F.col("new.source_file").alias("new_source_file"),
        )
    )


def ordered_lines(edited: DataFrame) -> DataFrame:
    """Rows that carry an order under the export's text test."""
    return edited.where(T.is_ordered("quantity"))


def counted_rows(edited: DataFrame, group: Sequence[str] = ("source_file",), order_col: str = "position") -> DataFrame:
    """Rows that enter the totals, with their ``amount``.

    A row counts when its price is set and its quantity is blank (amount 0)
    or parses as an amount; other rows are skipped and create no group.
    """
    amount = T.quantity_amount("quantity")
    return edited.select(*group, order_col, "price", amount.alias("amount")).where(
        F.col("price").isNotNull() & F.col("amount").isNotNull()
    )


def supplier_totals(edited: DataFrame, group: Sequence[str] = ("source_file",), order_col: str = "position",
                    first_name: str = "first_position") -> DataFrame:
    """Exact spend per supplier file: the sum of price x amount, with its label.

    ``first_position`` is the smallest position counted, the order in which
    labels are shown.  Zero and negative totals are kept.
    """
    counted = counted_rows(edited, group, order_col)
    return (
        counted.groupBy(*group)
        .agg(
            F.sum(F.col("price") * F.col("amount")).cast("decimal(38,12)").alias("total"),
            F.min(order_col).alias(first_name),
        )
        .withColumn("label", T.total_label("source_file", "total"))
        .select(*group, "total", "label", first_name)
    )


def find_first(edited: DataFrame, searches: Iterable[tuple[str, str]]) -> DataFrame:
    """For every (field, term), the first row in position order whose field
    contains the term, ignoring case.

    One pass over the worksheet computes, per search, the smallest matching
    position as a conditional minimum; nothing is sorted.
    """
    searches = list(searches)
    aggs = [
        F.min(F.when(T.contains_ci(field, term), F.struct("position", "item_key"))).alias(f"s{i}")
        for i, (field, term) in enumerate(searches)
    ]
    firsts = edited.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(field).alias("field"), F.lit(term).alias("term"), F.col(f"s{i}").alias("hit"))
            for i, (field, term) in enumerate(searches)
        ]
    )
    return (
        firsts.select(F.explode(rows).alias("r"))
        .where(F.col("r.hit").isNotNull())
        .select("r.field", "r.term", F.col("r.hit.position").alias("position"), F.col("r.hit.item_key").alias("item_key"))
    )


def search_matches(edited: DataFrame, term: str, field: str = "description") -> DataFrame:
    """Every row whose field contains the term, case-insensitively and literally."""
    return edited.where(T.contains_ci(field, term)).select("position", "item_key", field)


def orphan_edits(worksheet: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits that cannot apply: an unknown field, or a row key not in the worksheet."""
    distinct = edits.distinct()
    unknown_field = distinct.where(~F.col("field").isin(*WORKSHEET_FIELDS)).select(
        "seq", "row_key", "field", F.lit("unknown_field").alias("reason")
    )
    keys = worksheet.select(F.col("item_key").alias("row_key"))
    unknown_row = (
        distinct.where(F.col("field").isin(*WORKSHEET_FIELDS))
        .join(keys, "row_key", "left_anti")
        .select("seq", "row_key", "field", F.lit("unknown_row").alias("reason"))
    )
    return unknown_field.unionByName(unknown_row)


def quantity_amounts(edits: DataFrame) -> DataFrame:
    """Every distinct typed quantity with the amount totals read from it."""
    return (
        edits.where(F.col("field") == "quantity")
        .distinct()
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_edits"))
        .select("value", T.typed_amount("value").alias("amount"), "n_edits")
    )


def edit_history(edits: DataFrame) -> DataFrame:
    """Per (row_key, field): edit count, final value and late arrivals.

    An edit arrived out of order when an edit with a lower seq carries a later
    timestamp, i.e. when its timestamp is below the running maximum of the
    cell's earlier edits.  That running maximum is computed without putting a
    cell's whole history in one task: edits are range-partitioned on
    (row_key, field, seq), each partition keeps a running maximum per cell,
    and the maxima of earlier partitions of the same cell are carried in (one
    row per partition and cell).  A cell edited very often therefore spreads
    over many tasks.
    """
    keys = ["row_key", "field"]
    distinct = edits.distinct()
    ordered = materialize(
        distinct.repartitionByRange(*keys, "seq").sortWithinPartitions(*keys, "seq")
    ).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part", *keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_before", F.max("edited_at").over(inside))
    part_max = ordered.groupBy("_part", *keys).agg(F.max("edited_at").alias("_pmax"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.withColumn("_carry", F.max("_pmax").over(earlier)).drop("_pmax")
    flagged = local.join(carry, ["_part", *keys]).withColumn(
        "late", F.coalesce(F.col("edited_at") < F.greatest("_before", "_carry"), F.lit(False))
    )
    return flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_edits"),
        F.max("seq").alias("last_seq"),
        F.max_by("value", "seq").alias("last_value"),
        F.min("edited_at").alias("first_edited_at"),
        F.max("edited_at").alias("last_edited_at"),
        F.count(F.when(F.col("late"), 1)).alias("n_out_of_order"),
    )
