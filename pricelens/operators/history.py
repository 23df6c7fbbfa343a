"""Every state of the worksheet with its period of validity."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import materialize
from .worksheet import WORKSHEET_FIELDS


def _cells(edit: Callable[[str], Column]) -> Column:
    """The six cells of a worksheet row after the edits ``edit(field)`` (seq and value, null for none)."""
    text = lambda field: F.when(edit(field).isNotNull(), edit(field)["value"]).otherwise(F.col(field)).alias(field)
    typed = edit("price")["value"]
    amount = T.typed_amount(typed)
    return F.struct(
        text("item"), text("description"),
        F.when(typed.isNotNull(), amount).otherwise(F.col("price")).alias("price"),
        F.when(amount.isNull(), typed).alias("price_raw"),
        text("quantity"), text("source_file"),
    )


def worksheet_history(worksheet: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per worksheet row and version, with ``valid_from`` and ``valid_to``.

    At any time the edit with the highest ``seq`` so far holds each cell.
    Version 0 is the row before any edit; each time at which a cell changes
    starts the next.  Late and repeated deliveries need no care.

    The state before an edit is a running maximum over the row's earlier
    edits.  Edits are range-partitioned by row and time, and what earlier
    partitions hold of the same row is carried in, so the history of a row edited
    very often spreads over many tasks.
    """
    value = F.coalesce(F.col("value"), F.lit("")).alias("value")
    moments = edits.where(F.col("field").isin(*WORKSHEET_FIELDS)).groupBy("row_key", "edited_at").agg(
        *(F.max(F.when(F.col("field") == f, F.struct("seq", value))).alias(f"{f}_now") for f in WORKSHEET_FIELDS)
    )
    part = ["_part", "row_key"]
    moments = materialize(
        moments.repartitionByRange("row_key", "edited_at").sortWithinPartitions("row_key", "edited_at")
    ).withColumn("_part", F.spark_partition_id())
    sofar = Window.partitionBy(*part).orderBy("edited_at").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("row_key").orderBy("_part")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*part).agg(*(F.max(f"{f}_now").alias(f) for f in WORKSHEET_FIELDS)).select(
        *part, *(F.max(f).over(earlier).alias(f"{f}_carried") for f in WORKSHEET_FIELDS)
    )
    states = moments.select("*", *(F.max(f"{f}_now").over(sofar).alias(f"{f}_sofar") for f in WORKSHEET_FIELDS)).join(
        carried, part
    )
    before = lambda f: F.greatest(f"{f}_sofar", f"{f}_carried")
    after = lambda f: F.greatest(f"{f}_sofar", f"{f}_carried", f"{f}_now")
    changes = materialize(
        states.join(worksheet, F.col("row_key") == F.col("item_key"))
        .select(*part, F.col("edited_at").alias("valid_from"), _cells(before).alias("old"), _cells(after).alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .drop("old")
    )

    places = changes.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("start")).select(
        *part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"), F.lead("start").over(across).alias("next")
    )
    inside = Window.partitionBy(*part).orderBy("valid_from")
    later = changes.join(places, part).select(
        F.col("row_key").alias("item_key"),
        (F.col("n_earlier") + F.row_number().over(inside)).alias("version"),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(inside), F.col("next")).alias("valid_to"),
        "new.*",
    )
    first_change = changes.groupBy(F.col("row_key").alias("item_key")).agg(F.min("valid_from").alias("valid_to"))
    unedited = worksheet.join(first_change, "item_key", "left").select(
        "item_key", F.lit(0).cast("bigint").alias("version"), F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
        "item", "description", "price", F.lit(None).cast("string").alias("price_raw"), "quantity", "source_file",
    )
    return unedited.unionByName(later)
