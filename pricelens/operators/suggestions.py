"""Suggest the header row and columns of price lists, learned from the mappings that work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .joins import broadcast_if_small
from .offers import ROLES, source_layouts

HEADER_ROWS = 20  # the rows that users are shown to choose a header from


def _name(cell: str | Column) -> Column:
    """Names are compared in lower case without white space around them."""
    return F.lower(T.strip(cell))


def name_weights(layouts: DataFrame) -> DataFrame:
    """``name, item, price, description``: how many working mappings choose a column name for each role."""
    roles = F.array(*(F.struct(F.lit(role).alias("role"), _name(f"{role}_col").alias("name")) for role in ROLES))
    chosen = layouts.where("mapped").select(F.explode(roles).alias("choice")).select("choice.*").where("name <> ''")
    return chosen.groupBy("name").agg(*(F.count(F.when(F.col("role") == role, 1)).alias(role) for role in ROLES))


def suggest_mappings(registry: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """``source, header_idx, item_col, price_col, description_col`` for every list without a working mapping.

    The header is the first of the rows shown to users that has, for every role,
    a cell whose name a working mapping uses for it.  Per role the cell whose name
    is used most often is suggested, as written; the leftmost if several are.
    All four are null where no row qualifies.
    """
    layouts = source_layouts(registry, sheet_rows)
    usable = layouts.where("mapped").select("source").distinct()
    weights = broadcast_if_small(name_weights(layouts))
    cells = (
        sheet_rows.where(F.col("row_idx") < HEADER_ROWS)
        .join(usable, "source", "left_anti")
        .select("source", "row_idx", F.posexplode("cells").alias("at", "cell"))
        .withColumn("name", _name("cell"))
        .join(weights, "name")
    )
    choice = lambda role: F.max(
        F.when(F.col(role) > 0, F.struct(F.col(role).alias("weight"), (-F.col("at")).alias("left"), F.col("cell")))
    ).cell.alias(f"{role}_col")
    headers = cells.groupBy("source", "row_idx").agg(*map(choice, ROLES)).dropna()
    first = headers.groupBy("source").agg(
        F.min(F.struct(F.col("row_idx").cast("int").alias("header_idx"), *(f"{role}_col" for role in ROLES))).alias("first")
    )
    sources = sheet_rows.select("source").distinct().join(usable, "source", "left_anti")
    return sources.join(first, "source", "left").select("source", "first.*")
