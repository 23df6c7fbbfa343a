"""Input hygiene: rows delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .joins import broadcast_if_small

# Hashes are eight bytes each, so more of them than of other rows may be sent to every task.
MOST_HASHES = 1_000_000


def repeated_rows(df: DataFrame, table: str, row_id: F.Column) -> DataFrame:
    """Rows equal in every column (nulls equal) that occur two or more times.

    Rows are counted by a hash first, so that only those whose hash occurs again
    are grouped whole: few rows are copies, and whole rows fill a task's memory.
    """
    cols = df.columns
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_hash")
    return (
        hashed.join(broadcast_if_small(materialize(again), MOST_HASHES), "_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table).alias("tbl"), row_id.alias("row_id"), "copies")
    )


def repeated_deliveries(sheet_rows: DataFrame, edits: DataFrame, pages: DataFrame) -> DataFrame:
    """Repeated rows of the raw sheet rows, the edit log and the PDF page log."""
    sheet = repeated_rows(
        sheet_rows, "sheet_rows", F.concat_ws("|", F.col("source"), F.col("row_idx").cast("string"))
    )
    edit = repeated_rows(edits, "worksheet_edits", F.col("seq").cast("string"))
    page = repeated_rows(
        pages, "pdf_pages", F.concat(F.col("source"), F.lit("|"), F.coalesce(F.col("page").cast("string"), F.lit("")))
    )
    return sheet.unionByName(edit).unionByName(page)
