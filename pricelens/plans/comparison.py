"""Comparison jobs over the registry and the raw sheet rows.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; ``compare_price_lists`` also writes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import offers as O
from ..operators import worksheet as W
from ..session import new_output_dir
from ..sources.tables import read_table
from ..sources.workbooks import decode_workbooks
from . import reference_sql as R

MAPPING_CHECK_SQL = R.with_ctes(R.MAPPED_CTES, """
SELECT source, header_idx, header, item_pos::INTEGER AS item_pos, price_pos::INTEGER AS price_pos,
       description_pos::INTEGER AS description_pos,
       item_pos IS NOT NULL AND price_pos IS NOT NULL AND description_pos IS NOT NULL AS usable
FROM layouts""")

MAPPED_COLUMNS_SQL = R.with_ctes(R.MAPPED_CTES, "SELECT * FROM mapped")

NORMALIZED_OFFERS_SQL = R.with_ctes(R.OFFERS_CTES, "SELECT * FROM offers")

INGEST_REJECTS_SQL = R.with_ctes(R.OFFERS_CTES, f"""
SELECT source, 'source' AS stage, CASE WHEN has_rows THEN header_idx::BIGINT END AS position,
       CASE WHEN NOT has_rows THEN '{O.REASON_NO_ROWS}' WHEN header IS NULL THEN '{O.REASON_NO_HEADER}'
            ELSE '{O.REASON_NAME_NOT_IN_HEADER}' END AS reason
FROM layouts
WHERE item_col IS NOT NULL AND price_col IS NOT NULL AND description_col IS NOT NULL
  AND (item_pos IS NULL OR price_pos IS NULL OR description_pos IS NULL)
UNION ALL
SELECT source, 'price', row_idx, '{O.REASON_PRICE}' FROM all_offers WHERE price IS NULL""")

BEST_OFFERS_SQL = R.with_ctes(R.BEST_CTES, "SELECT * FROM best")

SORTED_WORKSHEET_SQL = R.with_ctes(R.WORKSHEET_CTES, "SELECT * FROM worksheet")

ITEM_CODE_KEYS_SQL = R.with_ctes(R.MAPPED_CTES, f"""
SELECT item_cell, {R.item_display('item_cell')} AS item, {R.item_key('item_cell')} AS item_key, count(*) AS n_rows
FROM mapped GROUP BY item_cell""")

PRICE_CELL_VALUES_SQL = R.with_ctes(R.MAPPED_CTES, f"""
SELECT price_cell, {R.offer_price('price_cell')} AS price, {R.offer_price('price_cell')} IS NULL AS rejected,
       count(*) AS n_rows
FROM mapped GROUP BY price_cell""")

# Rows shown per workbook before a header is chosen.
PREVIEW_ROWS = 20

SHEET_PREVIEW_SQL = f"""
SELECT DISTINCT ON (source, row_idx) source, row_idx, list_transform(cells, lambda c: coalesce(c, '')) AS cells
FROM sheet_rows WHERE row_idx < {PREVIEW_ROWS}
"""


def inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The registry and the raw sheet rows under ``tables_dir``."""
    return read_table(spark, tables_dir, "list_registry"), read_table(spark, tables_dir, "sheet_rows")


def sheet_preview(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` physical rows of every workbook, missing cells as ''.

    The filter on ``row_idx`` reaches the Parquet scan, so only the first
    rows of each file are decoded past the row-group statistics.
    """
    rows = read_table(spark, tables_dir, "sheet_rows").where(F.col("row_idx") < n)
    return rows.dropDuplicates(["source", "row_idx"]).select(
        "source", "row_idx", F.transform("cells", lambda c: F.coalesce(c, F.lit(""))).alias("cells")
    )


def mapping_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row and column positions of every registered list."""
    return O.mapping_check(*inputs(spark, tables_dir))


def mapped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item, price and description cells of every data row of usable lists."""
    return O.mapped_columns(*inputs(spark, tables_dir))


def normalized_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted offers with normalised item keys and decimal prices."""
    return O.normalized_offers(*inputs(spark, tables_dir))


def price_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted offers, each physical row once, without their descriptions (null)."""
    mapped = O.without_copies(O.mapped_columns(*inputs(spark, tables_dir), dedupe=False))
    return O.offers_from_mapped(mapped).where(F.col("price").isNotNull()).select(*O.OFFER_COLUMNS)


def repeated_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accepted offers with copies of rows left in, for minima and distinct values."""
    return O.normalized_offers(*inputs(spark, tables_dir), dedupe=False)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists that cannot be read or mapped, and rows whose price does not parse."""
    return O.ingest_rejects(*inputs(spark, tables_dir))


def best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest offer per item key over all registered lists.

    Copies of a row cannot change a minimum, so the offers are not
    de-duplicated first: that saves a full shuffle of the sheet rows.
    """
    return O.best_offers(O.offers_from_mapped(O.mapped_columns(*inputs(spark, tables_dir), dedupe=False)))


def worksheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted order worksheet (winners in worksheet order)."""
    return W.sorted_worksheet(best_offers(spark, tables_dir))


def sorted_worksheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted order worksheet (winners in worksheet order)."""
    return worksheet(spark, tables_dir)


def write_comparison(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Run the comparison once and write its tables under ``out``.

    The per-source layouts (one row per list) and the mapped offer rows
    (three cells per row, far smaller than the raw rows) are written first;
    the rejects and the sorted worksheet are then derived from those tables,
    so the raw sheet rows are read by one set of passes only, and a lost
    executor never sends the job back to them.  Returns ``(worksheet,
    rejects)`` as written.  Every table is overwritten.
    """
    return _write_comparison(*inputs(spark, tables_dir), out)


def write_offer_rows(registry: DataFrame, sheet_rows: DataFrame, out: str) -> DataFrame:
    """Write the layouts, the mapped offer rows and the rejects under ``out``; return the accepted offers."""
    spark = registry.sparkSession
    O.source_layouts(registry, sheet_rows).write.mode("overwrite").parquet(f"{out}/layouts")
    layouts = spark.read.parquet(f"{out}/layouts")
    offers_all = O.offers_from_mapped(O.mapped_columns(registry, sheet_rows, layouts, dedupe=False))
    offers_all.write.mode("overwrite").parquet(f"{out}/offer_rows")
    rows = spark.read.parquet(f"{out}/offer_rows")
    O.source_rejects(layouts).unionByName(O.price_rejects(rows).distinct()).write.mode("overwrite").parquet(
        f"{out}/rejects"
    )
    return rows.where(F.col("price").isNotNull())


def _write_comparison(registry: DataFrame, sheet_rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    spark = registry.sparkSession
    best = O.best_offers(write_offer_rows(registry, sheet_rows, out))
    W.sorted_worksheet(best).write.mode("overwrite").parquet(f"{out}/worksheet")
    return spark.read.parquet(f"{out}/worksheet"), spark.read.parquet(f"{out}/rejects")


def compare_price_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole comparison job.

    Reads the registry and raw rows with declared schemas, skips lists with
    an unset column, writes the rejects and the ordered worksheet as Parquet
    tables under ``out_dir`` (replacing earlier outputs of the job), and
    returns the worksheet as written.  A rerun, or a restart after a stop,
    overwrites every table, so outputs never hold duplicates.
    """
    out = (out_dir or new_output_dir(spark, "compare_price_lists")).rstrip("/")
    return write_comparison(spark, tables_dir, out)[0]


def compare_workbooks(registry: DataFrame, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compare the workbooks in a folder and return the sorted worksheet.

    ``registry`` names each workbook by its path and chooses its header row and
    columns; other files are ignored.  Cells of empty text count as missing, also in
    header rows.  Written under ``out_dir`` next to the tables of
    ``compare_price_lists``: the decoded rows (``workbook_rows``), the files that cannot be
    read (``unread_workbooks``) and registered paths without a file (``missing_workbooks``).
    """
    spark = registry.sparkSession
    out = (out_dir or new_output_dir(spark, "compare_workbooks")).rstrip("/")
    plain = lambda path: F.regexp_replace(path, "^file:/+", "/")
    cells = F.transform("cells", lambda cell: F.when(cell != "", cell))
    decode_workbooks(spark, folder).select(
        plain("path").alias("source"), "row_idx", cells.alias("cells"), "error"
    ).write.mode("overwrite").parquet(f"{out}/workbook_rows")
    rows = spark.read.parquet(f"{out}/workbook_rows")
    registry = registry.withColumn("source", plain("source"))
    rows.where("error is not null").select("source", "error").write.mode("overwrite").parquet(f"{out}/unread_workbooks")
    registry.select("source").join(rows, "source", "left_anti").write.mode("overwrite").parquet(
        f"{out}/missing_workbooks"
    )
    return _write_comparison(registry, rows.where("row_idx is not null").drop("error"), out)[0]


def item_code_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw item cell with its shown item and comparison key."""
    mapped = O.mapped_columns(*inputs(spark, tables_dir), dedupe=False).select("source", "row_idx", "item_cell").distinct()
    from ..functions import text as T

    return (
        mapped.groupBy("item_cell")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("item_cell", T.item_display("item_cell").alias("item"), T.item_key("item_cell").alias("item_key"), "n_rows")
    )


def price_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw price cell with the offer price it yields."""
    mapped = O.mapped_columns(*inputs(spark, tables_dir), dedupe=False).select("source", "row_idx", "price_cell").distinct()
    from ..functions import text as T

    return (
        mapped.groupBy("price_cell")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "price_cell",
            T.offer_price("price_cell").alias("price"),
            T.offer_price("price_cell").isNull().alias("rejected"),
            "n_rows",
        )
    )
