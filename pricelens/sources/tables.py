"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps the plan independent of file footers and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Registered price lists: the user's header row and column choices per workbook.
LIST_REGISTRY = (
    "source string, source_ord bigint, header_idx int, item_col string, "
    "price_col string, description_col string, registered_at timestamp"
)
# Registration requests, in arrival (upload_id) order.
LIST_UPLOADS = (
    "upload_id bigint, source string, requested_at timestamp, header_idx int, "
    "item_col string, price_col string, description_col string"
)
# Raw decoded workbook rows: one row per physical row of a workbook's first sheet.
SHEET_ROWS = "source string, row_idx bigint, cells array<string>"
# Cell edits of the comparison worksheet, in seq order.
WORKSHEET_EDITS = "seq bigint, row_key string, field string, value string, edited_at timestamp"
# Saved order sheets as delimited text with their dialect.
SAVED_WORKSHEETS = (
    "path string, saved_at timestamp, sep string, decimal_mark string, "
    "thousands_mark string, content string"
)
# Cell edits of reopened order sheets; a record is named by its file and its number in it.
SAVED_SHEET_EDITS = "seq bigint, path string, row_no bigint, field string, value string, edited_at timestamp"
# Page log of PDF price lists.
PDF_PAGES = "source string, page int, n_pages int, error string"
# Positioned words of readable PDF pages (points, top of page is 0).
PAGE_WORDS = "source string, page int, x0 double, x1 double, top double, bottom double, text string"

SCHEMAS = {
    "list_registry": LIST_REGISTRY,
    "list_uploads": LIST_UPLOADS,
    "sheet_rows": SHEET_ROWS,
    "worksheet_edits": WORKSHEET_EDITS,
    "saved_worksheets": SAVED_WORKSHEETS,
    "saved_sheet_edits": SAVED_SHEET_EDITS,
    "pdf_pages": PDF_PAGES,
    "page_words": PAGE_WORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"



def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read one input table as a stream: the files inside the table's folder,
    or, when the table is a single file, files with its name in ``tables_dir``.

    A micro-batch takes files of up to ``bytes_per_trigger`` in all.  Jobs rewrite
    their state in every micro-batch, so a table of many small files must not need
    one for each.

    Whether the table is a folder is read from Spark's own file listing, so
    the check works on any file system Spark can read.
    """
    path = table_path(tables_dir, name)
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    listed = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    in_folder = any(f.rstrip("/").split("/")[-2:-1] == [leaf] for f in listed)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    if in_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", leaf).parquet(tables_dir)
