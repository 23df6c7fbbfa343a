"""PDF jobs: page units, progress, rejects and text lines of positioned words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import offers as O
from ..operators import pdf as P
from ..operators import worksheet as W
from ..operators.ranking import with_position
from ..session import new_output_dir
from ..sources.tables import read_table
from ..sources.workbooks import decode_workbooks, write_workbooks

_PAGES = "(SELECT DISTINCT * FROM pdf_pages)"
_STATUS = f"""(SELECT source, page, CASE WHEN bool_or(error IS NULL) THEN 'ok' ELSE 'failed' END AS status
  FROM {_PAGES} WHERE page IS NOT NULL GROUP BY source, page)"""

PDF_PAGE_UNITS_SQL = f"""
WITH docs AS (SELECT source, max(n_pages) AS n_pages FROM {_PAGES} GROUP BY source),
units AS (SELECT source, unnest(range(1, n_pages + 1))::INTEGER AS page FROM docs WHERE n_pages >= 1)
SELECT u.source, u.page, coalesce(s.status, 'missing') AS status
FROM units u LEFT JOIN {_STATUS} s USING (source, page)
"""

PDF_PAGE_REPORT_SQL = f"""
WITH docs AS (SELECT source, max(n_pages) AS n_pages FROM {_PAGES} GROUP BY source),
st AS (SELECT source, count(*) AS pages_done, count(*) FILTER (WHERE status = 'failed') AS pages_failed
       FROM {_STATUS} GROUP BY source)
SELECT d.source, d.n_pages, d.n_pages IS NOT NULL AS readable, coalesce(st.pages_done, 0) AS pages_done,
       coalesce(st.pages_failed, 0) AS pages_failed,
       CASE WHEN d.n_pages > 0 THEN floor(100 * coalesce(st.pages_done, 0) / d.n_pages)::INTEGER END AS percent
FROM docs d LEFT JOIN st USING (source)
"""

PDF_PAGE_REJECTS_SQL = f"""
SELECT source, page, error FROM {_PAGES} p
WHERE error IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {_PAGES} q WHERE q.source = p.source AND q.page = p.page AND q.error IS NULL)
"""

PDF_WORD_LINES_SQL = """
WITH w AS (SELECT DISTINCT * FROM page_words),
s AS (
  SELECT *, CASE WHEN max(bottom) OVER prior IS NULL OR top > max(bottom) OVER prior THEN 1 ELSE 0 END AS new_line
  FROM w
  WINDOW prior AS (PARTITION BY source, page ORDER BY top, bottom, x0, x1, text
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (
  SELECT *, sum(new_line) OVER (PARTITION BY source, page ORDER BY top, bottom, x0, x1, text
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS line_no
  FROM s)
SELECT source, page, line_no, min(top) AS top, max(bottom) AS bottom, count(*) AS n_words,
       string_agg(text, ' ' ORDER BY x0, x1, text) AS text
FROM l GROUP BY source, page, line_no
"""


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pdf_pages")


def pdf_page_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of every readable document with its status."""
    return P.page_units(_pages(spark, tables_dir))


def pdf_page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: page count, pages processed and failed, progress percent."""
    return P.page_report(_pages(spark, tables_dir))


def pdf_page_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that cannot be opened and pages whose extraction failed."""
    return P.page_rejects(_pages(spark, tables_dir))


def pdf_word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of every page, grouped from positioned words."""
    return P.word_lines(read_table(spark, tables_dir, "page_words"))


WORKBOOK_ROUNDTRIP_SQL = """
WITH r AS (
  SELECT DISTINCT ON (source, row_idx) source, row_idx,
         list_transform(cells, lambda c: CASE WHEN c = '' THEN NULL ELSE c END) AS c
  FROM sheet_rows),
t AS (
  SELECT source, row_idx, c,
         list_position(list_reverse(list_transform(c, lambda x: x IS NOT NULL)), true) AS p
  FROM r),
n AS (SELECT source, row_idx, CASE WHEN p IS NULL OR p = 0 THEN []::VARCHAR[] ELSE c[1:len(c) - p + 1] END AS cells FROM t)
SELECT n.source, n.row_idx, n.cells FROM n
JOIN (SELECT source, max(row_idx) FILTER (WHERE len(cells) > 0) AS last_row FROM n GROUP BY source) l USING (source)
WHERE n.row_idx <= l.last_row
"""


# Column names chosen for PDF price lists: item code, price, description.
PDF_COLUMNS = ("Codice", "Prezzo", "Descrizione")


def _tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_tables(_pages(spark, tables_dir), read_table(spark, tables_dir, "page_words"))


def _written_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracted tables, written once for jobs that read them several times."""
    tables = _tables(spark, tables_dir)
    folder = new_output_dir(spark, "pdf_tables")
    tables.write.parquet(folder)
    return spark.read.schema(tables.schema).parquet(folder)


def extract_pdf_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of every readable page, as rows of cells (header row first)."""
    return _tables(spark, tables_dir)


def stack_pdf_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's tables stacked into one sheet, in page order."""
    return P.stack_tables(_written_tables(spark, tables_dir))


def pdf_extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: pages processed, progress percent and tables found."""
    return P.extraction_summary(_pages(spark, tables_dir), _tables(spark, tables_dir))


def pdf_tables_to_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole PDF job: extract the tables of readable pages, stack them and
    write one workbook per document (sheet 'Tables', no header or index).

    Documents without tables get no workbook.  Returns ``source, path,
    n_rows`` per written workbook.
    """

    folder = (out_dir or new_output_dir(spark, "pdf_tables_to_workbooks")).rstrip("/") + "/workbooks"
    written = write_workbooks(stack_pdf_tables(spark, tables_dir), folder, sheet_name="Tables")
    return written


def _header_positions(tables: DataFrame, columns) -> DataFrame:
    """Per table: the 1-based place of each name in its header row (``_p0``, ``_p1``, ...), 0 if absent."""
    return tables.where(F.col("row_idx") == 0).select(
        "source", "page", "table_idx",
        *[F.array_position("cells", name).cast("int").alias(f"_p{i}") for i, name in enumerate(columns)],
    )


def tables_without_columns(tables: DataFrame, columns=PDF_COLUMNS) -> DataFrame:
    """Tables that a comparison skips: ``source, page, table_idx`` and the ``missing`` column names."""
    absent = F.array(*[F.when(F.col(f"_p{i}") == 0, F.lit(name)) for i, name in enumerate(columns)])
    return (
        _header_positions(tables, columns)
        .select("source", "page", "table_idx", F.array_compact(absent).alias("missing"))
        .where(F.size("missing") > 0)
    )


def pdf_table_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of PDF price lists that lack a column the comparison needs."""
    return tables_without_columns(_tables(spark, tables_dir))


def pdf_offer_rows(tables: DataFrame, columns=PDF_COLUMNS, first_source_ord: int = 0) -> DataFrame:
    """Mapped rows of extracted tables, ready for the offer rules.

    Each table's header row names its columns; the item, price and
    description cells are picked by exact name, tables lacking a name are
    skipped.  Each document has its own decimal mark, the one that more of its
    prices show (a comma if neither does); the other mark groups thousands.
    Documents get ``source_ord`` values from ``first_source_ord`` on, in path
    order.  ``row_idx`` numbers all rows by document, page, table and row.
    """
    headers = _header_positions(tables, columns).where((F.col("_p0") > 0) & (F.col("_p1") > 0) & (F.col("_p2") > 0))
    docs = with_position(tables.select("source").distinct(), ["source"], name="_rank").select(
        "source", (F.col("_rank") - 1 + F.lit(first_source_ord)).cast("bigint").alias("source_ord")
    )
    rows = tables.join(headers, ["source", "page", "table_idx"]).where(F.col("row_idx") > 0).join(docs, "source")
    rows = with_position(rows, ["source", "page", "table_idx", "row_idx"], name="_g")
    price_text = F.get("cells", F.col("_p1") - 1)
    shows = lambda regex: F.count(F.when(F.trim(price_text).rlike(regex), 1))
    marks = rows.groupBy("source").agg(
        (shows(r"\.(\d{1,2}|\d{4,})$") > shows(r",(\d{1,2}|\d{4,})$")).alias("_point")
    )
    rows = rows.join(marks, "source")
    plain = F.when(F.col("_point"), F.translate(price_text, ",", "")).otherwise(
        F.translate(F.translate(price_text, ".", ""), ",", ".")
    )
    return rows.select(
        "source", "source_ord", F.col("_g").alias("row_idx"),
        T.na_to_null(F.get("cells", F.col("_p0") - 1)).alias("item_cell"),
        T.na_to_null(plain).alias("price_cell"),
        T.na_to_null(F.get("cells", F.col("_p2") - 1)).alias("description_cell"),
    )


def compare_pdf_price_lists(spark: SparkSession, tables_dir: str, with_workbooks: bool = True) -> DataFrame:
    """The comparison over PDF price lists, alongside registered workbooks.

    Tables extracted from readable PDF pages become offers under the same
    rules as workbook rows; PDF documents rank after every registered
    workbook in the tie rule.  Returns the sorted worksheet.
    """

    registry = read_table(spark, tables_dir, "list_registry")
    top = registry.agg(F.max("source_ord")).first()[0] if with_workbooks else None
    tables = _written_tables(spark, tables_dir)
    pdf_rows = pdf_offer_rows(tables, first_source_ord=(int(top) + 1) if top is not None else 0)
    offers = O.offers_from_mapped(pdf_rows)
    if with_workbooks:
        sheet_rows = read_table(spark, tables_dir, "sheet_rows")
        offers = offers.unionByName(O.offers_from_mapped(O.mapped_columns(registry, sheet_rows, dedupe=False)))
    return W.sorted_worksheet(O.best_offers(offers.where(F.col("price").isNotNull())))


def workbook_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every list's raw rows as one workbook per source and read them back.

    Both sides are normalised the same way (empty text as null, trailing
    nulls cut, rows after the last filled row dropped); the returned rows are
    those read back from the files, keyed by the source they were written for.
    Files that cannot be read are listed in ``read_errors`` under ``out_dir``.
    """
    out = (out_dir or new_output_dir(spark, "workbook_roundtrip")).rstrip("/")
    folder = f"{out}/workbooks"
    sheet_rows = read_table(spark, tables_dir, "sheet_rows").distinct()
    # Writing the index table runs the workbook writers once.
    write_workbooks(sheet_rows, folder).write.mode("overwrite").parquet(f"{out}/written")
    index = spark.read.parquet(f"{out}/written").select(
        "source", F.regexp_replace("path", "^(file:)?/+", "file:/").alias("path")
    )
    # Every file is decoded once, for the rows and for the errors.
    decode_workbooks(spark, folder).write.mode("overwrite").parquet(f"{out}/workbook_rows")
    decoded = spark.read.parquet(f"{out}/workbook_rows")
    decoded.where("error is not null").select("path", "error").write.mode("overwrite").parquet(f"{out}/read_errors")
    rows = decoded.where("row_idx is not null").join(index, "path")
    return normalize_sheet_rows(rows.select("source", "row_idx", "cells", "last_row"))


def normalize_sheet_rows(rows: DataFrame) -> DataFrame:
    """Empty text as null, trailing nulls cut, rows after the sheet's last filled row (``last_row``) dropped."""
    cleaned = F.transform(F.coalesce(F.col("cells"), F.array()), lambda c: F.when(c != "", c))
    filled = F.transform(F.reverse(F.col("_c")), lambda c: c.isNotNull())
    last = F.array_position(filled, True)
    trimmed = rows.withColumn("_c", cleaned).withColumn(
        "cells", F.when(last == 0, F.array().cast("array<string>")).otherwise(F.slice("_c", 1, F.size("_c") - last + 1))
    )
    return trimmed.where(F.col("row_idx") <= F.col("last_row")).select("source", "row_idx", "cells")
