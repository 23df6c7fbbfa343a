"""PDF price lists: page units, progress, failures and table reconstruction.

Page decoding happens upstream; these jobs start from the page log
(``pdf_pages``) and from positioned words (``page_words``).  Every
reconstruction step is a window or aggregate partitioned by (source, page),
so one task holds one page at a time however large a document is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import broadcast_if_small
from .ranking import with_position


def _distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates()


def document_pages(pages: DataFrame) -> DataFrame:
    """Per document: the largest non-null page count among its rows."""
    return _distinct_pages(pages).groupBy("source").agg(F.max("n_pages").alias("n_pages"))


def page_status(pages: DataFrame) -> DataFrame:
    """Per (source, page) with a row: 'ok' when some row has no error, else 'failed'."""
    return (
        _distinct_pages(pages)
        .where(F.col("page").isNotNull())
        .groupBy("source", "page")
        .agg(F.bool_or(F.col("error").isNull()).alias("_ok"))
        .select("source", "page", F.when(F.col("_ok"), "ok").otherwise("failed").alias("status"))
    )


def page_units(pages: DataFrame) -> DataFrame:
    """One row per page 1..n_pages of every readable document, with its status
    ('ok', 'failed' or 'missing' when the log has no row for it)."""
    docs = document_pages(pages).where(F.col("n_pages") >= 1)
    units = docs.select("source", F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page"))
    return units.join(page_status(pages), ["source", "page"], "left").select(
        "source", "page", F.coalesce(F.col("status"), F.lit("missing")).alias("status")
    )


def page_report(pages: DataFrame) -> DataFrame:
    """Per document: page count, pages processed and failed, and progress percent."""
    status = page_status(pages).groupBy("source").agg(
        F.count(F.lit(1)).alias("pages_done"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("pages_failed"),
    )
    docs = document_pages(pages)
    return docs.join(status, "source", "left").select(
        "source",
        F.col("n_pages").cast("int").alias("n_pages"),
        F.col("n_pages").isNotNull().alias("readable"),
        F.coalesce(F.col("pages_done"), F.lit(0)).cast("bigint").alias("pages_done"),
        F.coalesce(F.col("pages_failed"), F.lit(0)).cast("bigint").alias("pages_failed"),
        F.when(F.col("n_pages") > 0, F.floor(F.lit(100) * F.coalesce("pages_done", F.lit(0)) / F.col("n_pages")))
        .cast("int")
        .alias("percent"),
    )


def page_rejects(pages: DataFrame) -> DataFrame:
    """Failed pages (and documents that cannot be opened, with a null page).

    A page that also has a row without error was read and is not rejected.
    """
    distinct = _distinct_pages(pages)
    read_ok = distinct.where(F.col("error").isNull() & F.col("page").isNotNull()).select("source", "page").distinct()
    failed = distinct.where(F.col("error").isNotNull()).select("source", "page", "error")
    return failed.join(read_ok, ["source", "page"], "left_anti")


def word_lines(words: DataFrame) -> DataFrame:
    """Group the words of each page into text lines.

    Two words share a line when their [top, bottom] intervals overlap; lines
    are the transitive closure.  Sorted by top, a word opens a new line when
    its top lies below the largest bottom seen so far on the page.  Returns
    per line its 1-based number, extent, word count and text (words by x0,
    then x1, then text).  Exactly repeated words count once.
    """
    starts = _words_with_lines(words)
    return starts.groupBy("source", "page", "line_no").agg(
        F.min("top").alias("top"),
        F.max("bottom").alias("bottom"),
        F.count(F.lit(1)).alias("n_words"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("x0", "x1", "text"))), lambda s: s["text"]), " "
        ).alias("text"),
    )


# Words closer than this (points) on a header line belong to one header cell.
HEADER_WORD_GAP = 8.0
# A word whose left edge lies up to this far left of a column's anchor still
# belongs to that column (small horizontal jitter).
ANCHOR_TOLERANCE = 4.0


def _words_with_lines(words: DataFrame) -> DataFrame:
    """Distinct words with the line number they belong to on their page.

    The words are shuffled once, by page; removing copies and all windows over
    pages, lines and tables keep that partitioning.
    """
    w = Window.partitionBy("source", "page").orderBy("top", "bottom", "x0", "x1", "text")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        words.repartition("source", "page")
        .dropDuplicates()
        .withColumn("_reach", F.max("bottom").over(prior))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("top") > F.col("_reach")), 1).otherwise(0))
        .withColumn("line_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .drop("_reach", "_new")
    )


def _words_in_tables(placed: DataFrame) -> DataFrame:
    """The words that lie in tables, with ``table_idx`` and ``row_idx``.

    A gap larger than the height of the lines on either side starts a new
    block (row spacing inside a table is tighter than a text line).  Blocks
    of two or more lines are tables; ``table_idx`` numbers them from 1 on
    each page and ``row_idx`` numbers their lines from 0.
    """
    lines = Window.partitionBy("source", "page").orderBy("line_no")
    this, above = lines.rangeBetween(0, 0), lines.rangeBetween(-1, -1)
    top, bottom = F.min("top").over(this), F.max("bottom").over(this)
    top_above, bottom_above = F.min("top").over(above), F.max("bottom").over(above)
    gap = top - bottom_above
    starts = gap.isNull() | (gap > F.greatest(bottom - top, bottom_above - top_above))
    first = F.max(F.when(F.col("_starts"), F.col("line_no"))).over(lines.rangeBetween(Window.unboundedPreceding, 0))
    return (
        placed.withColumn("_starts", starts)
        .withColumn("_first", first)
        .withColumn("_last", F.max("line_no").over(Window.partitionBy("source", "page", "_first")))
        .where(F.col("_last") > F.col("_first"))
        .withColumn("table_idx", F.dense_rank().over(Window.partitionBy("source", "page").orderBy("_first")).cast("int"))
        .withColumn("row_idx", (F.col("line_no") - F.col("_first")).cast("bigint"))
        .drop("_starts", "_first", "_last")
    )


def extract_tables(pages: DataFrame, words: DataFrame) -> DataFrame:
    """Reconstruct the tables of every readable page from positioned words.

    Lines come from vertical overlap, tables from vertical gaps, and columns
    from the table's first (header) line: its words, merged into cells when
    close together, give each column's left edge.  Every word goes to the
    column with the largest left edge not right of it, so a long description
    that runs under the next column does not open a column of its own.
    Returns ``source, page, table_idx, row_idx, cells`` with the header as
    row 0.  Pages whose extraction failed give no rows.
    """
    readable = pages.where(F.col("error").isNull() & F.col("page").isNotNull()).select("source", "page").distinct()
    placed = _words_in_tables(_words_with_lines(words.join(readable, ["source", "page"], "left_semi")))
    # Header words that begin a cell are the column anchors.
    table = Window.partitionBy("source", "page", "table_idx")
    gap = F.col("x0") - F.lag("x1").over(table.orderBy("row_idx", "x0", "x1", "text"))
    begins = (F.col("row_idx") == 0) & (gap.isNull() | (gap > HEADER_WORD_GAP))
    cols = (
        placed.withColumn("_anchor", F.when(begins, F.col("x0")))
        .withColumn("anchors", F.sort_array(F.collect_list("_anchor").over(table)))
        .withColumn(
            "col", F.greatest(F.size(F.filter("anchors", lambda a: a <= F.col("x0") + ANCHOR_TOLERANCE)), F.lit(1))
        )
    )
    cells = cols.groupBy("source", "page", "table_idx", "row_idx", "col").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("x0", "x1", "text"))), lambda s: s["text"]), " ").alias("text"),
        F.first("anchors").alias("anchors"),
    )
    return cells.groupBy("source", "page", "table_idx", "row_idx").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "text"))).alias("_m"),
        F.first("anchors").alias("anchors"),
    ).select(
        "source", "page", "table_idx", "row_idx",
        F.transform(F.sequence(F.lit(1), F.size("anchors")), lambda i: F.coalesce(F.col("_m")[i], F.lit(""))).alias("cells"),
    )


def stack_tables(tables: DataFrame) -> DataFrame:
    """Stack each document's tables into one sheet.

    Tables follow in page order, rows in order; every row is padded with nulls
    to the document's widest table, and a blank row follows every table,
    the last included.  Returns ``source, row_idx, cells`` like raw sheet
    rows, numbered from 0 per document without a single-task window.
    """
    width = tables.groupBy("source").agg(F.max(F.size("cells")).alias("_w"))
    ends = tables.groupBy("source", "page", "table_idx").agg((F.max("row_idx") + 1).alias("row_idx")).select(
        "source", "page", "table_idx", "row_idx", F.lit(None).cast("array<string>").alias("cells")
    )
    rows = tables.unionByName(ends).join(width, "source").select(
        "source", "page", "table_idx", "row_idx",
        F.when(F.col("cells").isNull(), F.array_repeat(F.lit(None).cast("string"), F.col("_w")))
        .otherwise(F.concat(F.col("cells"), F.array_repeat(F.lit(None).cast("string"), F.col("_w") - F.size("cells"))))
        .alias("cells"),
    )
    ranked = with_position(rows, ["source", "page", "table_idx", "row_idx"], name="_g")
    # One row per document: broadcast after a bounded count, so a very large
    # document is not gathered by a shuffle join on its name.
    first = broadcast_if_small(ranked.groupBy("source").agg(F.min("_g").alias("_g0")))
    return ranked.join(first, "source").select(
        "source", (F.col("_g") - F.col("_g0")).cast("bigint").alias("row_idx"), "cells"
    )


def extraction_summary(pages: DataFrame, tables: DataFrame) -> DataFrame:
    """Per document: pages processed, progress percent and tables found."""
    found = tables.select("source", "page", "table_idx").distinct().groupBy("source").agg(
        F.count(F.lit(1)).alias("n_tables")
    )
    return page_report(pages).join(found, "source", "left").select(
        "source", "n_pages", "pages_done", "percent",
        F.coalesce(F.col("n_tables"), F.lit(0)).cast("bigint").alias("n_tables"),
    )
