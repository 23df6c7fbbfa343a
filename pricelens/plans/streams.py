"""Streaming jobs over the input tables: each runs until the available input
is processed and returns its final state, which equals the batch result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_output_dir
from ..sources.tables import read_stream, read_table
from ..streaming import jobs as S
from . import comparison as C


def _root(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or new_output_dir(spark, job)).rstrip("/")


def streaming_registration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register price lists as requests arrive; the final registry."""
    return S.stream_registration(
        spark, read_table(spark, tables_dir, "list_registry"), read_stream(spark, tables_dir, "list_uploads"),
        _root(spark, "streaming_registration", out_dir),
    )


def streaming_best_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cheapest offer per item, maintained while raw sheet rows arrive."""
    best, _rejects = S.stream_best_offers(
        spark, read_table(spark, tables_dir, "list_registry"), read_stream(spark, tables_dir, "sheet_rows"),
        _root(spark, "streaming_best_offers", out_dir),
    )
    return best


def _stream_edits(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None):
    root = _root(spark, job, out_dir)
    C.worksheet(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/worksheet")
    worksheet = spark.read.parquet(f"{root}/worksheet")
    return S.stream_order_edits(spark, worksheet, read_stream(spark, tables_dir, "worksheet_edits"), root)


def streaming_order_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The worksheet with edits applied as they arrive."""
    return _stream_edits(spark, tables_dir, "streaming_order_edits", out_dir)[0]


def streaming_supplier_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier totals kept current while edits arrive."""
    return _stream_edits(spark, tables_dir, "streaming_supplier_totals", out_dir)[1]


def streaming_pdf_progress(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """PDF progress per document as page results arrive."""
    return S.stream_pdf_progress(
        spark, read_stream(spark, tables_dir, "pdf_pages"), _root(spark, "streaming_pdf_progress", out_dir)
    )
