"""Streaming jobs end equal to their batch results, across micro-batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.plans import comparison as C
from pricelens.plans import documents as D
from pricelens.plans import orders as O
from pricelens.plans import streams as S
from pricelens.sources.tables import read_stream, read_table
from pricelens.streaming import jobs as J

from .conftest import assert_same_rows


def _split(df, folder, parts, seed):
    """Write ``df`` shuffled into ``parts`` files, one folder per arrival."""
    shuffled = df.withColumn("_r", F.rand(seed)).withColumn("_part", (F.col("_r") * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_r", "_part").coalesce(1).write.parquet(f"{folder}/arrival_{i}")


def _stream_dir(spark, folder, schema_name):
    from pricelens.sources.tables import SCHEMAS

    return spark.readStream.schema(SCHEMAS[schema_name]).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(folder)


def test_best_offers_over_shuffled_batches_with_restart(spark, tables, tmp_path):
    rows = read_table(spark, tables, "sheet_rows")
    # Re-deliver a slice of rows so copies land in other micro-batches.
    rows = rows.unionByName(rows.where(F.col("row_idx") % 7 == 3))
    incoming = tmp_path / "incoming"
    _split(rows, str(incoming), 4, seed=11)
    registry = read_table(spark, tables, "list_registry")
    root = str(tmp_path / "state")
    # First run sees two arrivals, the second run (a restart) the rest.
    staged = tmp_path / "staged"
    staged.mkdir()
    (incoming / "arrival_0").rename(staged / "arrival_0")
    (incoming / "arrival_1").rename(staged / "arrival_1")
    J.stream_best_offers(spark, registry, _stream_dir(spark, str(staged), "sheet_rows"), root)
    (incoming / "arrival_2").rename(staged / "arrival_2")
    (incoming / "arrival_3").rename(staged / "arrival_3")
    best, rejects = J.stream_best_offers(spark, registry, _stream_dir(spark, str(staged), "sheet_rows"), root)
    assert_same_rows(best, tables, C.BEST_OFFERS_SQL)
    price_rejects = C.INGEST_REJECTS_SQL.replace("SELECT source, 'source' AS stage", "SELECT source, 'x' AS stage")
    got = {(r.source, r.position) for r in rejects.collect()}
    from .conftest import duckdb_rows

    expected = {(r[0], r[2]) for r in duckdb_rows(tables, price_rejects)[1] if r[1] == "price"}
    assert got == expected


def test_edits_over_shuffled_batches(spark, tables, tmp_path):
    edits = read_table(spark, tables, "worksheet_edits")
    incoming = tmp_path / "edits"
    _split(edits.unionByName(edits.where(F.col("seq") % 5 == 0)), str(incoming), 3, seed=5)
    worksheet = C.worksheet(spark, tables)
    edited, totals = J.stream_order_edits(spark, worksheet, _stream_dir(spark, str(incoming), "worksheet_edits"), str(tmp_path / "s"))
    assert_same_rows(edited, tables, O.APPLY_ORDER_EDITS_SQL)
    assert_same_rows(totals, tables, O.SUPPLIER_TOTALS_SQL)


def test_pdf_progress_over_batches_with_repeats(spark, tables, tmp_path):
    pages = read_table(spark, tables, "pdf_pages")
    incoming = tmp_path / "pages"
    _split(pages.unionByName(pages), str(incoming), 3, seed=3)
    report = J.stream_pdf_progress(spark, _stream_dir(spark, str(incoming), "pdf_pages"), str(tmp_path / "s"))
    assert_same_rows(report, tables, D.PDF_PAGE_REPORT_SQL)


def test_many_small_files_arrive_in_one_micro_batch(spark, tables, tmp_path):
    edits = read_table(spark, tables, "worksheet_edits")
    edits.repartition(6).write.parquet(str(tmp_path / "worksheet_edits.parquet"))
    state = J.VersionedState(spark, str(tmp_path / "state"), {})
    stream = read_stream(spark, str(tmp_path), "worksheet_edits")
    counts = []
    last = J.run_available(stream, str(tmp_path / "checkpoint"), lambda batch, *_: counts.append(batch.count()), state)
    assert last == 0 and counts == [edits.count()]
