"""Physical plans keep the work distributed, pruned and inside the JVM."""

from __future__ import annotations

import re

from pricelens.plans import comparison as C
from pricelens.plans import documents
from pricelens.plans import orders as O
from pricelens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_comparison_runs_without_python(spark, tables):
    plan = _plan(C.best_offers(spark, tables))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_no_single_partition_steps(spark, tables):
    """Only the running sum over one row per partition (positions) may gather
    into a single partition; no data rows ever do."""
    for df in (C.sorted_worksheet(spark, tables), O.supplier_totals(spark, tables)):
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                assert "keys=[_part" in lines[i + 1], lines[i : i + 2]


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(C.sheet_preview(spark, tables))
    assert "PushedFilters: [IsNotNull(row_idx), LessThan(row_idx,20)]" in plan
    registry_scan = _plan(C.best_offers(spark, tables))
    assert "registered_at" not in registry_scan


def test_tables_are_read_without_a_shuffle(spark, tables):
    plan = _plan(read_table(spark, tables, "sheet_rows"))
    assert "Exchange" not in plan


def test_pdf_tables_take_one_scan_and_one_shuffle_of_the_words(spark, tables):
    plan = _plan(documents.extract_pdf_tables(spark, tables))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bx0#", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # the words, and the list of readable pages
