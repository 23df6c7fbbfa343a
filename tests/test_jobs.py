"""End-to-end jobs replace their outputs when run again."""

from __future__ import annotations

import glob

from pricelens.plans import comparison as C
from pricelens.plans import exports as X
from pricelens.plans import orders as O


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_comparison_rerun_replaces_outputs(spark, tables, tmp_path):
    out = str(tmp_path / "compare")
    first = _rows(C.compare_price_lists(spark, tables, out))
    second = _rows(C.compare_price_lists(spark, tables, out))
    assert first == second
    assert _rows(spark.read.parquet(f"{out}/worksheet")) == first
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.distinct().count() == C.ingest_rejects(spark, tables).count()


def test_order_session_rerun_replaces_every_output(spark, tables, tmp_path):
    out = str(tmp_path / "session")
    first = _rows(X.order_session(spark, tables, out))
    files_before = sorted(p.rsplit("/", 1)[-1].split("-")[0] for p in glob.glob(f"{out}/**/*.csv", recursive=True))
    second = _rows(X.order_session(spark, tables, out))
    files_after = sorted(p.rsplit("/", 1)[-1].split("-")[0] for p in glob.glob(f"{out}/**/*.csv", recursive=True))
    assert first == second == _rows(O.supplier_totals(spark, tables))
    assert files_before == files_after
    edited = spark.read.parquet(f"{out}/edited_worksheet")
    assert edited.count() == edited.select("item_key").distinct().count()


def test_edits_applied_twice_give_the_same_table(spark, tables, tmp_path):
    out = str(tmp_path / "edits")
    assert _rows(O.apply_order_edits(spark, tables, out)) == _rows(O.apply_order_edits(spark, tables, out))
