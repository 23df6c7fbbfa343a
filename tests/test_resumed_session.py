"""The resumed order session against edits applied one by one."""

from __future__ import annotations

import re

from pricelens.plans import exports
from pricelens.sources.tables import read_table


def test_session_equals_edits_applied_one_by_one(spark, tables, tmp_path):
    records = {(r.path, r.row_no): r.asDict() for r in exports.resume_from_snapshot(spark, tables).collect()}
    edits = {e.seq: e for e in read_table(spark, tables, "saved_sheet_edits").collect()}
    for _, edit in sorted(edits.items()):
        record = records.get((edit.path, edit.row_no))
        if record is not None and edit.field in ("item", "description", "quantity", "source_file"):
            record[edit.field] = edit.value or ""
    ordered = {
        key: tuple(r[c] for c in ("item", "description", "quantity", "source_file"))
        for key, r in records.items() if not re.fullmatch(r"([+-]?0+)?", (r["quantity"] or "").strip())
    }
    for _ in range(2):  # a rerun replaces all outputs
        found = exports.resumed_order_session(spark, tables, str(tmp_path)).collect()
    # A line break inside a cell may change its form on the way, nothing else.
    assert {(r.path, r.row_no): (r.item, r.description, r.quantity, r.source_file) for r in found} == ordered
    assert len(found) == len(ordered) > 0


def test_sheets_are_written_by_several_tasks(spark, tables, tmp_path):
    exports.resumed_order_session(spark, tables, str(tmp_path))
    assert len({file.name.split("-")[1] for file in (tmp_path / "sheets").rglob("part-*")}) > 1
