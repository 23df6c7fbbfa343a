"""Late-arrival counts stay exact when one cell holds most of the edit log."""

from __future__ import annotations

import datetime as dt
import random

from pricelens.operators import worksheet as W


def test_hot_cell_spread_over_partitions(spark):
    # Made-up edit log: one cell with most of the edits, timestamps shuffled.
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for seq in range(1, 3001):
        key = "hot" if seq % 10 else f"k{seq % 7}"
        rows.append((seq, key, "quantity", str(seq), base + dt.timedelta(minutes=rng.randint(0, 100000))))
    rows += rows[:50]  # repeated deliveries
    df = spark.createDataFrame(rows, "seq long, row_key string, field string, value string, edited_at timestamp")
    got = {(r.row_key, r.field): (r.n_edits, r.n_out_of_order, r.last_value) for r in W.edit_history(df).collect()}
    expected = {}
    for key in {r[1] for r in rows}:
        cell = sorted({r for r in rows if r[1] == key})
        late, top = 0, None
        for _seq, _k, _f, _v, ts in cell:
            if top is not None and ts < top:
                late += 1
            top = ts if top is None else max(top, ts)
        expected[(key, "quantity")] = (len(cell), late, cell[-1][3])
    assert got == expected
