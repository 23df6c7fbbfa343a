"""Order exports and snapshots: reference SQL, brute-force loaders and round trips."""

from __future__ import annotations

import csv
import decimal
import io
import re

import duckdb
import pytest

from pricelens.plans import exports as X

from .conftest import assert_same_rows

CASES = [
    (X.export_orders, X.EXPORT_ORDERS_SQL),
    (X.save_worksheet_snapshot, X.SAVE_WORKSHEET_SNAPSHOT_SQL),
    (X.export_supplier_orders, X.EXPORT_SUPPLIER_ORDERS_SQL),
    (X.price_text_format, X.PRICE_TEXT_FORMAT_SQL),
    (X.snapshot_roundtrip, X.SNAPSHOT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), tables, sql)


PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
