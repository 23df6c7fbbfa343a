"""The comparison queries return the rows their reference SQL states."""

from __future__ import annotations

import pytest

from pricelens.plans import comparison as C

from .conftest import assert_same_rows

CASES = [
    (C.sheet_preview, C.SHEET_PREVIEW_SQL),
    (C.mapping_check, C.MAPPING_CHECK_SQL),
    (C.mapped_columns, C.MAPPED_COLUMNS_SQL),
    (C.normalized_offers, C.NORMALIZED_OFFERS_SQL),
    (C.ingest_rejects, C.INGEST_REJECTS_SQL),
    (C.best_offers, C.BEST_OFFERS_SQL),
    (C.sorted_worksheet, C.SORTED_WORKSHEET_SQL),
    (C.item_code_keys, C.ITEM_CODE_KEYS_SQL),
    (C.price_cell_values, C.PRICE_CELL_VALUES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES[5:7], ids=[q.__name__ for q, _ in CASES[5:7]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(query(spark, odd), odd, sql)
