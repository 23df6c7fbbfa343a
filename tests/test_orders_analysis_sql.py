"""Order and analysis queries return the rows their reference SQL states."""

from __future__ import annotations

import pytest

from pricelens.plans import analysis as A
from pricelens.plans import orders as O

from .conftest import assert_same_rows

CASES = [
    (O.apply_order_edits, O.APPLY_ORDER_EDITS_SQL),
    (O.quantity_amounts, O.QUANTITY_AMOUNTS_SQL),
    (O.supplier_totals, O.SUPPLIER_TOTALS_SQL),
    (O.ordered_lines, O.ORDERED_LINES_SQL),
    (O.find_first, O.FIND_FIRST_SQL),
    (O.search_matches, O.SEARCH_MATCHES_SQL),
    (O.orphan_edits, O.ORPHAN_EDITS_SQL),
    (O.edit_history, O.EDIT_HISTORY_SQL),
    (O.worksheet_history, O.WORKSHEET_HISTORY_SQL),
    (A.supplier_win_counts, A.SUPPLIER_WIN_COUNTS_SQL),
    (A.item_price_spread, A.ITEM_PRICE_SPREAD_SQL),
    (A.items_listed_once, A.ITEMS_LISTED_ONCE_SQL),
    (A.key_merge_report, A.KEY_MERGE_REPORT_SQL),
    (A.description_conflicts, A.DESCRIPTION_CONFLICTS_SQL),
    (A.duplicate_offers_within_list, A.DUPLICATE_OFFERS_WITHIN_LIST_SQL),
    (A.list_quality_report, A.LIST_QUALITY_REPORT_SQL),
    (A.zero_price_winners, A.ZERO_PRICE_WINNERS_SQL),
    (A.supplier_price_index, A.SUPPLIER_PRICE_INDEX_SQL),
    (A.single_supplier_basket_cost, A.SINGLE_SUPPLIER_BASKET_COST_SQL),
    (A.supplier_price_changes, A.SUPPLIER_PRICE_CHANGES_SQL),
    (A.order_savings, A.ORDER_SAVINGS_SQL),
    (A.tied_best_offers, A.TIED_BEST_OFFERS_SQL),
    (A.supplier_spend_share, A.SUPPLIER_SPEND_SHARE_SQL),
    (A.order_coverage, A.ORDER_COVERAGE_SQL),
    (A.price_history_per_item, A.PRICE_HISTORY_PER_ITEM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), tables, sql)


ODD_CASES = [*CASES[:3], (O.worksheet_history, O.WORKSHEET_HISTORY_SQL)]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(query(spark, odd), odd, sql)
