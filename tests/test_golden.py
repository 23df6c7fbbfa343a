"""Two small price lists taken through comparison, edits, totals, search and export."""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest

from pricelens.operators import offers as O
from pricelens.operators import worksheet as W

ROWS = "source string, row_idx long, cells array<string>"
REGISTRY = "source string, source_ord long, header_idx int, item_col string, price_col string, description_col string"
EDITS = "seq long, row_key string, field string, value string, edited_at timestamp"


@pytest.fixture(scope="module")
def lists(spark):
    # Two made-up supplier lists with a title row, a blank row and messy cells.
    alfa = "/in/alfa.xlsx"
    beta = "/in/beta.xlsx"
    rows = [
        (alfa, 0, ["Listino alfa"]), (alfa, 1, []), (alfa, 2, ["EAN", "Descrizione", "Prezzo", "Note"]),
        (alfa, 3, ["8001234567890", "Pasta 500g", "1.2"]), (alfa, 4, [" AB-1 ", "olio 1L", "7.5"]),
        (alfa, 5, ["007", "Sale", "0.4"]), (alfa, 6, ["12.7", "Riso", "2.5"]),
        (alfa, 7, ["55", "Zucchero", None]), (alfa, 8, [None, "Bevande", None]), (alfa, 9, ["90", None, "3.0"]),
        (beta, 0, ["Price", "Code", "Name"]), (beta, 1, ["1.1", "8001234567890", "PASTA 500G"]),
        (beta, 2, ["7.5", "ab-1", "Olio extra"]), (beta, 3, ["0.35", "7", "Sale fino"]),
        (beta, 4, ["2.4", "13", "riso"]), (beta, 5, ["2.0", "12", "Riso"]), (beta, 6, ["0.9", "55", "Zucchero"]),
        (beta, 7, ["1234.5", "tv-9", "Televisore"]),
    ]
    registry = [(alfa, 0, 2, "EAN", "Prezzo", "Descrizione"), (beta, 1, 0, "Code", "Price", "Name")]
    sheet_rows = spark.createDataFrame(rows, ROWS)
    reg = spark.createDataFrame(registry, REGISTRY)
    ws = W.sorted_worksheet(O.best_offers(O.normalized_offers(reg, sheet_rows)))
    quantities = {"90": "abc", "ab-1": "2", "8001234567890": "10", "12": "1,5", "13": "0", "7": "0.0", "tv-9": "1"}
    import datetime as dt

    edits = spark.createDataFrame(
        [(i + 1, k, "quantity", v, dt.datetime(2026, 1, 1, 0, i)) for i, (k, v) in enumerate(quantities.items())],
        EDITS,
    )
    return ws, W.apply_edits(ws, edits)


def test_worksheet_order_and_winners(lists):
    ws, _ = lists
    got = [(r.item, r.description, r.price, r.source_file) for r in ws.orderBy("position").collect()]
    assert got == [
        ("", "Bevande", Decimal("0"), "alfa.xlsx"),
        ("90", None, Decimal("3.0"), "alfa.xlsx"),
        (" AB-1 ", "olio 1L", Decimal("7.5"), "alfa.xlsx"),
        ("8001234567890", "PASTA 500G", Decimal("1.1"), "beta.xlsx"),
        ("12", "Riso", Decimal("2.0"), "beta.xlsx"),
        ("13", "riso", Decimal("2.4"), "beta.xlsx"),
        ("7", "Sale fino", Decimal("0.35"), "beta.xlsx"),
        ("tv-9", "Televisore", Decimal("1234.5"), "beta.xlsx"),
        ("55", "Zucchero", Decimal("0"), "alfa.xlsx"),
    ]


def test_totals(lists):
    _, edited = lists
    got = {r.source_file: (r.total, r.label) for r in W.supplier_totals(edited).collect()}
    assert got == {
        "alfa.xlsx": (Decimal("15"), "Totale per alfa.xlsx: 15.00"),
        "beta.xlsx": (Decimal("1248.5"), "Totale per beta.xlsx: 1,248.50"),
    }


def test_search(lists):
    _, edited = lists
    searches = [("description", "RIS"), ("item", "12"), ("description", ""), ("description", "%")]
    got = {(r.field, r.term): r.position for r in W.find_first(edited, searches).collect()}
    assert got == {("description", "RIS"): 5, ("item", "12"): 4, ("description", ""): 1}
