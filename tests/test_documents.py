"""PDF table reconstruction, stacking and workbooks."""

from __future__ import annotations

from pricelens.operators import pdf as P
from pricelens.plans import documents as D

from .conftest import assert_same_rows

PAGES = "source string, page int, n_pages int, error string"
WORDS = "source string, page int, x0 double, x1 double, top double, bottom double, text string"


def _line(source, page, top, cells):
    """Words of one line: each (x0, text) cell split into words 4pt apart."""
    out = []
    for x0, text in cells:
        x = x0
        for word in text.split(" "):
            out.append((source, page, float(x), x + 5.0 * len(word), float(top), top + 9.0, word))
            x += 5.0 * len(word) + 4.0
    return out


def test_tables_are_rebuilt_from_words(spark):
    # A made-up page: title, a 2-row table, a wide gap, a 1-row table, footer.
    src = "/pdf/made-up.pdf"
    words = (
        _line(src, 1, 40, [(36, "Listino prezzi 2026")])
        + _line(src, 1, 70, [(36, "Codice"), (106, "Descrizione"), (336, "UM"), (376, "Prezzo")])
        + _line(src, 1, 82, [(36, "007"), (106, "Pasta di semola formato famiglia lunga"), (336, "PZ"), (376, "1,20")])
        + _line(src, 1, 94, [(35, "AB-1"), (106, "Olio 1L"), (336, "PZ"), (375, "7,50")])
        + _line(src, 1, 94, [(35, "AB-1")])  # printed twice: counts once
        + _line(src, 1, 140, [(36, "Codice"), (106, "Prezzo")])
        + _line(src, 1, 152, [(36, "12"), (106, "2,00")])
        + _line(src, 1, 800, [(260, "Pagina 1 di 1")])
    )
    pages = spark.createDataFrame([(src, 1, 1, None)], PAGES)
    got = P.extract_tables(pages, spark.createDataFrame(words, WORDS)).collect()
    rows = sorted((r.table_idx, r.row_idx, tuple(r.cells)) for r in got)
    assert rows == [
        (1, 0, ("Codice", "Descrizione", "UM", "Prezzo")),
        (1, 1, ("007", "Pasta di semola formato famiglia lunga", "PZ", "1,20")),
        (1, 2, ("AB-1", "Olio 1L", "PZ", "7,50")),
        (2, 0, ("Codice", "Prezzo")),
        (2, 1, ("12", "2,00")),
    ]


def test_stacking_pads_and_separates_tables(spark):
    # Made-up tables: 2x3 on page 1, page 2 failed, 1x2 on page 3.
    tables = spark.createDataFrame(
        [("d", 1, 1, 0, ["a", "b", "c"]), ("d", 1, 1, 1, ["d", "e", "f"]), ("d", 3, 1, 0, ["g", "h"])],
        "source string, page int, table_idx int, row_idx long, cells array<string>",
    )
    rows = sorted((r.row_idx, tuple(r.cells)) for r in P.stack_tables(tables).collect())
    assert rows == [
        (0, ("a", "b", "c")), (1, ("d", "e", "f")), (2, (None, None, None)),
        (3, ("g", "h", None)), (4, (None, None, None)),
    ]
    pages = spark.createDataFrame([("d", 1, 3, None), ("d", 2, 3, "boom"), ("d", 3, 3, None)], PAGES)
    summary = P.extraction_summary(pages, tables).collect()
    assert [(s.n_pages, s.pages_done, s.percent, s.n_tables) for s in summary] == [(3, 3, 100, 2)]
    assert len(P.page_rejects(pages).collect()) == 1


def test_extracted_tables_on_test_data(spark, tables):
    got = D.extract_pdf_tables(spark, tables)
    assert got.count() > 0
    headers = {tuple(r.cells[:2]) for r in got.where("row_idx = 0").collect()}
    assert headers == {("Codice", "Descrizione")}
    stacked = D.stack_pdf_tables(spark, tables)
    n_tables = got.select("source", "page", "table_idx").distinct().count()
    assert stacked.count() == got.count() + n_tables


def test_pdf_lists_join_the_comparison(spark, tables):
    ws = D.compare_pdf_price_lists(spark, tables)
    positions = sorted(r.position for r in ws.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    pdf_only = D.compare_pdf_price_lists(spark, tables, with_workbooks=False)
    assert pdf_only.where("source_file LIKE '%.pdf'").count() == pdf_only.count() > 0


def test_workbook_roundtrip_matches_reference_sql(spark, tables):
    assert_same_rows(D.workbook_roundtrip(spark, tables), tables, D.WORKBOOK_ROUNDTRIP_SQL)


def test_pdf_winners_match_brute_force(spark, tables):
    from decimal import Decimal

    rows = D.extract_pdf_tables(spark, tables).collect()
    headers = {(r.source, r.page, r.table_idx): list(r.cells) for r in rows if r.row_idx == 0}
    prices = {}
    for r in rows:
        h = headers[(r.source, r.page, r.table_idx)]
        if r.row_idx and "Prezzo" in h:
            prices.setdefault(r.source, []).append(r.cells[h.index("Prezzo")].strip())
    # A document that ends any price in a point and two digits writes decimals with a point.
    point = {source for source, texts in prices.items() if any(t[-3:-2] == "." for t in texts)}
    cheapest = {}
    for r in rows:
        h = headers[(r.source, r.page, r.table_idx)]
        if r.row_idx == 0 or not {"Codice", "Prezzo", "Descrizione"} <= set(h):
            continue
        code = r.cells[h.index("Codice")].strip()
        text = r.cells[h.index("Prezzo")].strip()
        text = text.replace(",", "") if r.source in point else text.replace(".", "").replace(",", ".")
        key = str(int(code)) if code.isdigit() else code.lower()
        price = Decimal(0) if text == "" else Decimal(text)
        cheapest[key] = min(price, cheapest.get(key, price))
    ws = D.compare_pdf_price_lists(spark, tables, with_workbooks=False)
    assert {r.item_key: r.price for r in ws.collect()} == cheapest


def test_decimal_marks_are_read_per_document(spark):
    # Two made-up lists: one writes 4.20 and 1,300.50, the other 4,20 and 1.300,50.
    rows = [
        (doc, 1, 1, at, ["Codice", "Prezzo", "Descrizione"] if not at else [str(at), price, "x"])
        for doc, prices in (("a.pdf", ["", "4.20", "1,300.50"]), ("b.pdf", ["", "4,20", "1.300,50"]))
        for at, price in enumerate(prices)
    ]
    tables = spark.createDataFrame(rows, "source string, page int, table_idx int, row_idx long, cells array<string>")
    found = sorted((r.source, r.item_cell, r.price_cell) for r in D.pdf_offer_rows(tables).collect())
    assert found == [(d, i, p) for d in ("a.pdf", "b.pdf") for i, p in (("1", "4.20"), ("2", "1300.50"))]


def test_document_without_any_page_row_is_at_zero_percent(spark):
    pages = spark.createDataFrame([("d", None, 5, None)], PAGES)
    assert [(r.n_pages, r.percent) for r in P.page_report(pages).collect()] == [(5, 0)]


def test_roundtrip_decodes_each_workbook_once(spark, tables, tmp_path):
    rows = D.workbook_roundtrip(spark, tables, str(tmp_path))
    assert rows.inputFiles() and not [file for file in rows.inputFiles() if file.endswith(".xlsx")]


def test_roundtrip_of_odd_sheets_takes_one_scan_of_the_decoded_rows(spark, tmp_path):
    # Made-up lists: copies, blank and missing cells, blank rows at the end, a list without any text.
    rows = [
        ("a", 0, ["", "x", "", None]), ("a", 0, ["", "x", "", None]), ("a", 1, None), ("a", 3, [" "]), ("a", 4, [""]),
        ("a", 5, [None]), ("b", 0, [""]), ("b", 1, []), ("c", 7, ["only"]), ("c", 9, None),
    ]
    sheets = spark.createDataFrame(rows, "source string, row_idx long, cells array<string>")
    sheets.write.parquet(f"{tmp_path}/sheet_rows.parquet")
    found = D.workbook_roundtrip(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted((r.source, r.row_idx, r.cells) for r in found.collect()) == [
        ("a", 0, [None, "x"]), ("a", 1, []), ("a", 3, [" "]), ("c", 7, ["only"]),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [path#") == 1 and "Aggregate" not in plan
