"""Reports and list additions over small made-up tables, with results worked out by hand."""

from __future__ import annotations

import glob
from decimal import Decimal

import pytest

from pricelens.operators import analysis as A
from pricelens.operators import offers as O
from pricelens.plans import analysis, comparison, documents, exports

OFFERS = "source string, source_ord long, row_idx long, item_key string, item string, description string, price decimal(18,6)"
FIRST, SECOND, OTHER = "/1/a.xlsx", "/2/a.xlsx", "/b.xlsx"


@pytest.fixture(scope="module")
def offers(spark):
    rows = [
        (FIRST, 0, 1, "x", "5"), (FIRST, 0, 2, "x", "4"), (FIRST, 0, 3, "y", "2"),
        (SECOND, 1, 1, "x", "6"), (OTHER, 2, 1, "x", "4"), (OTHER, 2, 2, "y", "3"),
    ]
    return spark.createDataFrame([(*r[:4], r[3], None, Decimal(r[4])) for r in rows], OFFERS)


def test_ties_name_all_sources_and_the_winner(offers):
    tied = [tuple(r) for r in A.tied_best_offers(offers, O.best_offers(offers)).collect()]
    assert tied == [("x", 2, 2, [FIRST, OTHER], FIRST)]


def test_spread_and_best_alternative(offers):
    names = ("n_offers", "n_sources", "min_price", "max_price", "avg_price", "next_price", "saving")
    found = {r.item_key: tuple(float(r[n]) for n in names) for r in A.item_price_spread(offers).collect()}
    assert found == {"x": (4, 3, 4, 6, 4.75, 4, 0), "y": (2, 2, 2, 3, 2.5, 3, 1)}


def test_changes_follow_lists_of_one_name(offers):
    found = [(r.source, r.item_key, r.prev_price, r.price, r.change) for r in A.supplier_price_changes(offers).collect()]
    assert found == [(SECOND, "x", 4, 6, 2)]


def test_basket_cost_at_each_supplier(spark, offers):
    edited = spark.createDataFrame([("x", "2"), ("y", "1"), ("z", "")], "item_key string, quantity string")
    found = {r.source: tuple(r)[1:] for r in A.single_supplier_basket_cost(offers, edited).collect()}
    assert found == {FIRST: (2, 0, 10), SECOND: (1, 1, 12), OTHER: (2, 0, 11)}


def test_rows_without_a_price_never_win(spark):
    rows = [("/a", 0, 1, "x", "x", None, None), ("/a", 0, 2, "x", "x", None, Decimal(3)), ("/a", 0, 3, "y", "y", None, None)]
    found = O.best_offers(spark.createDataFrame(rows, OFFERS)).collect()
    assert [(r.item_key, r.price, r.first_row_idx) for r in found] == [("x", 3, 2)]


REPORTS = [
    analysis.supplier_win_counts, analysis.item_price_spread, analysis.items_listed_once, analysis.key_merge_report,
    analysis.duplicate_offers_within_list, analysis.supplier_price_index, analysis.supplier_price_changes,
    analysis.price_history_per_item, comparison.item_code_keys, comparison.price_cell_values,
]


@pytest.mark.parametrize("report", REPORTS)
def test_reports_do_not_shuffle_by_description(spark, tables, report):
    plan = report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert keys and not any("description" in line for line in keys)


@pytest.fixture(scope="module")
def added_lists(spark, tmp_path_factory):
    """A folder with one registered list and two uploads."""
    folder = str(tmp_path_factory.mktemp("lists"))
    prices = {"/a": {"x": "5", "y": "2"}, "/b": {"x": "4", "z": "1"}, "/c": {"x": "6", "y": "1"}}
    rows = [(s, 0, ["c", "p", "d"]) for s in prices]
    rows += [(s, i, [key, p, "text"]) for s, items in prices.items() for i, (key, p) in enumerate(items.items(), 1)]
    choice = "header_idx int, item_col string, price_col string, description_col string"
    for name, data, schema in (
        ("sheet_rows", rows, "source string, row_idx long, cells array<string>"),
        ("list_registry", [("/a", 0, 0, "c", "p", "d")], f"source string, source_ord long, {choice}"),
        ("list_uploads", [(1, "/b", 0, "c", "p", "d"), (2, "/c", 0, "c", "p", "d")], f"upload_id long, source string, {choice}"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_sheet_with_only_a_header_is_converted(spark, tmp_path):
    header = "Item,Description,Lowest Price\n"
    sheets = [("full.csv", header + "1,x,2.5\n"), ("empty.csv", header), ("bad.csv", "Item\n")]
    saved = spark.createDataFrame([(p, ",", ".", ",", text) for p, text in sheets],
                                  "path string, sep string, decimal_mark string, thousands_mark string, content string")
    saved.write.parquet(f"{tmp_path}/saved_worksheets.parquet")
    found = exports.convert_snapshot_dialect(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [("full.csv", 1, "2,5")]
    assert sorted(p.rsplit("=")[-1] for p in glob.glob(f"{tmp_path}/out/converted/path=*")) == ["empty.csv", "full.csv"]


def test_skipped_tables_are_listed(spark):
    rows = [("d.pdf", 1, 1, 0, ["Codice", "Prezzo", "Descrizione"]), ("d.pdf", 1, 2, 0, ["Codice", "Totale"])]
    tables = spark.createDataFrame(rows, "source string, page int, table_idx int, row_idx long, cells array<string>")
    found = [tuple(r) for r in documents.tables_without_columns(tables).collect()]
    assert found == [("d.pdf", 1, 2, ["Prezzo", "Descrizione"])]


def test_descriptions_and_sources_are_counted_in_one_pass(spark, tables):
    offers = comparison.repeated_offers(spark, tables)
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")
    assert scans(A.description_conflicts(offers)) == scans(offers)


def test_description_conflicts_of_odd_offers(spark):
    rows = [
        ("x", "/a", "Tea "), ("x", "/a", "tea"), ("x", None, "Green tea"), ("x", None, "Green tea"), ("x", "/c", None),
        ("y", "/a", "Rice"), ("y", "/b", " RICE"), ("z", "/a", ""), ("z", "/a", "Salt"), ("", "/a", "p"), ("", "/b", "q"),
        (None, "/a", "p"), (None, "/b", "q"),
    ]
    found = A.description_conflicts(spark.createDataFrame(rows, "item_key string, source string, description string"))
    assert sorted(tuple(r) for r in found.collect()) == [("x", 2, 2), ("z", 2, 1)]


def test_prices_and_winners_come_from_one_scan_of_the_offers(spark, tables):
    def scans(df):
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        return final.count("FileScan")

    assert scans(analysis.supplier_price_index(spark, tables)) == scans(comparison.repeated_offers(spark, tables))


def test_list_prices_have_the_same_winners(spark):
    rows = [
        ("/a", 0, 1, "x", "x", "a", Decimal(5)), ("/a", 0, 2, "x", "x", "b", Decimal(4)), ("/a", 0, 2, "x", "x", "b", Decimal(4)),
        ("/b", 1, 1, "x", "x", "c", Decimal(4)), ("/b", 1, 2, "", "", None, Decimal(0)), ("/c", 2, 3, "y", "Y", None, None),
        ("/c", 2, 4, None, None, None, Decimal(1)), ("/c", 2, 5, "z", "Z", "", Decimal(-1)),
    ]
    offers = spark.createDataFrame(rows, OFFERS)
    winners = lambda df: sorted(map(tuple, O.best_offers(df).select("source", "price", "item_key").collect()), key=str)
    assert winners(A.list_prices(offers)) == winners(offers)
    index = A.supplier_price_index(offers, O.best_offers(A.list_prices(offers)))
    assert sorted(map(tuple, index.collect())) == [("/a", 1, 1.0), ("/b", 1, 1.0)]


@pytest.mark.parametrize("report", [analysis.description_conflicts, analysis.supplier_price_index])
def test_codes_are_worked_out_once_per_row(spark, tables, report):
    plan = report(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and not any("item_pos" in line for line in joins)
