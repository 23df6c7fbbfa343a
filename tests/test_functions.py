"""The cell rules agree with a plain-Python statement of them, on generated and odd cells."""

from __future__ import annotations

import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricelens.functions import text as T

WS = T.WHITE_SPACE_CHARS
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
AMOUNT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
SIX = decimal.Decimal("0.000001")


def py_key(cell):
    if cell is None:
        return "", ""
    s = cell.strip(WS)
    if PLAIN.match(s):
        digits = re.match(r"^[+-]?0*([0-9]*)", s).group(1)
        part = "0" if digits == "" else ("-" + digits if s.startswith("-") else digits)
        return part, part
    return cell, s.lower()


def py_price(cell):
    if cell is None or cell.strip(WS) == "":
        return decimal.Decimal(0)
    s = cell.strip(WS)
    if not PLAIN.match(s):
        return None
    d = decimal.Decimal(s).quantize(SIX, decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** 12 else None


def py_amount(text):
    if text is None:
        return None
    t = text.replace(",", ".").replace(" ", "").strip(WS)
    if not AMOUNT.match(t):
        return None
    try:
        d = decimal.Decimal(t).quantize(SIX, decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    return d if abs(d) < decimal.Decimal(10) ** 12 else None


cells = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789+-.,eE aAbB\t 　")), max_size=14),
    st.from_regex(r"\A[+-]?0*[0-9]{1,15}(\.[0-9]{0,8})?\Z"),
)

# Odd cells seen in price lists, typed here by hand.
ODD = [
    None, "", " ", "\t007 ", "+5", "000", "-12.7", "-0.5", "1,5", "A  B", "12.0", "1e3", " AB-1 ",
    "8001234567890", "12345678901234567890", ".5", "5.", "call", "1.234,50", "€ 3,50", "1.2345675", "-0",
]


def _check(spark, values, build, expected):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [tuple(r) for r in df.select(*build("c")).collect()]
    want = [expected(v) for v in values]
    assert got == want, [(v, g, w) for v, g, w in zip(values, got, want) if g != w][:5]


def _keys(c):
    return [T.item_display(c), T.item_key(c)]


@settings(max_examples=60, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_item_keys(spark, values):
    _check(spark, values, _keys, py_key)


@settings(max_examples=60, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_prices_and_amounts(spark, values):
    _check(spark, values, lambda c: [T.offer_price(c), T.typed_amount(c)], lambda v: (py_price(v), py_amount(v)))


def test_odd_cells(spark):
    _check(spark, ODD, _keys, py_key)
    _check(spark, ODD, lambda c: [T.offer_price(c), T.typed_amount(c)], lambda v: (py_price(v), py_amount(v)))


def test_quantity_text_test_and_names(spark):
    df = spark.createDataFrame(
        [(q,) for q in ["", " ", "0", "00", "-0", "+000", "0.0", "0,0", "-1", "abc", "1,5", None]], "q string"
    )
    kept = [r.q for r in df.where(T.is_ordered("q")).collect()]
    assert kept == ["0.0", "0,0", "-1", "abc", "1,5"]
    names = spark.createDataFrame(
        [(n,) for n in ["list.2026.xlsx", "a.XLSX", ".hidden", "noext", "a..b", "a."]], "n string"
    )
    got = [r[0] for r in names.select(T.export_name("n")).collect()]
    assert got == ["list.2026_compared.csv", "a_compared.csv", ".hidden_compared.csv", "noext_compared.csv",
                   "a._compared.csv", "a_compared.csv"]


def test_price_text(spark):
    values = ["1234.5", "12", "0.35", "2.333333", "-1.5", "0"]
    df = spark.createDataFrame([(decimal.Decimal(v),) for v in values], "p decimal(18,6)")
    got = [r[0] for r in df.select(T.plain_price_text("p")).collect()]
    assert got == ["1234.5", "12.0", "0.35", "2.333333", "-1.5", "0.0"]


def test_blank_prices_can_be_skipped(spark):
    from pricelens.operators import offers as O

    # Made-up mapped rows: blank, missing, zero and priced cells.
    mapped = spark.createDataFrame(
        [("s", 0, 1, "A", " ", "d"), ("s", 0, 2, "B", None, "d"), ("s", 0, 3, "C", "0", "d"), ("s", 0, 4, "D", "2.5", "d")],
        "source string, source_ord long, row_idx long, item_cell string, price_cell string, description_cell string",
    )
    assert sorted(r.item for r in O.offers_from_mapped(mapped).collect()) == ["A", "B", "C", "D"]
    assert sorted(r.item for r in O.offers_from_mapped(mapped, "skip").collect()) == ["C", "D"]
