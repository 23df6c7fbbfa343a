"""Column expressions for cell text: stripping, missing-value tokens, item codes,
prices, typed amounts, export formatting and file names.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.  Regular expressions are
kept to short cells (codes, prices, quantities) and written in the subset
shared by Java and RE2, so the same patterns serve the reference SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, line breaks, space,
# next line, no-break space, ogham space, en quad .. hair space, line and
# paragraph separators, narrow no-break space, medium math space, ideographic
# space), as one string for a character-set trim.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that a spreadsheet reader treats as a missing value (the default
# NA tokens of pandas 2.3), matched exactly.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A plain decimal: optional sign, ASCII digits, at most one '.', no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A typed amount may also carry an exponent.
AMOUNT_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Quantity texts that the export treats as "no order": empty or a signed zero.
NO_ORDER_QUANTITY = r"^([+-]?0+)?$"

PRICE_TYPE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too).

    A character-set trim, not a regular expression: it runs once per cell in
    generated code and stays linear on long descriptions.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def na_to_null(c) -> Column:
    """Null for a cell that equals a missing-value token exactly, else the cell."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    """True for null or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def integer_part(stripped: Column) -> Column:
    """Integer part of a stripped plain decimal, as text without '+' or
    leading zeros; '-' kept unless the part is 0."""
    return _integer_part(stripped)


def _integer_part(stripped: Column) -> Column:
    digits = F.regexp_extract(stripped, r"^[+-]?0*([0-9]*)", 1)
    return (
        F.when(digits == "", F.lit("0"))
        .when(stripped.startswith("-"), F.concat(F.lit("-"), digits))
        .otherwise(digits)
    )


def item_display(cell) -> Column:
    """The item text shown in the worksheet.

    A missing cell shows as ''.  A plain decimal shows as its integer part
    without sign '+' or leading zeros (``007`` -> ``7``, ``12.7`` -> ``12``,
    ``-0.5`` -> ``0``), computed on the text so long codes lose no digits.
    Any other text is shown as given.
    """
    cell = _col(cell)
    s = strip(cell)
    return (
        F.when(cell.isNull(), F.lit(""))
        .when(s.rlike(PLAIN_DECIMAL), _integer_part(s))
        .otherwise(cell)
    )


def item_key(cell) -> Column:
    """The comparison key of an item cell.

    Numeric codes meet on their integer part, so ``007`` and ``7`` share a key;
    text codes meet on their stripped lower-case form, so `` AB-1 `` and
    ``ab-1`` share a key.  A missing cell gives the key ''.
    """
    cell = _col(cell)
    s = strip(cell)
    return (
        F.when(cell.isNull(), F.lit(""))
        .when(s.rlike(PLAIN_DECIMAL), _integer_part(s))
        .otherwise(F.lower(s))
    )


def offer_price(cell) -> Column:
    """The offer price of a price cell, or null when the cell is rejected.

    A missing or blank price counts as 0 and so beats every positive price.
    A plain decimal is rounded half away from zero to six places; one that
    does not fit ``decimal(18,6)``, and any other text (``call``,
    ``1.234,50``, ``€ 3,50``), gives null.
    """
    cell = _col(cell)
    s = strip(cell)
    return (
        F.when(is_blank(cell), F.lit(0).cast(PRICE_TYPE))
        .when(s.rlike(PLAIN_DECIMAL), s.try_cast(PRICE_TYPE))
        .otherwise(F.lit(None).cast(PRICE_TYPE))
    )


def price_rejected(cell) -> Column:
    """True when a price cell yields no offer price."""
    return offer_price(cell).isNull()


def typed_amount(text) -> Column:
    """Parse a typed quantity or price the way the totals read it.

    Every ',' becomes '.', every space is removed and other outer white space
    stripped, whatever the CSV dialect: ``1,5`` -> 1.5, ``1 200`` -> 1200,
    ``1,234`` -> 1.234; ``1.234,5``, ``abc``, ``nan``, ``inf`` and blank give
    null.  An exponent is allowed.  Rounded half away from zero to six places.
    """
    t = strip(F.regexp_replace(F.translate(_col(text), ",", "."), " ", ""))
    return F.when(t.rlike(AMOUNT_NUMBER), t.try_cast(PRICE_TYPE)).otherwise(
        F.lit(None).cast(PRICE_TYPE)
    )


def quantity_amount(text) -> Column:
    """The amount a worksheet quantity contributes to totals.

    Blank (null, empty or white space only) counts as 0; otherwise
    :func:`typed_amount`, null when it does not parse.
    """
    text = _col(text)
    return F.when(is_blank(text), F.lit(0).cast(PRICE_TYPE)).otherwise(typed_amount(text))


def is_ordered(quantity) -> Column:
    """The export's text test for an ordered row.

    The stripped quantity (null read as '') must not be empty or a signed run
    of zeros: '0', '00', '-0' are not ordered, while '0.0', '-1' and 'abc' are.
    """
    q = strip(F.coalesce(_col(quantity), F.lit("")))
    return ~q.rlike(NO_ORDER_QUANTITY)


def clean_quantity(text) -> Column:
    """A loaded quantity: null, blank or 'nan' in any case become ''."""
    text = _col(text)
    return F.when(
        text.isNull() | F.lower(strip(text)).isin("", "nan"), F.lit("")
    ).otherwise(text)


def plain_price_text(price) -> Column:
    """A decimal as text with no trailing zeros but at least one digit after '.'.

    No grouping and no rounding: 1234.5, 12.0, 0.35, 2.333333.
    """
    s = F.regexp_replace(_col(price).cast("string"), "0+$", "")
    return F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)


def export_price_text(price, price_raw, decimal_mark: str = ".", thousands_mark: str = ",") -> Column:
    """The Lowest Price cell of an export in a dialect.

    A non-null price is written by :func:`plain_price_text`; a null price falls
    back to the text that did not parse (or '').  '.' then becomes the decimal
    mark and ',' the thousands mark.  No grouping is added.
    """
    text = F.when(_col(price).isNotNull(), plain_price_text(price)).otherwise(
        F.coalesce(_col(price_raw), F.lit(""))
    )
    if (decimal_mark, thousands_mark) == (".", ","):
        return text
    return F.translate(text, ".,", decimal_mark + thousands_mark)


def snapshot_price(text, decimal_mark: str, thousands_mark: str) -> tuple[Column, Column]:
    """Parse a saved Lowest Price cell in a file's dialect.

    Returns ``(price, price_raw)``: thousands marks are deleted, the decimal
    mark becomes '.', the text is stripped; empty gives (null, null), a plain
    decimal gives (value, null), anything else (null, original text).
    """
    return snapshot_price_cols(_col(text), F.lit(decimal_mark), F.lit(thousands_mark))


def snapshot_price_cols(text: Column, decimal_mark: Column, thousands_mark: Column) -> tuple[Column, Column]:
    """:func:`snapshot_price` with the dialect given per row."""
    no_thousands = F.when(
        F.coalesce(thousands_mark, F.lit("")) == "", text
    ).otherwise(F.replace(text, thousands_mark, F.lit("")))
    t = strip(F.replace(no_thousands, decimal_mark, F.lit(".")))
    empty = t.isNull() | (t == "")
    parsed = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(PRICE_TYPE))
    price = F.when(empty, F.lit(None).cast(PRICE_TYPE)).otherwise(parsed)
    raw = F.when(empty | parsed.isNotNull(), F.lit(None).cast("string")).otherwise(text)
    return price, raw


def source_name(path) -> Column:
    """The base name of a path: the text after the last '/' (all of it if none)."""
    return F.substring_index(_col(path), "/", -1)


def export_name(source_file) -> Column:
    """The per-supplier order file name: base name without its last extension
    plus ``_compared.csv``.  Dots that start the name are not an extension
    (``.hidden`` -> ``.hidden_compared.csv``; ``list.2026.xlsx`` ->
    ``list.2026_compared.csv``)."""
    stem = F.regexp_replace(_col(source_file), r"^(\.*[^.].*)\.[^.]*$", "$1")
    return F.concat(stem, F.lit("_compared.csv"))


def total_label(source_file, total) -> Column:
    """The totals label: ``Totale per <file>: 1,234.50`` with two decimals and
    ',' grouping in every dialect.  A total halfway between cents rounds away
    from zero (the exact decimal is rounded first, then formatted)."""
    return F.concat(
        F.lit("Totale per "), _col(source_file), F.lit(": "), F.format_number(F.round(_col(total), 2), 2)
    )


def contains_ci(cell, term: str) -> Column:
    """Case-insensitive literal substring test; a null cell reads as ''.

    Both sides are lower-cased; '%' and '_' are ordinary characters and an
    empty term matches every row.
    """
    return F.lower(F.coalesce(_col(cell), F.lit(""))).contains(F.lower(F.lit(term)))
