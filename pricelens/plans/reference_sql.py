"""Reference SQL (DuckDB dialect) that states what the comparison queries return.

The tests run these statements over the same Parquet tables, registered as
views under their table names, and compare the rows with the Spark results.
They are written for clarity, not speed: single-machine SQL that follows the
rules word by word.  The building blocks below are shared common table
expressions; each query's statement is a constant beside its Spark code.
"""

from __future__ import annotations

# Unicode White_Space (the characters of pricelens.functions.text.WHITE_SPACE_CHARS).
WS = r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
PLAIN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
AMOUNT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NA_LIST = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '\\A{WS}+|{WS}+\\z', '', 'g')"


def na(x: str) -> str:
    return f"(CASE WHEN {x} IN ({NA_LIST}) THEN NULL ELSE {x} END)"


def int_part(s: str) -> str:
    d = f"regexp_extract({s}, '^[+-]?0*([0-9]*)', 1)"
    return f"(CASE WHEN {d} = '' THEN '0' WHEN starts_with({s}, '-') THEN '-' || {d} ELSE {d} END)"


def item_key(c: str) -> str:
    s = strip(c)
    return (
        f"(CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({s}, '{PLAIN}') THEN {int_part(s)} "
        f"ELSE lower({s}) END)"
    )


def item_display(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({s}, '{PLAIN}') THEN {int_part(s)} ELSE {c} END)"


def offer_price(c: str) -> str:
    s = strip(c)
    return (
        f"(CASE WHEN {c} IS NULL OR {s} = '' THEN CAST(0 AS DECIMAL(18,6)) "
        f"WHEN regexp_matches({s}, '{PLAIN}') THEN TRY_CAST({s} AS DECIMAL(18,6)) END)"
    )


def typed_amount(c: str) -> str:
    t = strip(f"replace(replace({c}, ',', '.'), ' ', '')")
    return f"(CASE WHEN regexp_matches({t}, '{AMOUNT}') THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"


def quantity_amount(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {strip(c)} = '' THEN CAST(0 AS DECIMAL(18,6)) ELSE {typed_amount(c)} END)"


def base_name(c: str) -> str:
    return f"regexp_extract({c}, '[^/]*$')"


def plain_price_text(c: str) -> str:
    t = f"regexp_replace(CAST({c} AS VARCHAR), '0+$', '')"
    return f"(CASE WHEN ends_with({t}, '.') THEN {t} || '0' ELSE {t} END)"


def pos(header: str, name: str) -> str:
    return f"(CASE WHEN {name} IS NULL OR {header} IS NULL THEN NULL ELSE nullif(list_position({header}, {name}), 0) END)"


# Sheet rows once, per-source layout and mapped cells.
MAPPED_CTES = f"""
rows AS (SELECT DISTINCT ON (source, row_idx) source, row_idx, cells FROM sheet_rows),
stats AS (
  SELECT source, max(CASE WHEN len(list_filter(cells, lambda c: c <> '')) > 0 THEN row_idx END) AS last_row
  FROM rows GROUP BY source),
layouts AS (
  SELECT r.source, r.source_ord, r.header_idx, r.item_col, r.price_col, r.description_col, h.cells AS header,
         {pos('h.cells', 'r.item_col')} AS item_pos,
         {pos('h.cells', 'r.price_col')} AS price_pos,
         {pos('h.cells', 'r.description_col')} AS description_pos,
         s.source IS NOT NULL AS has_rows, s.last_row
  FROM list_registry r
  LEFT JOIN rows h ON h.source = r.source AND h.row_idx = r.header_idx
  LEFT JOIN stats s ON s.source = r.source),
mapped AS (
  SELECT d.source, l.source_ord, d.row_idx,
         {na('d.cells[l.item_pos]')} AS item_cell,
         {na('d.cells[l.price_pos]')} AS price_cell,
         {na('d.cells[l.description_pos]')} AS description_cell
  FROM rows d JOIN layouts l ON l.source = d.source
  WHERE l.item_pos IS NOT NULL AND l.price_pos IS NOT NULL AND l.description_pos IS NOT NULL
    AND d.row_idx > l.header_idx AND d.row_idx <= l.last_row)"""

OFFERS_CTES = (
    MAPPED_CTES
    + f""",
all_offers AS (
  SELECT source, source_ord, row_idx, {item_key('item_cell')} AS item_key, {item_display('item_cell')} AS item,
         description_cell AS description, {offer_price('price_cell')} AS price, item_cell, price_cell
  FROM mapped),
offers AS (SELECT source, source_ord, row_idx, item_key, item, description, price FROM all_offers WHERE price IS NOT NULL)"""
)

BEST_CTES = (
    OFFERS_CTES
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_key ORDER BY price, source_ord, row_idx) AS rn,
         min(source_ord) OVER (PARTITION BY item_key) AS fso
  FROM offers),
firsts AS (
  SELECT item_key, min(source_ord) AS first_source_ord,
         min(row_idx) FILTER (WHERE source_ord = fso) AS first_row_idx
  FROM ranked GROUP BY item_key),
best AS (
  SELECT r.item_key, r.item, r.description, r.price, r.source, r.source_ord, r.row_idx,
         f.first_source_ord, f.first_row_idx
  FROM ranked r JOIN firsts f USING (item_key) WHERE r.rn = 1)"""
)

WORKSHEET_CTES = (
    BEST_CTES
    + f""",
worksheet AS (
  SELECT row_number() OVER (ORDER BY coalesce(lower(description), 'nan'),
                                     first_source_ord, first_row_idx) AS position,
         item_key, item, description, price, '' AS quantity, {base_name('source')} AS source_file,
         coalesce(lower(description), 'nan') AS sort_text
  FROM best)"""
)

_FIELDS = "('item', 'description', 'price', 'quantity', 'source_file')"

EDITED_CTES = (
    WORKSHEET_CTES
    + f""",
edits AS (SELECT DISTINCT ON (seq) * FROM worksheet_edits WHERE field IN {_FIELDS}),
last_edit AS (
  SELECT row_key, field, arg_max(coalesce(value, ''), seq) AS value FROM edits GROUP BY row_key, field),
edited AS (
  SELECT w.position, w.item_key,
         coalesce(ei.value, w.item) AS item,
         CASE WHEN ed.row_key IS NOT NULL THEN ed.value ELSE w.description END AS description,
         CASE WHEN ep.row_key IS NOT NULL THEN {typed_amount('ep.value')} ELSE w.price END AS price,
         CASE WHEN ep.row_key IS NOT NULL AND {typed_amount('ep.value')} IS NULL THEN ep.value END AS price_raw,
         coalesce(eq.value, w.quantity) AS quantity,
         coalesce(es.value, w.source_file) AS source_file
  FROM worksheet w
  LEFT JOIN last_edit ei ON ei.row_key = w.item_key AND ei.field = 'item'
  LEFT JOIN last_edit ed ON ed.row_key = w.item_key AND ed.field = 'description'
  LEFT JOIN last_edit ep ON ep.row_key = w.item_key AND ep.field = 'price'
  LEFT JOIN last_edit eq ON eq.row_key = w.item_key AND eq.field = 'quantity'
  LEFT JOIN last_edit es ON es.row_key = w.item_key AND es.field = 'source_file')"""
)


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"
