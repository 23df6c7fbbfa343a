"""Order jobs: applying the edit log, totals, ordered lines, search and edit audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import worksheet as W
from ..operators.history import worksheet_history as history
from ..session import new_output_dir
from ..sources.tables import read_table
from . import comparison as C
from . import reference_sql as R

# Searches run by find_first: (field, term) pairs.
DEFAULT_SEARCHES = (
    ("description", "ris"),
    ("description", "RIS"),
    ("description", "caffè"),
    ("description", ""),
    ("description", "%"),
    ("item", "12"),
    ("item", "PK-0001"),
)
# The term of the description search.
DEFAULT_TERM = "caffè"

APPLY_ORDER_EDITS_SQL = R.with_ctes(R.EDITED_CTES, "SELECT * FROM edited")

QUANTITY_AMOUNTS_SQL = f"""
SELECT value, {R.typed_amount('value')} AS amount, count(*) AS n_edits
FROM (SELECT DISTINCT ON (seq) * FROM worksheet_edits WHERE field = 'quantity')
GROUP BY value
"""

SUPPLIER_TOTALS_SQL = R.with_ctes(R.EDITED_CTES, f"""
SELECT source_file, total, 'Totale per ' || source_file || ': ' || format('{{:,.2f}}', round(total, 2)) AS label,
       first_position
FROM (
  SELECT source_file, CAST(sum(price * CAST(amount AS DECIMAL(38,6))) AS DECIMAL(38,12)) AS total,
         min(position) AS first_position
  FROM (SELECT *, {R.quantity_amount('quantity')} AS amount FROM edited)
  WHERE price IS NOT NULL AND amount IS NOT NULL
  GROUP BY source_file)""")

ORDERED_LINES_SQL = R.with_ctes(R.EDITED_CTES, f"""
SELECT position, item_key, quantity FROM edited
WHERE NOT regexp_matches({R.strip("coalesce(quantity, '')")}, '^([+-]?0+)?$')""")


def _searches_sql(searches) -> str:
    values = ", ".join(
        "('{}', '{}')".format(f, t.replace("'", "''")) for f, t in searches
    )
    return R.with_ctes(R.EDITED_CTES, f"""
SELECT s.field, s.term, min(e.position) AS position,
       arg_min(e.item_key, e.position) AS item_key
FROM (VALUES {values}) AS s(field, term)
JOIN edited e ON contains(lower(coalesce(CASE WHEN s.field = 'item' THEN e.item ELSE e.description END, '')),
                          lower(s.term))
GROUP BY s.field, s.term""")


FIND_FIRST_SQL = _searches_sql(DEFAULT_SEARCHES)

SEARCH_MATCHES_SQL = R.with_ctes(R.EDITED_CTES, f"""
SELECT position, item_key, description FROM edited
WHERE contains(lower(coalesce(description, '')), lower('{DEFAULT_TERM}'))""")

ORPHAN_EDITS_SQL = R.with_ctes(R.WORKSHEET_CTES, """
SELECT seq, row_key, field,
       CASE WHEN field NOT IN ('item', 'description', 'price', 'quantity', 'source_file') THEN 'unknown_field'
            ELSE 'unknown_row' END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM worksheet_edits) e
WHERE field NOT IN ('item', 'description', 'price', 'quantity', 'source_file')
   OR NOT EXISTS (SELECT 1 FROM worksheet w WHERE w.item_key = e.row_key)""")

EDIT_HISTORY_SQL = """
SELECT row_key, field, count(*) AS n_edits, max(seq) AS last_seq, (list(value ORDER BY seq DESC))[1] AS last_value,
       min(edited_at) AS first_edited_at, max(edited_at) AS last_edited_at,
       count(*) FILTER (WHERE late) AS n_out_of_order
FROM (
  SELECT *, coalesce(edited_at < max(edited_at) OVER (
              PARTITION BY row_key, field ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM (SELECT DISTINCT ON (seq) * FROM worksheet_edits))
GROUP BY row_key, field
"""

_HISTORY_CTES = f""",
states AS (
  SELECT m.row_key, m.edited_at, e.field, arg_max(coalesce(e.value, ''), e.seq) AS value
  FROM (SELECT DISTINCT row_key, edited_at FROM edits) m
  JOIN edits e ON e.row_key = m.row_key AND e.edited_at <= m.edited_at GROUP BY ALL),
typed AS (
  SELECT row_key, edited_at, {', '.join(
      f"max(value) FILTER (field = '{field}') AS {field}" for field in W.WORKSHEET_FIELDS)}
  FROM states GROUP BY row_key, edited_at),
moments AS (
  SELECT item_key, NULL AS valid_from, item, description, price, NULL AS price_raw, quantity, source_file FROM worksheet
  UNION ALL
  SELECT w.item_key, t.edited_at, coalesce(t.item, w.item), coalesce(t.description, w.description),
         CASE WHEN t.price IS NULL THEN w.price ELSE {R.typed_amount('t.price')} END,
         CASE WHEN {R.typed_amount('t.price')} IS NULL THEN t.price END,
         coalesce(t.quantity, w.quantity), coalesce(t.source_file, w.source_file)
  FROM typed t JOIN worksheet w ON w.item_key = t.row_key),
compared AS (
  SELECT *, row(item, description, price, price_raw, quantity, source_file)::VARCHAR AS cells,
         lag(cells) OVER (PARTITION BY item_key ORDER BY valid_from NULLS FIRST) AS cells_before
  FROM moments)"""

WORKSHEET_HISTORY_SQL = R.with_ctes(R.EDITED_CTES + _HISTORY_CTES, """
SELECT item_key, row_number() OVER versions - 1 AS version, valid_from, lead(valid_from) OVER versions AS valid_to,
       item, description, price, price_raw, quantity, source_file
FROM compared WHERE valid_from IS NULL OR cells <> cells_before
WINDOW versions AS (PARTITION BY item_key ORDER BY valid_from NULLS FIRST)""")


def edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "worksheet_edits")


def edited_worksheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sorted worksheet with the logged edits applied."""
    return W.apply_edits(C.worksheet(spark, tables_dir), edits(spark, tables_dir))


def apply_order_edits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the edit log and write the edited worksheet table.

    The table is overwritten, so applying the same edits again gives the same
    table; the returned rows are read back from it.
    """
    out = (out_dir or new_output_dir(spark, "apply_order_edits")).rstrip("/")
    edited_worksheet(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/edited_worksheet")
    return spark.read.parquet(f"{out}/edited_worksheet")


def quantity_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct typed quantity with the amount totals read from it."""
    return W.quantity_amounts(edits(spark, tables_dir))


def supplier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per supplier file of the edited worksheet, with its label."""
    return W.supplier_totals(edited_worksheet(spark, tables_dir))


def ordered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet rows that carry an order under the export's text test."""
    return W.ordered_lines(edited_worksheet(spark, tables_dir)).select("position", "item_key", "quantity")


def find_first(spark: SparkSession, tables_dir: str, searches=DEFAULT_SEARCHES) -> DataFrame:
    """The first worksheet row matching each (field, term) search."""
    return W.find_first(edited_worksheet(spark, tables_dir), searches)


def search_matches(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Every worksheet row whose description contains the term."""
    return W.search_matches(edited_worksheet(spark, tables_dir), term)


def orphan_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged edits that cannot apply, with the reason."""
    return W.orphan_edits(C.worksheet(spark, tables_dir), edits(spark, tables_dir))


def edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (row_key, field): edit count, final value and late arrivals."""
    return W.edit_history(edits(spark, tables_dir))


def worksheet_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of each worksheet row with its period of validity."""
    return history(C.worksheet(spark, tables_dir), edits(spark, tables_dir))
