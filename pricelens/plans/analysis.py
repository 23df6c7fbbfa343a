"""Analysis jobs over offers, winners and the edited worksheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analysis as A
from ..operators import offers as O
from . import comparison as C
from . import orders as Ord
from . import reference_sql as R

SUPPLIER_WIN_COUNTS_SQL = R.with_ctes(R.BEST_CTES, """
SELECT o.source, o.source_ord, count(*) AS n_offers, count(DISTINCT o.item_key) AS n_keys,
       coalesce(max(w.n_wins), 0) AS n_wins,
       coalesce(max(w.n_wins), 0)::DOUBLE / count(DISTINCT o.item_key) AS win_share
FROM offers o LEFT JOIN (SELECT source, count(*) AS n_wins FROM best GROUP BY source) w USING (source)
GROUP BY o.source, o.source_ord""")

ITEM_PRICE_SPREAD_SQL = R.with_ctes(R.BEST_CTES, """
SELECT o.item_key, count(*) AS n_offers, count(DISTINCT o.source) AS n_sources,
       min(o.price) AS min_price, max(o.price) AS max_price, avg(o.price::DOUBLE) AS avg_price,
       min(o.price) FILTER (WHERE o.source <> b.source) AS next_price,
       CAST(min(o.price) FILTER (WHERE o.source <> b.source) - min(o.price) AS DECIMAL(19,6)) AS saving
FROM offers o JOIN best b USING (item_key)
GROUP BY o.item_key""")

ITEMS_LISTED_ONCE_SQL = R.with_ctes(R.OFFERS_CTES, """
SELECT item_key, min(source) AS source, count(*) AS n_offers, min(price) AS price
FROM offers WHERE item_key <> ''
GROUP BY item_key HAVING count(DISTINCT source) = 1""")

KEY_MERGE_REPORT_SQL = R.with_ctes(R.OFFERS_CTES, """
SELECT item_key, count(DISTINCT coalesce(item_cell, chr(0) || 'null')) AS n_cells, count(*) AS n_offers,
       list_sort(list_distinct(list(item_cell) FILTER (WHERE item_cell IS NOT NULL))) AS cells
FROM all_offers WHERE price IS NOT NULL
GROUP BY item_key HAVING count(DISTINCT coalesce(item_cell, chr(0) || 'null')) >= 2""")

DESCRIPTION_CONFLICTS_SQL = R.with_ctes(R.OFFERS_CTES, f"""
SELECT item_key, count(DISTINCT lower({R.strip('description')})) AS n_forms, count(DISTINCT source) AS n_sources
FROM offers WHERE item_key <> '' AND description IS NOT NULL
GROUP BY item_key HAVING count(DISTINCT lower({R.strip('description')})) >= 2""")

DUPLICATE_OFFERS_WITHIN_LIST_SQL = R.with_ctes(R.OFFERS_CTES, """
SELECT source, item_key, count(*) AS n_rows, min(price) AS min_price, max(price) AS max_price,
       list_sort(list(row_idx)) AS rows
FROM offers GROUP BY source, item_key HAVING count(*) >= 2""")

LIST_QUALITY_REPORT_SQL = R.with_ctes(R.OFFERS_CTES, f"""
SELECT l.source, count(a.source) AS n_rows,
       count(*) FILTER (WHERE a.item_cell IS NULL AND a.price_cell IS NULL AND a.description IS NULL
                        AND a.source IS NOT NULL) AS n_blank_rows,
       count(*) FILTER (WHERE a.price IS NOT NULL AND a.item_key = '') AS n_no_code,
       count(*) FILTER (WHERE a.price IS NOT NULL AND (a.price_cell IS NULL OR {R.strip('a.price_cell')} = '')
                        AND a.source IS NOT NULL) AS n_blank_price,
       count(*) FILTER (WHERE a.price IS NULL AND a.source IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE a.price IS NOT NULL) AS n_offers
FROM layouts l LEFT JOIN all_offers a USING (source)
WHERE l.item_pos IS NOT NULL AND l.price_pos IS NOT NULL AND l.description_pos IS NOT NULL
GROUP BY l.source""")

ZERO_PRICE_WINNERS_SQL = R.with_ctes(R.BEST_CTES, f"""
SELECT b.item_key, b.source, b.row_idx, b.price,
       (m.price_cell IS NULL OR {R.strip('m.price_cell')} = '') AS blank_price
FROM best b JOIN mapped m USING (source, row_idx) WHERE b.price <= 0""")

SUPPLIER_PRICE_INDEX_SQL = R.with_ctes(R.BEST_CTES, """
SELECT p.source, count(*) AS n_keys, avg(p.price::DOUBLE / b.price::DOUBLE) AS price_index
FROM (SELECT source, item_key, min(price) AS price FROM offers WHERE item_key <> '' GROUP BY source, item_key) p
JOIN best b USING (item_key) WHERE b.price > 0
GROUP BY p.source""")

_ORDER_LINES = f"(SELECT *, {R.typed_amount('quantity')} AS amount FROM edited) ol"

SINGLE_SUPPLIER_BASKET_COST_SQL = R.with_ctes(R.EDITED_CTES, f"""
, lines AS (SELECT item_key, amount FROM {_ORDER_LINES} WHERE amount > 0),
psk AS (SELECT source, item_key, min(price) AS price FROM offers GROUP BY source, item_key)
SELECT s.source, count(l.item_key) AS n_available,
       (SELECT count(*) FROM lines) - count(l.item_key) AS n_missing,
       CAST(coalesce(sum(s.price * CAST(l.amount AS DECIMAL(38,6))), 0) AS DECIMAL(38,12)) AS basket_cost
FROM psk s LEFT JOIN lines l USING (item_key)
GROUP BY s.source""").replace(")\n, lines AS", "),\nlines AS")

SUPPLIER_PRICE_CHANGES_SQL = R.with_ctes(R.OFFERS_CTES, f"""
SELECT source, item_key, source_file, prev_source, prev_price, price,
       CAST(price - prev_price AS DECIMAL(19,6)) AS change
FROM (
  SELECT *, lag(source) OVER w AS prev_source, lag(price) OVER w AS prev_price
  FROM (SELECT source, source_ord, item_key, {R.base_name('source')} AS source_file, min(price) AS price
        FROM offers WHERE item_key <> '' GROUP BY ALL)
  WINDOW w AS (PARTITION BY source_file, item_key ORDER BY source_ord))
WHERE prev_source IS NOT NULL""")

ORDER_SAVINGS_SQL = R.with_ctes(R.EDITED_CTES, f"""
SELECT ol.item_key, ol.amount, ol.price, a.avg_price,
       (a.avg_price - ol.price::DOUBLE) * ol.amount::DOUBLE AS saving
FROM {_ORDER_LINES}
LEFT JOIN (SELECT item_key, avg(price::DOUBLE) AS avg_price FROM offers GROUP BY item_key) a USING (item_key)
WHERE ol.amount > 0 AND ol.price IS NOT NULL""")

TIED_BEST_OFFERS_SQL = R.with_ctes(R.BEST_CTES, """
SELECT o.item_key, count(*) AS n_tied, count(DISTINCT o.source) AS n_tied_sources,
       list_transform(list_sort(list_distinct(list(struct_pack(so := o.source_ord, s := o.source)))),
                      lambda x: x.s) AS sources,
       any_value(b.source) AS winner
FROM offers o JOIN best b ON b.item_key = o.item_key AND o.price = b.price
GROUP BY o.item_key HAVING count(*) >= 2""")

SUPPLIER_SPEND_SHARE_SQL = R.with_ctes(R.EDITED_CTES, f"""
, t AS (
  SELECT source_file, CAST(sum(price * CAST(amount AS DECIMAL(38,6))) AS DECIMAL(38,12)) AS total
  FROM (SELECT *, {R.quantity_amount('quantity')} AS amount FROM edited)
  WHERE price IS NOT NULL AND amount IS NOT NULL GROUP BY source_file),
l AS (SELECT source_file, count(*) AS n_lines FROM {_ORDER_LINES} WHERE amount > 0 GROUP BY source_file),
j AS (SELECT coalesce(t.source_file, l.source_file) AS source_file,
             coalesce(t.total, 0)::DECIMAL(38,12) AS total, coalesce(l.n_lines, 0) AS n_lines
      FROM t FULL JOIN l ON t.source_file = l.source_file)
SELECT source_file, total,
       CASE WHEN (SELECT sum(total) FROM t) <> 0 THEN total::DOUBLE / (SELECT sum(total) FROM t)::DOUBLE END AS share,
       n_lines,
       CASE WHEN (SELECT sum(n_lines) FROM l) > 0 THEN n_lines::DOUBLE / (SELECT sum(n_lines) FROM l) END AS line_share
FROM j""").replace(")\n, t AS", "),\nt AS")

ORDER_COVERAGE_SQL = R.with_ctes(R.EDITED_CTES, f"""
, psk AS (SELECT item_key, source, min(price) AS offer_price FROM offers GROUP BY item_key, source)
SELECT ol.position, ol.item_key, ol.amount, ol.price, count(p.source) AS n_sources,
       count(*) FILTER (WHERE ol.price > 0 AND p.offer_price <= ol.price * 1.05) AS n_close
FROM {_ORDER_LINES} LEFT JOIN psk p USING (item_key)
WHERE ol.amount > 0
GROUP BY ol.position, ol.item_key, ol.amount, ol.price""").replace(")\n, psk AS", "),\npsk AS")

PRICE_HISTORY_PER_ITEM_SQL = R.with_ctes(R.OFFERS_CTES, f"""
SELECT item_key, source_file, count(*) AS n_lists,
       list(price ORDER BY source_ord) AS prices, list(source ORDER BY source_ord) AS sources,
       arg_min(price, source_ord) AS first_price, arg_max(price, source_ord) AS last_price
FROM (SELECT source, source_ord, item_key, {R.base_name('source')} AS source_file, min(price) AS price
      FROM offers WHERE item_key <> '' GROUP BY ALL)
GROUP BY item_key, source_file""")


def _offers_and_best(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    offers = C.price_offers(spark, tables_dir)
    return offers, O.best_offers(offers)


def supplier_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list: offers, distinct keys listed, keys won and the win share."""
    return A.supplier_win_counts(*_offers_and_best(spark, tables_dir))


def item_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: suppliers, price range and the best alternative supplier's price."""
    return A.item_price_spread(C.price_offers(spark, tables_dir))


def items_listed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that only one supplier offers."""
    return A.items_listed_once(C.price_offers(spark, tables_dir))


def key_merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that join differently written codes."""
    mapped = O.without_copies(O.mapped_columns(*C.inputs(spark, tables_dir), dedupe=False))
    return A.key_merge_report(O.offers_from_mapped(mapped).where(F.col("price").isNotNull()))


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose suppliers describe them differently."""
    return A.description_conflicts(C.repeated_offers(spark, tables_dir))


def duplicate_offers_within_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items listed more than once in the same list."""
    return A.duplicate_offers_within_list(C.price_offers(spark, tables_dir))


def list_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable list: blank rows, rows without code, blank and rejected prices."""
    registry, sheet_rows = C.inputs(spark, tables_dir)
    layouts = O.source_layouts(registry, sheet_rows)
    # Blank rows are told by whether there is a description, not by its text.
    described = F.when(F.col("description_cell").isNotNull(), F.lit(""))
    mapped = O.mapped_columns(registry, sheet_rows, layouts, dedupe=False).withColumn("description_cell", described)
    offers_all = O.offers_from_mapped(mapped.distinct())
    return A.list_quality_report(layouts, offers_all)


def zero_price_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items won at a price of zero or below."""
    mapped = O.mapped_columns(*C.inputs(spark, tables_dir), dedupe=False)
    return A.zero_price_winners(O.best_offers(O.offers_from_mapped(mapped)), mapped)


def supplier_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: how far its prices sit above the best price."""
    offers = C.repeated_offers(spark, tables_dir)
    # Both sides start from the lowest price per list and item, which is worked out once.
    return A.supplier_price_index(offers, O.best_offers(A.list_prices(offers)))


def single_supplier_basket_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current order priced at each single supplier."""
    return A.single_supplier_basket_cost(
        C.repeated_offers(spark, tables_dir), Ord.edited_worksheet(spark, tables_dir)
    )


def supplier_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between successive lists of one supplier file name."""
    return A.supplier_price_changes(C.repeated_offers(spark, tables_dir))


def order_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordered item: the saving against the mean offer price."""
    return A.order_savings(C.price_offers(spark, tables_dir), Ord.edited_worksheet(spark, tables_dir))


def tied_best_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with several offers at the lowest price, and the tie winner."""
    return A.tied_best_offers(*_offers_and_best(spark, tables_dir))


def supplier_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier file: share of the order's value and of its lines."""
    return A.supplier_spend_share(Ord.edited_worksheet(spark, tables_dir))


def order_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order line: sources offering the item and those close to its price."""
    return A.order_coverage(C.repeated_offers(spark, tables_dir), Ord.edited_worksheet(spark, tables_dir))


def price_history_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and supplier base name: the price in each successive list."""
    return A.price_history(C.repeated_offers(spark, tables_dir))
