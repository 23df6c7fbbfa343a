"""Jobs about price lists that their supplier has replaced with a later one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registry as G
from ..operators import replacements as P
from ..operators import worksheet as W
from ..session import new_output_dir
from ..sources.tables import read_table
from . import comparison, exports, orders
from . import reference_sql as R

_NEWEST_CTES = f""",
lists AS (SELECT DISTINCT source, source_ord, {R.base_name('source')} AS supplier FROM offers),
newest AS (SELECT supplier, arg_max(source, source_ord) AS source FROM lists GROUP BY supplier),
standing AS (SELECT * FROM offers WHERE source IN (SELECT source FROM newest))"""

OUTDATED_WINNERS_SQL = R.with_ctes(R.BEST_CTES + _NEWEST_CTES, f"""
SELECT b.item_key, b.source, b.price, n.source AS newest_source, p.price AS newest_price,
       c.source AS current_source, c.price AS current_price
FROM best b JOIN newest n ON n.supplier = {R.base_name('b.source')}
LEFT JOIN (SELECT source, item_key, min(price) AS price FROM standing GROUP BY ALL) p
  ON p.source = n.source AND p.item_key = b.item_key
LEFT JOIN (SELECT DISTINCT ON (item_key) * FROM standing ORDER BY item_key, price, source_ord, row_idx) c
  ON c.item_key = b.item_key
WHERE b.item_key <> '' AND b.source <> n.source""")

PRICE_TREND_ALERTS_SQL = R.with_ctes(R.OFFERS_CTES + _NEWEST_CTES + """,
prices AS (
  SELECT supplier, source, l.source_ord, item_key, min(price) AS price
  FROM offers JOIN lists l USING (source) WHERE item_key <> '' GROUP BY ALL),
steps AS (SELECT *, lag(price) OVER (PARTITION BY supplier, item_key ORDER BY source_ord) AS earlier FROM prices),
ages AS (SELECT source, row_number() OVER (PARTITION BY supplier ORDER BY source_ord DESC) AS age FROM lists)""", """
SELECT supplier AS source_file, item_key, max(earlier) FILTER (age = 3) AS start_price,
       max(source) FILTER (age = 1) AS latest_source, max(price) FILTER (age = 1) AS latest_price
FROM steps JOIN ages USING (source) WHERE age <= 3 AND price > earlier
GROUP BY supplier, item_key HAVING count(*) = 3""")

WITHDRAW_REPLACED_LISTS_SQL = R.with_ctes(R.OFFERS_CTES + _NEWEST_CTES, """
SELECT DISTINCT ON (item_key) item_key, item, description, price, source, source_ord, row_idx,
       first_value(source_ord) OVER seen AS first_source_ord, first_value(row_idx) OVER seen AS first_row_idx
FROM standing WINDOW seen AS (PARTITION BY item_key ORDER BY source_ord, row_idx)
ORDER BY item_key, price, standing.source_ord, standing.row_idx""")


def outdated_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet prices from replaced lists, and what the items cost in today's lists."""
    return P.outdated_winners(P.list_offers(comparison.repeated_offers(spark, tables_dir)))


def price_trend_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose price rose in every one of the last three lists of a supplier."""
    return P.price_trend_alerts(comparison.repeated_offers(spark, tables_dir))


def withdraw_replaced_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take replaced lists out of the stored cheapest offers.

    Written under ``out_dir``, replacing earlier outputs: the offers per list and item
    (``list_offers``), the cheapest of them with their runners-up
    (``leading_offers``), the withdrawn lists (``withdrawn``) and the cheapest offers
    without them (``best_offers``), which are returned.  No step changes what an
    earlier one wrote, so a restart gives the same tables.
    """
    out = (out_dir or new_output_dir(spark, "withdraw_replaced_lists")).rstrip("/")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    offers = stored(P.list_offers(comparison.repeated_offers(spark, tables_dir)), "list_offers")
    leading = stored(P.leading_offers(offers), "leading_offers")
    registry = read_table(spark, tables_dir, "list_registry")
    withdrawn = stored(P.replaced_lists(registry, P.newest_lists(offers)), "withdrawn")
    return stored(P.withdraw_lists(leading, offers, withdrawn), "best_offers")


def update_open_order(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Update an order in progress with newly requested lists, and report the order lines that change.

    The requested lists are registered, lists that a later one of their supplier replaces are
    withdrawn, and the typed edits are applied to the new comparison.  Written
    under ``out_dir``, replacing earlier outputs: the new ``registry``, duplicate
    (``duplicate_requests``) and incomplete requests (``incomplete_requests``), the ``withdrawn`` lists,
    ``rejects``, the new ``edited_worksheet``, its orders (``result_compared``,
    ``supplier_orders``) and the changes (``changed_lines``), which are returned.
    """
    out = (out_dir or new_output_dir(spark, "update_open_order")).rstrip("/")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    before, sheet_rows = comparison.inputs(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "list_uploads")
    registry = stored(G.register(before, uploads), "registry")
    stored(G.duplicate_uploads(before, uploads), "duplicate_requests")
    stored(G.invalid_mappings(before, uploads).where("origin = 'upload'"), "incomplete_requests")

    # One pass over the sheet rows serves the old and the new comparison.
    offers = stored(P.list_offers(comparison.write_offer_rows(registry, sheet_rows, out)), "list_offers")
    withdrawn = stored(P.replaced_lists(registry, P.newest_lists(offers)), "withdrawn")
    edits = orders.edits(spark, tables_dir)
    edited = lambda rows: W.apply_edits(W.sorted_worksheet(P.best_of_lists(rows)), edits)
    old = edited(offers.join(before.select("source"), "source", "left_semi"))
    new = stored(edited(offers.join(withdrawn.select("source"), "source", "left_anti")), "edited_worksheet")
    exports.export_orders_to(new, f"{out}/result_compared")
    exports.export_supplier_orders_to(new, f"{out}/supplier_orders")
    return stored(W.changed_lines(old, new), "changed_lines")
