"""Order exports, worksheet snapshots and the whole order session.

Sinks write under an output folder given by the caller (by default a new
folder under the shared checkpoint root) and return what they wrote, read
back, so that the files themselves are what is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..operators import consolidation
from ..operators import worksheet as W
from ..operators.analysis import order_lines
from ..operators.joins import broadcast_if_small
from ..operators.ranking import with_position
from ..session import new_output_dir
from ..sources import delimited as D
from ..sources.tables import read_table
from . import comparison as C
from . import orders as Ord
from . import reference_sql as R


def _swap(x: str) -> str:
    return f"translate({x}, '.,', ',.')"


def _export_text(price: str, raw: str) -> str:
    return _swap(f"(CASE WHEN {price} IS NOT NULL THEN {R.plain_price_text(price)} ELSE coalesce({raw}, '') END)")


_EXPORT_SELECT = f"""
SELECT row_number() OVER (ORDER BY position) AS line_no, coalesce(item, '') AS item,
       coalesce(description, '') AS description, {_export_text('price', 'price_raw')} AS price_text,
       coalesce(quantity, '') AS quantity, coalesce(source_file, '') AS source_file
FROM edited"""

_QUANTITY = "coalesce(quantity, '')"
_ORDERED = f"NOT regexp_matches({R.strip(_QUANTITY)}, '^([+-]?0+)?$')"

EXPORT_ORDERS_SQL = R.with_ctes(R.EDITED_CTES, _EXPORT_SELECT + f"\nWHERE {_ORDERED}")

SAVE_WORKSHEET_SNAPSHOT_SQL = R.with_ctes(R.EDITED_CTES, _EXPORT_SELECT)

EXPORT_SUPPLIER_ORDERS_SQL = R.with_ctes(R.EDITED_CTES, f"""
SELECT source_file,
       regexp_replace(source_file, '^(\\.*[^.].*)\\.[^.]*$', '\\1') || '_compared.csv' AS export_name,
       count(*) FILTER (WHERE NOT regexp_matches({R.strip("coalesce(quantity, '')")}, '^([+-]?0+)?$')) AS n_rows
FROM edited GROUP BY source_file""")

PRICE_TEXT_FORMAT_SQL = R.with_ctes(R.WORKSHEET_CTES, f"""
SELECT item_key, price, {R.plain_price_text('price')} AS price_default,
       replace({R.plain_price_text('price')}, '.', ',') AS price_shipped
FROM worksheet""")


def _resume_price(t: str, dm: str, tm: str) -> tuple[str, str]:
    """Price and raw text of a saved cell under the resume rules (SQL)."""
    v = R.strip(f"replace(CASE WHEN {tm} = '' THEN {t} ELSE replace({t}, {tm}, '') END, {dm}, '.')")
    price = f"(CASE WHEN {v} = '' THEN NULL WHEN regexp_matches({v}, '{R.PLAIN}') THEN TRY_CAST({v} AS DECIMAL(18,6)) END)"
    raw = f"(CASE WHEN {v} = '' OR {price} IS NOT NULL THEN NULL ELSE {t} END)"
    return price, raw


_RT_PRICE, _RT_RAW = _resume_price("written", "dm", "tm")

SNAPSHOT_ROUNDTRIP_SQL = R.with_ctes(R.EDITED_CTES, f"""
, dialects AS (SELECT * FROM (VALUES ('default', '.', ','), ('shipped', ',', '.')) t(dialect, dm, tm)),
written AS (
  SELECT d.dialect, d.dm, d.tm, e.*,
         CASE WHEN d.dialect = 'shipped' THEN {_export_text('e.price', 'e.price_raw')}
              ELSE (CASE WHEN e.price IS NOT NULL THEN {R.plain_price_text('e.price')} ELSE coalesce(e.price_raw, '') END)
         END AS written
  FROM edited e CROSS JOIN dialects d)
SELECT dialect, row_number() OVER (PARTITION BY dialect ORDER BY position) AS row_no,
       coalesce(item, '') AS item, coalesce(description, '') AS description,
       {_RT_PRICE} AS price, {_RT_RAW} AS price_raw,
       CASE WHEN quantity IS NULL OR lower({R.strip('quantity')}) IN ('', 'nan') THEN '' ELSE quantity END AS quantity,
       coalesce(source_file, '') AS source_file
FROM written""").replace(")\n, dialects AS", "),\ndialects AS")


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return (out_dir or new_output_dir(spark, job)).rstrip("/")


def export_orders_to(edited: DataFrame, path: str, dialect: D.Dialect = D.SHIPPED) -> None:
    """Write the combined order: ordered rows, five columns, worksheet order."""
    D.write_ordered_csv(D.order_cells(W.ordered_lines(edited), dialect), path, dialect)


def export_supplier_orders_to(edited: DataFrame, path: str, dialect: D.Dialect = D.SHIPPED) -> DataFrame:
    """Write one order per supplier base name and report names and row counts.

    Files go to ``<path>/export_name=<name>/source_file=<file>/``: two base
    names with the same export name (``a.xls``, ``a.xlsx``) stay apart.  Each
    holds the header without Source File and that supplier's ordered rows in
    position order; suppliers without ordered rows get no data rows.
    """
    ordered = W.ordered_lines(edited)
    cells = D.order_cells(ordered, dialect).withColumn("export_name", T.export_name("source_file"))
    D.write_ordered_csv(
        cells, path, dialect, header=D.HEADER[:4], partition_by=("export_name", "source_file")
    )
    counts = ordered.groupBy(F.coalesce(F.col("source_file"), F.lit("")).alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    suppliers = edited.select(F.coalesce(F.col("source_file"), F.lit("")).alias("source_file")).distinct()
    return suppliers.join(counts, "source_file", "left").select(
        "source_file",
        T.export_name("source_file").alias("export_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def save_snapshot_to(edited: DataFrame, path: str, dialect: D.Dialect = D.SHIPPED) -> None:
    """Write every worksheet row, ordered or not, in the five-column layout."""
    D.write_ordered_csv(D.order_cells(edited, dialect), path, dialect)


def export_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the combined order in the shipped dialect and read it back."""
    path = f"{_out(spark, 'export_orders', out_dir)}/result_compared"
    export_orders_to(Ord.edited_worksheet(spark, tables_dir), path)
    return D.read_ordered_csv(spark, path, D.SHIPPED)


def export_supplier_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export one order per supplier base name; report names and row counts."""
    path = f"{_out(spark, 'export_supplier_orders', out_dir)}/supplier_orders"
    return export_supplier_orders_to(Ord.edited_worksheet(spark, tables_dir), path)


def save_worksheet_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the whole edited worksheet as a snapshot and read it back."""
    path = f"{_out(spark, 'save_worksheet_snapshot', out_dir)}/snapshot"
    save_snapshot_to(Ord.edited_worksheet(spark, tables_dir), path)
    return D.read_ordered_csv(spark, path, D.SHIPPED)


def price_text_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every worksheet price as export text in the default and shipped dialects."""
    ws = C.worksheet(spark, tables_dir)
    text = T.plain_price_text("price")
    return ws.select("item_key", "price", text.alias("price_default"), F.translate(text, ".", ",").alias("price_shipped"))


def _saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_worksheets")


def resume_from_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved order sheets loaded back into worksheet rows, each in its dialect."""
    return D.load_saved_sheets(_saved(spark, tables_dir))[0]


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved order sheets whose header lacks a required column."""
    return D.load_saved_sheets(_saved(spark, tables_dir))[1]


def snapshot_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per (saved sheet, supplier file) as the totals label shows it."""
    rows = resume_from_snapshot(spark, tables_dir)
    return W.supplier_totals(rows, group=("path", "source_file"), order_col="row_no", first_name="first_row_no")


def convert_snapshot_dialect(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every loadable saved sheet in the shipped dialect, one output
    folder per input file, and return the rewritten price cells."""
    path = f"{_out(spark, 'convert_snapshot_dialect', out_dir)}/converted"
    rows, rejects = D.load_saved_sheets(_saved(spark, tables_dir))
    converted = rows.select(
        "path",
        F.col("row_no").alias("position"),
        "item", "description",
        T.export_price_text("price", "price_raw", D.SHIPPED.decimal, D.SHIPPED.thousands).alias("price_text"),
        "quantity", "source_file",
    )
    D.write_ordered_csv(converted, path, D.SHIPPED, partition_by=("path",))
    # A sheet without rows still gets a file, with the header alone.
    empty = _saved(spark, tables_dir).select("path").subtract(rejects.select("path")).subtract(rows.select("path"))
    header = empty.select("path", F.lit(D.SHIPPED.sep.join(D.HEADER)).alias("value"))
    header.write.mode("append").partitionBy("path").text(path)
    back = (
        spark.read.schema("item string, description string, price_text string, quantity string, source_file string, path string")
        .options(**D._csv_options(D.SHIPPED))
        .option("multiLine", True)
        .csv(path)
        .select("path", F.coalesce(F.col("price_text"), F.lit("")).alias("price_text"),
                F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_seq"))
    )
    ranked = with_position(back, ["path", "_file", "_seq"], name="_g")
    first = broadcast_if_small(ranked.groupBy("path").agg(F.min("_g").alias("_g0")))
    return ranked.join(first, "path").select(
        "path", (F.col("_g") - F.col("_g0") + 1).cast("bigint").alias("row_no"), "price_text"
    )


def snapshot_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the edited worksheet in both dialects and load it back.

    Prices and quantities are read by the rules of saved order sheets, each in
    its dialect.
    """
    out = _out(spark, "snapshot_roundtrip", out_dir)
    edited = Ord.edited_worksheet(spark, tables_dir)
    loaded = []
    for name, dialect in (("default", D.DEFAULT), ("shipped", D.SHIPPED)):
        save_snapshot_to(edited, f"{out}/{name}", dialect)
        loaded.append(D.read_snapshot(spark, f"{out}/{name}", dialect).select(F.lit(name).alias("dialect"), "*"))
    return loaded[0].unionByName(loaded[1])


def order_session(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole order job in the shipped dialect.

    Compares the lists, writes the ingest rejects and the edited worksheet,
    exports the combined and per-supplier orders, saves the snapshot and
    returns the supplier totals.  Every output is overwritten, so a rerun
    replaces them with the same rows and files.
    """
    out = _out(spark, "order_session", out_dir)
    worksheet, _rejects = C.write_comparison(spark, tables_dir, out)
    W.apply_edits(worksheet, Ord.edits(spark, tables_dir)).write.mode("overwrite").parquet(
        f"{out}/edited_worksheet"
    )
    edited = spark.read.parquet(f"{out}/edited_worksheet")
    export_orders_to(edited, f"{out}/result_compared")
    export_supplier_orders_to(edited, f"{out}/supplier_orders")
    save_snapshot_to(edited, f"{out}/snapshot")
    W.supplier_totals(edited).write.mode("overwrite").parquet(f"{out}/supplier_totals")
    return spark.read.parquet(f"{out}/supplier_totals")


def _sheet_cells(records: DataFrame, dialects: DataFrame) -> DataFrame:
    """The cells of saved records as text, each in the dialect of its sheet."""
    return records.withColumn("price_text", T.export_price_text("price", "price_raw")).join(dialects, "path").select(
        "path", "row_no", "sep", "item", "description",
        F.expr("translate(price_text, '.,', concat(decimal_mark, thousands_mark))").alias("price_text"),
        "quantity", "source_file",
    )


def resumed_order_session(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resume every saved order sheet, apply its later edits, and total, export and save it in its own dialect.

    Written under ``out_dir``, replacing earlier outputs: the sheets that cannot be
    loaded (``rejects``), the spend per sheet and supplier file (``totals``), and
    delimited files: an order per sheet (``orders``) and per supplier file
    (``supplier_orders``), and the edited sheets in full (``sheets``), which can be
    loaded again.  Returns the order lines as read back, with the record number
    that each has in its sheet.  A sheet without records has no files.
    """
    out = _out(spark, "resumed_order_session", out_dir)
    saved = _saved(spark, tables_dir)
    rows, rejects = D.load_saved_sheets(saved)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    # A record is known by its sheet and number; items repeat.
    record = F.struct("path", "row_no")
    edits = read_table(spark, tables_dir, "saved_sheet_edits").withColumn("row_key", record)
    sheets = rows.withColumns({"item_key": record, "position": F.col("row_no")})
    edited = W.apply_edits(sheets, edits).select("item_key.*", "*").drop("item_key", "position")
    edited.write.mode("overwrite").parquet(f"{out}/records")
    edited = spark.read.parquet(f"{out}/records")
    W.supplier_totals(edited, group=("path", "source_file"), order_col="row_no", first_name="first_row_no").write.mode(
        "overwrite").parquet(f"{out}/totals")

    dialects = saved.select("path", "sep", "decimal_mark", "thousands_mark")
    cells = _sheet_cells(edited, dialects)
    ordered = T.is_ordered("quantity")
    D.write_sheets(cells, f"{out}/sheets", F.lit(True))
    D.write_sheets(cells, f"{out}/orders", ordered)
    D.write_sheets(cells, f"{out}/supplier_orders", ordered, ("path", "source_file"), D.HEADER[:4])

    # The n-th line of a file is the n-th ordered record of its sheet.
    numbers = cells.where(ordered).groupBy("path").agg(F.array_sort(F.collect_list("row_no")).alias("numbers"))
    lines = D.read_sheets(spark, f"{out}/orders").join(dialects, "path").join(numbers, "path").select(
        "path", "numbers", F.posexplode(F.slice(D.parse_delimited("content", "sep"), 2, 2**31 - 2)).alias("at", "line")
    )
    return lines.select(
        "path", F.get("numbers", F.col("at")).alias("row_no"),
        *(F.get("line", F.lit(i)).alias(name) for i, name in enumerate(D.CELL_COLUMNS)),
    )


def _refresh(spark: SparkSession, tables_dir: str, best: DataFrame, out: str) -> DataFrame:
    """Write the saved records with the prices of ``best``, and the sheets that cannot be loaded."""
    rows, rejects = D.load_saved_sheets(_saved(spark, tables_dir))
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    W.refresh_records(rows, best).write.mode("overwrite").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def refresh_saved_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring saved order sheets up to date with the current price lists, keeping typed quantities.

    Written under ``out_dir``, replacing earlier outputs: the sheets that cannot be
    loaded (``rejects``), the refreshed records (``records``), which are returned, and the
    refreshed sheets as delimited files in their own dialects (``sheets``), which
    can be loaded again.  A sheet without records has no file.
    """
    out = _out(spark, "refresh_saved_orders", out_dir)
    records = _refresh(spark, tables_dir, C.best_offers(spark, tables_dir), out)
    dialects = _saved(spark, tables_dir).select("path", "sep", "decimal_mark", "thousands_mark")
    D.write_sheets(_sheet_cells(records, dialects), f"{out}/sheets", F.lit(True))
    return records


def merge_saved_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combine all saved order sheets into one purchase at today's best prices.

    Written under ``out_dir``, replacing earlier outputs: the cheapest offers (``best_offers``), the saved
    records at today's prices (``records``), sheets that cannot be loaded
    (``rejects``), ordered records that are left out because their item is in no list or
    their quantity is no amount above 0 (``left_out``), the purchase (``purchase``), which is returned,
    and its orders: combined (``result_compared``) and per supplier file (``supplier_orders``).
    """
    out = _out(spark, "merge_saved_orders", out_dir)
    C.best_offers(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/best_offers")
    best = spark.read.parquet(f"{out}/best_offers")
    records = _refresh(spark, tables_dir, best, out).withColumn("amount", T.typed_amount("quantity"))
    counts = F.col("matched") & F.coalesce(F.col("amount") > 0, F.lit(False))
    records.where(T.is_ordered("quantity") & ~counts).write.mode("overwrite").parquet(f"{out}/left_out")
    bought = records.where(counts).groupBy("item_key").agg(
        F.count_distinct("path").alias("n_sheets"),
        F.sum("amount").cast("decimal(38,6)").alias("amount"),
        F.sum(F.col("price") * F.col("amount")).cast("decimal(38,12)").alias("total"),
    )
    worksheet = W.sorted_worksheet(best).drop("quantity", "sort_text")
    worksheet.join(bought, "item_key").write.mode("overwrite").parquet(f"{out}/purchase")
    purchase = spark.read.parquet(f"{out}/purchase")
    # Amounts have six decimals; the order shows those that are needed.
    quantity = F.regexp_replace(F.col("amount").cast("string"), r"\.?0+$", "")
    lines = purchase.withColumns({"quantity": quantity, "price_raw": F.lit(None).cast("string")})
    export_orders_to(lines, f"{out}/result_compared")
    export_supplier_orders_to(lines, f"{out}/supplier_orders")
    return purchase.select("item_key", "item", "description", "price", "source_file", "n_sheets", "amount", "total")


def consolidate_order(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, most_suppliers: int = 5
) -> DataFrame:
    """Split the order over at most five suppliers that fill many lines at a low cost.

    Written under ``out_dir``, replacing earlier outputs: the edited worksheet (``edited_worksheet``), the
    suppliers' prices for the order lines (``supplier_prices``), the split (``order_lines``), which is
    returned, an order file per chosen supplier (``supplier_orders``) and the lines
    that none of them offers (``not_offered``).
    """
    out = _out(spark, "consolidate_order", out_dir)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    edited = stored(Ord.edited_worksheet(spark, tables_dir), "edited_worksheet").where("item_key <> ''")
    lines = order_lines(edited).select("item_key", "amount")
    prices = stored(
        consolidation.supplier_prices(lines, C.repeated_offers(spark, tables_dir)), "supplier_prices"
    )
    chosen = consolidation.choose_suppliers(prices, most_suppliers)
    split = stored(consolidation.split_order(lines, prices, chosen), "order_lines")
    stored(split.where("source_file is null").select("item_key", "amount"), "not_offered")
    sent = split.where("source_file is not null").select("item_key", "source_file", "price")
    rows = edited.drop("source_file", "price", "price_raw").join(sent, "item_key")
    export_supplier_orders_to(rows.withColumn("price_raw", F.lit(None).cast("string")), f"{out}/supplier_orders")
    return split
