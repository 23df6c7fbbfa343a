"""Incremental forms of the batch jobs, fed by Structured Streaming.

Every job keeps small, mergeable state between micro-batches and ends equal
to its batch counterpart:

* registration: the registry itself (added sources get the next ordinals);
* cheapest offers: the winners per key plus rows that cannot be placed yet
  (their header row has not arrived, or a blank row not yet followed by a
  filled one), the headers seen and each source's last filled row;
* order edits: the last edit per (row key, field) and the edited worksheet;
* PDF progress: one status per (document, page) and each document's count.

Minima, maxima and "last edit by seq" are idempotent, so a row delivered
again in a later micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import na_to_null
from ..operators import offers as O
from ..operators import pdf as P
from ..operators import registry as G
from ..operators import worksheet as W
from ..operators.joins import broadcast_if_small
from .state import VersionedState, run_available

REGISTRY_SCHEMA = (
    "source string, source_ord bigint, header_idx int, item_col string, price_col string, "
    "description_col string, status string"
)
BEST_SCHEMA = (
    "item_key string, item string, description string, price decimal(18,6), source string, "
    "source_ord bigint, row_idx bigint, first_source_ord bigint, first_row_idx bigint"
)
ROWS_SCHEMA = "source string, row_idx bigint, cells array<string>"
HEADERS_SCHEMA = "source string, header array<string>"
LAST_ROW_SCHEMA = "source string, last_row bigint"
REJECTS_SCHEMA = "source string, stage string, position bigint, reason string"
EDIT_STATE_SCHEMA = "row_key string, field string, seq bigint, value string"
EDITED_SCHEMA = (
    "position bigint, item_key string, item string, description string, price decimal(18,6), "
    "price_raw string, quantity string, source_file string"
)
TOTALS_SCHEMA = "source_file string, total decimal(38,12), label string, first_position bigint"
PAGE_STATUS_SCHEMA = "source string, page int, status string"
DOC_PAGES_SCHEMA = "source string, n_pages int"
PAGE_LOG_SCHEMA = "source string, page int, n_pages int, error string"


def stream_registration(spark: SparkSession, registry: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Register lists as requests stream in; returns the final registry.

    Each micro-batch registers its uploads against the registry left by the
    previous one, so a path added earlier makes later requests duplicates.
    """
    state = VersionedState(spark, f"{root}/state", {"registry": REGISTRY_SCHEMA})
    start = registry.select(*G.REGISTRY_COLUMNS, F.lit("existing").alias("status"))

    def step(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        current = start if previous is None else state.read("registry", previous)
        added = G.added_lists(current.drop("status"), batch).select(*G.REGISTRY_COLUMNS, F.lit("added").alias("status"))
        state.write("registry", batch_id, current.unionByName(added))

    last = run_available(uploads, f"{root}/checkpoint", step, state)
    return start if last is None else state.read("registry", last)


def _new_rows_ready(rows: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that can be mapped now and those to keep waiting."""
    joined = rows.join(layouts, "source", "left")
    has_value = O.has_value()
    known = F.col("header").isNotNull()
    ready = known & (F.col("row_idx") > F.col("header_idx")) & (has_value | (F.col("row_idx") < F.col("last_row")))
    waiting = ~known | ((F.col("row_idx") > F.col("header_idx")) & ~has_value & ~(F.col("row_idx") < F.coalesce(F.col("last_row"), F.lit(-1))))
    return joined.where(ready), joined.where(~ready & waiting).select("source", "row_idx", "cells")


def stream_best_offers(spark: SparkSession, registry: DataFrame, sheet_rows: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Maintain the cheapest offer per item while raw sheet rows stream in.

    Returns ``(winners, price_rejects)`` as of the last micro-batch; after the
    whole stream they equal the batch comparison.
    """
    state = VersionedState(
        spark,
        f"{root}/state",
        {"best": BEST_SCHEMA, "pending": ROWS_SCHEMA, "headers": HEADERS_SCHEMA,
         "last_row": LAST_ROW_SCHEMA, "rejects": REJECTS_SCHEMA},
    )
    reg = registry.where(O.mapping_set(registry)).select(*G.REGISTRY_COLUMNS)
    sources = broadcast_if_small(reg.select("source"))
    header_places = broadcast_if_small(reg.select("source", F.col("header_idx").cast("bigint").alias("row_idx")))

    def step(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        # Copies of a row stay in: they change no minimum, and the small tables drop them.
        rows = batch.join(sources, "source", "left_semi").unionByName(state.read("pending", previous))
        header_rows = rows.join(header_places, ["source", "row_idx"], "left_semi").select(
            "source", F.col("cells").alias("header")
        )
        headers = state.write("headers", batch_id, state.read("headers", previous).unionByName(header_rows).dropDuplicates(["source"]))
        filled = rows.where(O.has_value()).groupBy("source").agg(F.max("row_idx").alias("last_row"))
        last_row = state.write(
            "last_row", batch_id,
            state.read("last_row", previous).unionByName(filled).groupBy("source").agg(F.max("last_row").alias("last_row")),
        )
        layouts = (
            reg.join(headers, "source")
            .join(last_row, "source", "left")
            .select(
                "source", "source_ord", "header_idx", "header", "last_row",
                *[F.array_position("header", F.col(f"{r}_col")).cast("int").alias(f"{r}_pos") for r in O.ROLES],
            )
        )
        ready, waiting = _new_rows_ready(rows, broadcast_if_small(layouts))
        state.write("pending", batch_id, waiting.distinct())
        mapped = ready.where((F.col("item_pos") > 0) & (F.col("price_pos") > 0) & (F.col("description_pos") > 0)).select(
            "source", "source_ord", "row_idx",
            *[na_to_null(F.get("cells", F.col(f"{r}_pos") - 1)).alias(f"{r}_cell") for r in O.ROLES],
        )
        offers = O.offers_from_mapped(mapped)
        state.write(
            "rejects", batch_id,
            state.read("rejects", previous).unionByName(O.price_rejects(offers)).dropDuplicates(["source", "position"]),
        )
        merged = O.merge_best_offers(state.read("best", previous), offers.where(F.col("price").isNotNull()))
        state.write("best", batch_id, merged)

    last = run_available(sheet_rows, f"{root}/checkpoint", step, state)
    return state.read("best", last), state.read("rejects", last)


def stream_order_edits(
    spark: SparkSession, worksheet: DataFrame, edits: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Apply edits to the worksheet as they stream in.

    Keeps the last edit per (row key, field); each micro-batch re-applies
    only the rows it touches and merges them into the edited worksheet by
    item key, then rewrites the supplier totals.  A late edit with a lower
    seq never overrides a later one.  Returns ``(edited, totals)``.
    """
    state = VersionedState(
        spark, f"{root}/state", {"edits": EDIT_STATE_SCHEMA, "edited": EDITED_SCHEMA, "totals": TOTALS_SCHEMA}
    )
    start = worksheet.select(
        "position", "item_key", "item", "description", "price",
        F.lit(None).cast("string").alias("price_raw"), "quantity", "source_file",
    )

    def step(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        fresh = batch.where(F.col("field").isin(*W.WORKSHEET_FIELDS)).select("row_key", "field", "seq", "value")
        merged = (
            state.read("edits", previous)
            .unionByName(fresh)
            .groupBy("row_key", "field")
            .agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))
        )
        edits_now = state.write("edits", batch_id, merged)
        touched = fresh.select(F.col("row_key").alias("item_key")).distinct()
        before = start if previous is None else state.read("edited", previous)
        redone = W.apply_edits(
            worksheet.join(touched, "item_key", "left_semi"), edits_now.join(touched.withColumnRenamed("item_key", "row_key"), "row_key", "left_semi")
        )
        edited = state.write("edited", batch_id, before.join(touched, "item_key", "left_anti").unionByName(redone))
        state.write("totals", batch_id, W.supplier_totals(edited))

    last = run_available(edits, f"{root}/checkpoint", step, state)
    if last is None:
        return start, W.supplier_totals(start)
    return state.read("edited", last), state.read("totals", last)


def stream_pdf_progress(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Track PDF extraction progress per document as page results arrive.

    State is one status per (document, page) (read wins over failed) and the
    largest page count per document; the report is rebuilt from them.
    """
    state = VersionedState(spark, f"{root}/state", {"status": PAGE_STATUS_SCHEMA, "docs": DOC_PAGES_SCHEMA})

    def report(status: DataFrame, docs: DataFrame) -> DataFrame:
        # Rebuild a minimal page log from the state and reuse the batch report.
        log = status.select(
            "source", "page", F.lit(None).cast("int").alias("n_pages"),
            F.when(F.col("status") == "failed", F.lit("failed")).alias("error"),
        ).unionByName(docs.select("source", F.lit(None).cast("int").alias("page"), "n_pages", F.lit(None).cast("string").alias("error")))
        return P.page_report(log)

    def step(batch: DataFrame, batch_id: int, previous: int | None) -> None:
        status = (
            state.read("status", previous)
            .unionByName(P.page_status(batch))
            .groupBy("source", "page")
            .agg(F.max("status").alias("status"))  # 'ok' sorts after 'failed'; a read page stays read
        )
        docs = (
            state.read("docs", previous)
            .unionByName(batch.select("source", "n_pages"))
            .groupBy("source")
            .agg(F.max("n_pages").alias("n_pages"))
        )
        state.write("status", batch_id, status)
        state.write("docs", batch_id, docs)

    last = run_available(pages, f"{root}/checkpoint", step, state)
    return report(state.read("status", last), state.read("docs", last))
