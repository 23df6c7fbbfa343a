"""Registering price lists: new paths, duplicates, unset choices and file names.

Registration requests arrive with an ``upload_id`` that fixes their order.
A request is added when all three column choices are set and its path is
neither registered nor added by an earlier request; added lists get the next
``source_ord`` values in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .ranking import with_position

MAPPING_COLUMNS = ("item_col", "price_col", "description_col")
REGISTRY_COLUMNS = ("source", "source_ord", "header_idx", "item_col", "price_col", "description_col")


def _complete() -> F.Column:
    return F.col("item_col").isNotNull() & F.col("price_col").isNotNull() & F.col("description_col").isNotNull()


def classify_uploads(registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every upload with its fate.

    Columns: the upload's columns plus ``status`` ('incomplete', 'duplicate'
    or 'added'), ``duplicate_of`` ('registry' or 'upload', for duplicates)
    and ``first_upload_id`` (the earlier added upload of the same path).
    Paths compare as exact text.
    """
    known = registry.select("source", F.lit(True).alias("_registered"))
    complete = uploads.where(_complete())
    first = complete.groupBy("source").agg(F.min("upload_id").alias("first_upload_id"))
    return (
        uploads.join(known, "source", "left")
        .join(first, "source", "left")
        .withColumn(
            "status",
            F.when(~_complete(), F.lit("incomplete"))
            .when(F.col("_registered").isNotNull(), F.lit("duplicate"))
            .when(F.col("upload_id") == F.col("first_upload_id"), F.lit("added"))
            .otherwise(F.lit("duplicate")),
        )
        .withColumn(
            "duplicate_of",
            F.when(F.col("status") != "duplicate", F.lit(None).cast("string"))
            .when(F.col("_registered").isNotNull(), F.lit("registry"))
            .otherwise(F.lit("upload")),
        )
        .withColumn(
            "first_upload_id",
            F.when(F.col("duplicate_of") == "upload", F.col("first_upload_id")),
        )
        .drop("_registered")
    )


def added_lists(registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploads that are added, with their new ``source_ord`` (registry maximum
    plus the rank among added uploads in upload_id order)."""
    top = registry.agg(F.max("source_ord")).first()[0]
    base = int(top) if top is not None else -1
    added = classify_uploads(registry, uploads).where(F.col("status") == "added")
    ranked = with_position(added, ["upload_id"], name="_rank")
    return ranked.withColumn("source_ord", (F.lit(base) + F.col("_rank")).cast("bigint")).drop("_rank")


def register(registry: DataFrame, uploads: DataFrame, added: DataFrame | None = None) -> DataFrame:
    """The registry after the uploads: existing rows unchanged ('existing')
    and added rows ('added'), one row per source.  ``added`` may pass in the
    result of :func:`added_lists` when the caller already has it."""
    existing = registry.select(*REGISTRY_COLUMNS, F.lit("existing").alias("status"))
    if added is None:
        added = added_lists(registry, uploads)
    return existing.unionByName(added.select(*REGISTRY_COLUMNS, F.lit("added").alias("status")))


def duplicate_uploads(registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Uploads for paths already registered or already added by an earlier upload."""
    return classify_uploads(registry, uploads).where(F.col("status") == "duplicate").select(
        "upload_id", "source", "duplicate_of", "first_upload_id"
    )


def missing_roles() -> F.Column:
    roles = [F.when(F.col(c).isNull(), F.lit(c.removesuffix("_col"))) for c in MAPPING_COLUMNS]
    return F.filter(F.array(*roles), lambda x: x.isNotNull())


def invalid_mappings(registry: DataFrame, uploads: DataFrame) -> DataFrame:
    """Registry rows and uploads with an unset item, price or description column."""
    reg = registry.where(~_complete()).select(
        F.lit("registry").alias("origin"), F.col("source_ord").alias("id"), "source", missing_roles().alias("missing")
    )
    upl = uploads.where(~_complete()).select(
        F.lit("upload").alias("origin"), F.col("upload_id").alias("id"), "source", missing_roles().alias("missing")
    )
    return reg.unionByName(upl)


def unread_sources(registry: DataFrame, uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Registered paths without sheet rows, and sheet rows of unknown paths."""
    per_source = sheet_rows.groupBy("source").agg(F.count_distinct("row_idx").alias("n_rows"))
    no_rows = registry.select("source").join(per_source.select("source"), "source", "left_anti").select(
        "source", F.lit("no_rows").alias("status"), F.lit(0).cast("bigint").alias("n_rows")
    )
    known = registry.select("source").unionByName(uploads.select("source"))
    unknown = per_source.join(known, "source", "left_anti").select(
        "source", F.lit("unknown").alias("status"), "n_rows"
    )
    return no_rows.unionByName(unknown)


def base_name_collisions(registry: DataFrame) -> DataFrame:
    """Base names held by two or more registered paths."""
    return (
        registry.select(T.source_name("source").alias("source_file"), "source")
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_sources"), F.sort_array(F.collect_list("source")).alias("sources"))
        .where(F.col("n_sources") >= 2)
    )


def export_file_names(registry: DataFrame) -> DataFrame:
    """Per registered path: the worksheet base name and the order file name."""
    return registry.select(
        "source",
        T.source_name("source").alias("source_file"),
        T.export_name(T.source_name("source")).alias("export_name"),
    )
