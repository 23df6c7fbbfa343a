"""Prepare a corpus for training a language model: filter, deduplicate, redact, mix and tokenize.

Each stage takes the documents that the one before it has kept.  All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.batches import stored
from pricelens.llm.byte_bpe import encode_documents
from pricelens.llm.fertility import apply_quality_rules
from pricelens.llm.mixing import mixed_documents
from pricelens.llm.near_duplicates import near_duplicate_groups
from pricelens.llm.secrets import redact_secrets
from pricelens.operators.joins import broadcast_if_small
from pricelens.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``document``, so that no column can clash, with a ``key``.

    Ids may repeat, so a row is known by its id and text.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("document"))


def _without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    return keyed.join(broadcast_if_small(stored(keys.distinct(), "dropped")), "key", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null and empty texts are rejected; of repeated rows all stay or none.
    """
    keyed = _keyed(docs)
    verdicts = apply_quality_rules(keyed.select(F.col("key").alias("doc_id"), "document.text", "document.lang"))
    rejected = verdicts.where("not kept").select(F.col("doc_id").alias("key"))
    return _without(keyed, rejected).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Texts without words are in no group, so each stays.  Of repeated rows one stays; a null id comes last.
    """
    keyed = _keyed(docs)
    groups = stored(near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "document.text")), "groups")
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    shared = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = stored(
        groups.join(shared, "component_id").join(keyed.select("key", "document.doc_id"), "key"), "members"
    )
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    first = members.groupBy("component_id").agg(smallest).select("first.key")
    dropped = members.select("key").join(first, "key", "left_anti")
    return _without(keyed, dropped).dropDuplicates(["key"]).select("document.*")


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every row stays, and ``n_chars`` follows the new text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that no source, language or topic outweighs the others by its size alone.

    Documents of rare ones may come more than once.  Texts without words are left out.
    """
    return mixed_documents(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level token ids of every document; none for a null or empty text."""
    return encode_documents(docs).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret redaction", secret_redaction),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
