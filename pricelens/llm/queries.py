"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.tables import table_path
from . import byte_bpe, clustering, collocations, decontamination, fertility, licenses, main_text, mixing
from . import near_duplicates, quality_model, secrets, token_files, vector_search
from .batches import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices per document: words, basic phrases and their places, all labels and a score."""
    scanned = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    basic = F.filter("detections", lambda d: d.basic)
    places = F.transform(basic, lambda d: d.first_word)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d.label))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(basic).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(basic).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d.score)), F.lit(0.0)).alias("score"),
    )


def token_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as binary token shards and return place, length and checksum as read back."""
    folder = out_dir or new_output_dir(spark, "token_shards")
    shards = token_files.write_tokens(_table(spark, tables_dir, "documents"), folder)
    return token_files.read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score per document; a fifth of the ids is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_model.learn_quality(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return quality_model.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts per rule, all spans, and a digest of the rules' spans."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents"))
    basic = F.filter("found", lambda f: f.basic)
    spans = lambda some: F.array_join(F.transform(some, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    kinds = F.transform(basic, lambda f: f.kind)
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(spans(basic), 256).alias("base_sha256"), spans(F.col("found")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product, for every vector whose id is divisible by 100."""
    return vector_search.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of every document's byte-level tokens, and of the text decoded from them."""
    decoded = byte_bpe.encode_and_decode(_table(spark, tables_dir, "documents"))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampling weight and whether it is drawn for a flatter mix of sources, languages and topics."""
    mixed = mixing.mix_documents(_table(spark, tables_dir, "documents"), columns=["doc_id", "source", "lang"])
    return mixed.select(
        "document.doc_id", "document.source", "document.lang", "topic", "n_tokens", "weight", "probability", "kept",
        "row_weight",
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, tokenizer figures and the verdict of the quality rules for every document."""
    return fertility.apply_quality_rules(_table(spark, tables_dir, "documents"))


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most exclusively."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, its squared distance and the sums of these, and a digest of the centroid."""
    assigned, centroids = clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    assigned = stored(assigned, "clustered-vectors")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per centroid
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    clusters = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, sum(s.cluster_inertia for s in sums), digest(centroids[r.cluster])) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of how many of its items."""
    found = decontamination.find_test_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
