"""Sample documents so that their tokens follow target shares.

Documents are counted in cells, one for each combination of the columns given
(say source, language and topic).  Iterative proportional fitting scales the
cells to the targets of one column after the other until all of them hold.
The cells' weights then set how likely each document is to be drawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import stored

# Topics by phrases and a regex over the lower-cased text; the first that matches decides.  All others are "general".
TOPICS = {
    "legal": (["license", "licence", "copyright", "rights reserved", "agreement", "liability"], None),
    "technical": (
        ["password", "http://", "https://"], r"\b(?:error|server|token|code)\b|\d(?:\.\d{1,3}){2}\.\d"
    ),
    "contact": ([], r"[\w.]@[\w.]|\+\d[\d ()-]{7}"),
    "tabular": ([], r"(?: \| .*){4}"),
}


def topic_of(lowered: Column) -> Column:
    """A coarse topic by the words and forms in a lower-cased text."""
    topic = F.lit("general")
    for name, (phrases, regex) in reversed(TOPICS.items()):
        found = F.lit(False)
        for phrase in phrases:
            found |= lowered.contains(phrase)
        topic = F.when(found | lowered.rlike(regex) if regex else found, name).otherwise(topic)
    return topic


def flattened_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Targets ``column, target``: each value's share of the tokens, raised to ``power`` and scaled to 1."""
    shares = cells.groupBy(column).agg((F.sum("tokens") ** power).alias("part")).where("part > 0")
    total = shares.agg(F.sum("part")).first()[0] or 1.0
    return shares.select(column, (F.col("part") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, sweeps: int = 20) -> DataFrame:
    """``cells`` (with ``tokens``) and the ``weight`` by which each must be scaled to meet all targets.

    ``targets`` has ``column, target`` for each column; a value without a target
    keeps its tokens.  Stops when every share is within ``tolerance`` of its
    target, relative to it, or after ``sweeps`` rounds over the columns.
    """
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    cells = cells.withColumn("weight", F.lit(1.0))
    for _ in range(sweeps):
        cells = cells.withColumn("off", F.lit(0.0))
        for column, target in targets.items():
            now = cells.groupBy(column).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
            factors = now.join(target, column).select(column, (F.col("target") * total / F.col("now")).alias("factor"))
            factor = F.coalesce("factor", F.lit(1.0))
            cells = (
                cells.join(factors, column, "left")
                .withColumn("weight", F.col("weight") * factor)
                .withColumn("off", F.greatest("off", F.abs(factor - 1)))
                .drop("factor")
            )
        cells = stored(cells, "raked-cells")
        off = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if off is None or off <= tolerance:
            break
    return cells


def mix_documents(
    documents: DataFrame, rate: float = 0.7, power: float = 0.7, columns: list[str] | None = None
) -> DataFrame:
    """Draw documents so that sources, languages and topics follow flattened shares.

    Uses ``doc_id, text, lang, source``.  The target of a source, language or
    topic is its share of all tokens raised to ``power``, which leaves less to the
    largest ones.  Returns each row as the struct ``document`` (all its columns, or
    those in ``columns``), with ``topic``,
    ``n_tokens`` (words), the ``weight`` of its cell, ``probability`` (``rate *
    weight``, at most 1), ``kept`` and ``row_weight``: by this, a kept document
    counts so that the kept ones meet the targets even where the probability is 1.
    ``copies`` says how often to take it where all rows must count the same: on
    average ``rate * weight`` times, and at least once if it is kept.

    The draw depends on ``doc_id`` and text only.  Null sources and languages form
    groups of their own; texts without words are never kept.
    """
    lowered = documents.select(
        F.struct(*(columns or documents.columns)).alias("document"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.lower(F.coalesce("text", F.lit(""))).alias("lowered"),
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)).alias("draw"),
    )
    words = F.array_remove(F.split("lowered", r"[ \t\n\r]+"), "")
    rows = lowered.select(
        "document", "source", "lang", topic_of(F.col("lowered")).alias("topic"),
        F.size(words).cast("long").alias("n_tokens"), "draw",
    )
    rows = stored(rows, "described-documents")  # the texts are searched once, for the cells and for the draw
    margins = ["source", "lang", "topic"]
    cells = stored(rows.groupBy(*margins).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "mixing-cells")
    weights = rake(cells, {column: stored(flattened_shares(cells, column, power), "targets") for column in margins})
    weight = F.when(F.col("n_tokens") > 0, F.col("weight")).otherwise(0.0)
    return (
        rows.join(broadcast_if_small(weights.drop("tokens")), margins, "left")
        .withColumn("weight", weight)
        .withColumn("probability", F.least(F.lit(1.0), rate * F.col("weight")))
        .withColumn("kept", F.col("draw") < F.col("probability"))
        .withColumn("row_weight", F.when(F.col("kept"), F.col("weight") / F.col("probability")).otherwise(0.0))
        .withColumn("copies", F.coalesce(F.ceil(rate * F.col("weight") - F.col("draw")), F.lit(0)).cast("int"))
        .drop("draw", "source", "lang")
    )


def mixed_documents(documents: DataFrame, rate: float = 0.7, power: float = 0.7) -> DataFrame:
    """The documents drawn by ``mix_documents``, each as often as its ``copies`` say, so that their tokens meet the targets."""
    mixed = mix_documents(documents, rate, power).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
