"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import discard, stored


def _is_settled(links: DataFrame) -> bool:
    """Whether each larger end has one link, to a node that is itself no larger end."""
    larger = links.select(F.col("a").alias("b"))
    chained = links.join(larger, "b", "left_semi").select("a")
    return chained.union(links.groupBy("a").count().where("count > 1").select("a")).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``: longs); root is the component's smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step
    is a minimum per node, which Spark computes in part before it shuffles, and
    a join that adaptive execution can split, so a node with a large share of
    the links is no bottleneck.  Null ends and self-links are ignored.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _is_settled(links):
        both = links.select("a", "b").union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "links")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "links")
        discard(links, least)

        least = stored(larger.groupBy("a").agg(F.min("b").alias("least")), "links")
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least.select("a", "least")).distinct(), "links")
        discard(larger, least)
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())
