"""Consecutive 1-based positions over a total order, computed in parallel.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task.  Here the rows are range-partitioned and sorted on the order keys,
checkpointed so that every later read sees the same partitions, and numbered
as (rows in earlier partitions) + (rank inside the partition).  The only
global step is a running sum over one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order``.

    ``order`` must be a total order (ties fully broken) for the result to be
    deterministic.  Without ``partitions`` the range shuffle uses
    ``spark.sql.shuffle.partitions`` and adaptive execution may merge
    neighbouring small partitions, which keeps the order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = materialize(ranged.sortWithinPartitions(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    # One row per partition: its size and first id.  The running sum is a
    # window over one row per partition, so it cannot grow with the data.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_first", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_seq", "_first", "_offset")
    )
