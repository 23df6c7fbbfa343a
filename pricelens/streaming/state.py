"""Versioned state tables for incremental jobs driven by ``foreachBatch``.

Each micro-batch reads the state written by the previous batch and writes
its own version under ``<root>/<table>/batch=<id>``.  Spark re-runs a batch
that did not commit with the same id and the same input, so the rerun simply
overwrites the same version: restarts neither lose nor double-count rows.
A commit log names the last batch whose versions are complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


class VersionedState:
    """A set of state tables, one Parquet version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    def last_committed(self) -> int | None:
        """The last batch id whose state is complete, if any."""
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None
        value = log.agg(F.max("batch")).first()[0]
        return None if value is None else int(value)

    def read(self, table: str, batch_id: int | None) -> DataFrame:
        """State ``table`` as of ``batch_id`` (empty before the first batch)."""
        if batch_id is None:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(self.path(table, batch_id))

    def write(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))
        return self.read(table, batch_id)

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite").parquet(
            f"{self.root}/commits/batch={batch_id}"
        )


def run_available(
    stream: DataFrame,
    checkpoint: str,
    step: Callable[[DataFrame, int, int | None], None],
    state: VersionedState,
) -> int | None:
    """Process everything available in ``stream`` and stop.

    ``step(batch, batch_id, previous_batch_id)`` updates the state from one
    micro-batch; the commit is written after it returns.  Returns the last
    committed batch id.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        # Batch ids are consecutive; a re-run batch reads the same previous version.
        step(batch, batch_id, batch_id - 1 if batch_id > 0 else None)
        state.commit(batch_id)

    query = (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.last_committed()
