"""Run a Python function over the Arrow batches of a DataFrame on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_output_dir, ship_package


def _parts(batch: pa.RecordBatch, size: int | None) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``size`` bytes; a larger row is a part by itself."""
    if size is None or batch.num_rows < 2 or batch.nbytes <= size:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _parts(batch.slice(0, half), size)
        yield from _parts(batch.slice(half), size)


def map_batches(
    df: DataFrame, build: Callable[[pa.RecordBatch], dict], schema: str, size: int | None = None
) -> DataFrame:
    """Replace each batch by the columns (name to values) that ``build`` returns for it.

    With ``size``, ``build`` gets at most that many bytes at a time, so that what it
    holds doesn't grow with the length of the texts.
    """
    ship_package(df.sparkSession)
    kinds = StructType.fromDDL(schema)
    arrow = to_arrow_schema(kinds)

    def run(batches):
        for batch in batches:
            for part in _parts(batch, size) if batch.num_rows else ():
                columns = build(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, kinds)


def map_tasks(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]], schema: str, size: int | None = None
) -> DataFrame:
    """Replace the rows of each task by the columns that ``run`` yields, given all batches of the task one by one.

    For counts that a task sums up before it passes them on; ``size`` as in ``map_batches``.
    """
    ship_package(df.sparkSession)
    kinds = StructType.fromDDL(schema)
    arrow = to_arrow_schema(kinds)

    def run_all(batches):
        for columns in run(part for batch in batches if batch.num_rows for part in _parts(batch, size)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow
            )

    return df.mapInArrow(run_all, kinds)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The strings of a column; a null counts as an empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps don't repeat its work."""
    folder = new_output_dir(df.sparkSession, job)
    df.write.parquet(folder)
    result = df.sparkSession.read.schema(df.schema).parquet(folder)
    _FOLDERS[result] = folder
    return result


def discard(*results: DataFrame) -> None:
    """Delete the files of results of ``stored`` that nothing reads any more.  Other DataFrames are left alone."""
    for df in results:
        folder = _FOLDERS.pop(df, None)
        if folder is not None:
            path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
