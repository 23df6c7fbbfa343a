"""Exact search for the vectors with the largest inner product.

Pivots split the vectors into Voronoi cells.  For a vector x in the cell of
pivot p, the product q.x lies within |q| * |x - p| of q.p.  The distances to the
pivot, counted per cell, thus bound the best products of a query in each
cell.  A query goes only to cells that can hold one of its best results, and
meets their vectors there in blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .batches import map_batches, stored

PIVOTS = 64
RINGS = 32  # distance classes per cell
SCALE = 1024
BLOCK = 2048  # vectors of a block


def _quantized(column) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions and integer forms floor(SCALE * x) of the vectors that can take part."""
    places, vectors = [], []
    for place, values in enumerate(column.to_pylist()):
        if values is not None and None not in values:
            vector = np.floor(SCALE * np.array(values, np.float64))
            if np.isfinite(vector).all():
                places.append(place)
                vectors.append(vector)
    return np.array(places, np.int64), vectors


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of two matrices."""
    largest = np.abs(a).max(initial=1) * np.abs(b).max(initial=1) * max(1, a.shape[1])
    if largest < 2**53:  # every sum is exact in floating point
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _groups(cells: np.ndarray, size: int):
    """The rows of each cell, at most ``size`` at a time."""
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(cells[order]) != 0]) if len(order) else []
    for start, end in zip(starts, [*starts[1:], len(order)]):
        for at in range(start, end, size):
            yield int(cells[order[start]]), order[at : min(at + size, end)]


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each query row.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); ``is_query``
    picks the queries.  Components count as floor(1024 * x), and a score is the
    integer inner product.  Ties go to the smaller ``vec_id``.  Vectors that are
    null or hold a null or non-finite component take no part; shorter ones
    count as filled up with zeros.  Scores must fit 64 bits.  A row is not its
    own result; rows with the same id count as one, which has the largest of
    their vectors that can take part.
    """
    # Copies would take the places of other vectors in the blocks' best and in the counts below.
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above all numbers
    vectors = stored(
        vectors.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where(F.col("vec_id").isNotNull() & usable)
        .groupBy("vec_id").agg(F.max("embedding").alias("embedding"), F.max("is_query").alias("is_query")),
        "vectors",
    )
    # Any pivots give exact results, so a few drawn rows are enough.
    drawn = vectors.where("embedding is not null").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding")
    width = vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    pivots = [row.embedding for row in drawn.collect()]
    pivots = _matrix([np.floor(SCALE * np.array(p, float)) for p in pivots if None not in p and np.isfinite(p).all()], width)
    pivots = np.unique(pivots, axis=0) if len(pivots) else np.zeros((1, width))

    def assign(batch):
        places, rows = _quantized(batch.column("embedding"))
        rows = _matrix(rows, width)
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[places].astype(np.int64)
        square = (pivots**2).sum(1) - 2 * rows @ pivots.T
        cells = square.argmin(1) if len(rows) else np.zeros(0, np.int64)
        distance = np.sqrt(((rows - pivots[cells]) ** 2).sum(1))
        blocks = list(_groups(cells, BLOCK))
        return {
            "cell": [cell for cell, _ in blocks],
            "ids": [ids[at].tobytes() for _, at in blocks],
            "rows": [rows[at].tobytes() for _, at in blocks],
            "distances": [distance[at] for _, at in blocks],
        }

    schema = "cell int, ids binary, rows binary, distances array<double>"
    blocks = stored(map_batches(vectors.drop("is_query"), assign, schema), "vector-blocks")

    distances = blocks.select("cell", F.explode("distances").alias("distance"))
    reach = {r.cell: r.reach for r in distances.groupBy("cell").agg(F.max("distance").alias("reach")).collect()}
    ring_width = max([*reach.values(), 1.0]) / RINGS
    ring = F.floor(F.col("distance") / ring_width)
    rings = [tuple(r) for r in distances.groupBy("cell", ring.alias("ring")).count().collect()]  # PIVOTS * RINGS at most

    def send(batch):
        places, rows = _quantized(batch.column("embedding"))
        rows = _matrix(rows, width)
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)[places].astype(np.int64)
        to_pivots, length = rows @ pivots.T, np.sqrt((rows**2).sum(1))
        # Products that at least so many vectors are sure to reach; the query itself is one too many.
        sure = np.stack([to_pivots[:, c] - length * (r + 1) * ring_width for c, r, _ in rings], 1)
        order = np.argsort(-sure, axis=1)
        enough = np.cumsum(np.array([n for _, _, n in rings])[order], axis=1) > k
        kth = np.where(enough.any(1), sure[np.arange(len(sure)), order[np.arange(len(sure)), enough.argmax(1)]], -np.inf)
        best = np.stack([to_pivots[:, c] + length * r for c, r in reach.items()], 1)
        query, cell = np.nonzero(best >= kth[:, None] - 1e-6 * (1 + np.abs(best)))
        cells = np.array(list(reach))[cell]
        groups = [(c, query[at]) for c, at in _groups(cells, BLOCK)]
        return {
            "cell": [c for c, _ in groups],
            "query_ids": [ids[at].tobytes() for _, at in groups],
            "query_rows": [rows[at].tobytes() for _, at in groups],
        }

    if not reach:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries = map_batches(
        vectors.where("is_query").drop("is_query"), send, "cell int, query_ids binary, query_rows binary"
    )

    def solve(batch):
        found = []
        for ids, rows, query_ids, query_rows in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
            order = np.argsort(ids, kind="stable")
            rows = np.frombuffer(rows).reshape(len(ids), width)[order]
            scores = _products(np.frombuffer(query_rows).reshape(len(query_ids), width), rows)
            for query, row in zip(query_ids, scores):
                others = np.flatnonzero(ids[order] != query)
                # Sorting by score alone keeps the order of ids among equals.
                best = others[np.argsort(-row[others], kind="stable")[:k]]
                found.append((np.full(len(best), query), ids[order][best], row[best]))
        columns = zip(*found) if found else ([], [], [])
        return dict(zip(("query_id", "vec_id", "score"), (np.concatenate([np.zeros(0, np.int64), *c]) for c in columns)))

    pairs = queries.join(blocks.drop("distances"), "cell").select("ids", "rows", "query_ids", "query_rows")
    found = map_batches(pairs, solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
