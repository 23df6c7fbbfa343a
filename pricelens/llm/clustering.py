"""Centroid clustering with exact integer distances.

The vectors are put in the order of a Hilbert curve and cut into blocks, each
with a box: the least and the largest value of every component.  The distance
from a centroid to the box bounds its distances to all vectors of the block, so
most centroids are ruled out for a whole block at once.  The vectors are compared
with the remaining ones only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import map_batches, map_tasks, stored

SCALE = 64  # a component x counts as floor(64 * x)
LARGEST = 2**27  # larger components count as this, so that distances fit 64 bits
BITS = 4  # of a component in the curve
BLOCK = 256  # vectors


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place on a Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``), as bytes that sort alike.

    The transform is Skilling's ("Programming the Hilbert curve", 2004), for many points at once.
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 > 0
            swapped = np.where(is_set, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(is_set, low, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1 > 0, (1 << bit) - 1, 0)
    axes ^= turned
    planes = [(axes >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return [key.tobytes() for key in np.packbits(np.concatenate(planes, 1).astype(bool), axis=1)]


def _matrix(column, width: int) -> np.ndarray:
    return column.values.to_numpy()[column.offsets[0].as_py() :][: len(column) * width].reshape(len(column), width)


def _blocks(vectors: DataFrame, starts: np.ndarray) -> DataFrame:
    """``ids, rows, low, high``: up to BLOCK neighbours on the curve and the box around them."""
    width = starts.shape[1]
    # Any grid gives right results.  This one spans the starts, with the components that vary most first.
    order = np.argsort(-np.ptp(starts, axis=0), kind="stable")
    low, span = starts.min(0)[order], np.ptp(starts, axis=0)[order] + 1

    def place(batch):
        cells = (_matrix(batch.column("components"), width)[:, order] - low) * 2**BITS // span
        keys = hilbert_keys(np.clip(cells, 0, 2**BITS - 1), BITS)
        return {"vec_id": batch.column("vec_id"), "components": batch.column("components"), "key": keys}

    placed = map_batches(vectors, place, "vec_id long, components array<long>, key binary")
    # The id splits vectors that lie in one place.
    ordered = placed.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")

    def cut(batch):
        rows = _matrix(batch.column("components"), width)
        at = range(0, len(rows), BLOCK)
        return {
            "ids": [batch.column("vec_id")[i : i + BLOCK].to_pylist() for i in at],
            "rows": [rows[i : i + BLOCK].astype(np.int32).tobytes() for i in at],
            "low": [rows[i : i + BLOCK].min(0) for i in at],
            "high": [rows[i : i + BLOCK].max(0) for i in at],
        }

    return stored(map_batches(ordered, cut, "ids array<long>, rows binary, low array<long>, high array<long>"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that can be nearest to a vector in the box."""
    nearest = np.maximum(0, np.maximum(low - centroids, centroids - high))
    farthest = np.maximum(abs(centroids - low), abs(high - centroids))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def _assigned(batch, centroids: np.ndarray):
    """For each block its ids, its vectors, their nearest centroids (the smaller number if equal) and squared distances."""
    for ids, rows, low, high in zip(*(batch.column(c).to_pylist() for c in ("ids", "rows", "low", "high"))):
        rows = np.frombuffer(rows, np.int32).reshape(len(ids), -1).astype(np.int64)
        some = candidates(np.array(low), np.array(high), centroids)
        distances = np.stack([((rows - centroid) ** 2).sum(1) for centroid in centroids[some]], 1)
        best = distances.argmin(1)
        yield ids, rows, some[best], distances[np.arange(len(rows)), best]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; one without vectors stays."""

    def add_up(parts):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in parts:
            for _, rows, nearest, _ in _assigned(batch, centroids):
                for c in np.unique(nearest):
                    sums[c] += rows[nearest == c].sum(0)
                counts += np.bincount(nearest, minlength=len(centroids))
        yield {"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)}

    parts = map_tasks(blocks, add_up, "cluster int, n long, sums array<long>")
    total = [F.sum(F.col("sums")[i].cast("decimal(38, 0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, sums in parts.groupBy("cluster").agg(F.sum("n"), F.array(*total)).collect():
        if n:
            moved[cluster] = [int(x) // n for x in sums]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) for each vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); further
    columns are ignored.  Components count as floor(64 * x).  The centroids
    start as the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    In each round every vector goes to its nearest centroid, the one with the
    smaller number if equal, and every centroid to the floor of its vectors' mean.

    Left out are null vectors, those of another width, and those with a null, NaN
    or infinite component.  Repeated rows count each time; a row without an id
    is assigned but never a start.  With fewer vectors there are fewer centroids.
    """
    scaled = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above all numbers
    kept = vectors.where((F.size("embedding") == width) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", scaled).alias("components")
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = kept.where("vec_id is not null").orderBy(draw, "components").limit(k).collect()
    centroids = np.array([row.components for row in starts], np.int64).reshape(-1, width)
    if not starts:
        return kept.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    blocks = _blocks(kept, centroids)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batch):
        ids, _, nearest, distances = zip(*_assigned(batch, centroids))
        return {
            "vec_id": [x for some in ids for x in some],
            "cluster": np.concatenate(nearest), "distance": np.concatenate(distances),
        }

    return map_batches(blocks, assign, "vec_id long, cluster int, distance long"), centroids
