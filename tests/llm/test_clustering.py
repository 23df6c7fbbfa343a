"""Centroid clustering against plain NumPy.  All vectors are made up."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest

from pricelens.llm import clustering
from pricelens.llm.clustering import candidates, cluster_vectors, hilbert_keys


def plain(rows, k, rounds, width):
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == width and None not in vector and np.isfinite(vector).all():
            scaled = np.clip(np.array(vector, np.float64) * 64, -(2.0**27), 2.0**27)
            kept.append((vec_id, [int(x) for x in np.floor(scaled)]))
    draw = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in draw[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, some in groups.items():
            centroids[n] = [sum(x) // len(some) for x in zip(*some)]
    return sorted((str(i), nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def made_up_vectors(width):
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 3, (9, width))
    rows = [(i, (centres[i % 9] + draw.normal(0, 0.1, width)).tolist()) for i in range(700)]
    rows += [(i, [0.5] * width) for i in range(700, 900)]  # one vector many times
    rows += [(900, None), (901, []), (902, [1.0]), (903, [None] * width), (904, [float("nan")] * width)]
    rows += [(905, [float("inf")] * width), (None, [0.25] * width), rows[0], rows[0], (906, [1e30, -1e30] * (width // 2))]
    return rows


@pytest.mark.parametrize("block", [256, 7])
def test_clusters_equal_those_of_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(clustering, "BLOCK", block)
    rows = made_up_vectors(8)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as cluster", "2 as key")
    assigned, centroids = cluster_vectors(vectors, k=16, rounds=3, width=8)
    expected, last = plain(rows, 16, 3, 8)
    assert centroids.tolist() == last
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in assigned.collect()) == expected


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assigned, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], schema), width=2)
    assert [tuple(r) for r in assigned.collect()] == [(1, 0, 0)] and centroids.tolist() == [[64, 128]]
    assert cluster_vectors(spark.createDataFrame([], schema))[0].collect() == []


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 2)])
def test_neighbours_on_the_curve_touch(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert len(set(keys)) == len(cells)
    walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_a_box_rules_out_far_centroids_only():
    centroids = np.array([[0, 0], [100, 0], [5, 5], [-3, 0]])
    assert candidates(np.array([0, 0]), np.array([4, 4]), centroids).tolist() == [0, 2, 3]
