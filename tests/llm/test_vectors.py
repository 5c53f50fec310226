"""Vector operators against plain Python versions over small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import hard_negatives
from orderlake.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, cluster string, distance string, score string"
NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(scope="session")
def vectors() -> list[tuple]:
    """Made-up vectors around five centres, with repeats, ties and unusable rows."""
    rng = random.Random(8)
    centres = [[rng.uniform(-0.4, 0.4) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.08) for x in centres[i % 5]], i % 3) for i in range(400)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(60)]
    rows += [(500, None, 1), (501, [0.5] * 7, 1), (502, [None] + [0.1] * 7, 2), (503, [NAN] * 8, 0), (504, [INFINITY] + [0.0] * 7, 0), (505, [], 0)]
    return rows + [(506, [0.0] * 8, None), (550, [0.0] * 8, 2), (600, [-0.3] * 8, 9)]


@pytest.fixture(scope="session")
def vector_table(spark, vectors):
    """The vectors with further columns that are named as operators name their own."""
    return spark.createDataFrame([(*row, "v", "c", "d", "s") for row in vectors], SCHEMA).repartition(3)


def _whole(embedding, scale):
    """The vector as whole numbers, from single precision as the table has it; None if unusable."""
    if embedding is None or not all(x is not None and math.isfinite(x) for x in embedding):
        return None
    import numpy as np

    return [math.floor(float(np.float32(x)) * scale) for x in embedding]


def _plain_clusters(rows, clusters, rounds, scale):
    kept = {i: v for i, e, _ in rows if (v := _whole(e, scale)) and len(v) == 8}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        found = {i: nearest(v)[1] for i, v in kept.items()}
        own = [[kept[i] for i in kept if found[i] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return {(i, nearest(v)[1], nearest(v)[0]) for i, v in kept.items()}, centroids


def test_clusters_equal_plain_version(vector_table, vectors):
    found, centroids = cluster_vectors(vector_table, clusters=6, dimensions=8)
    assert ({tuple(r) for r in found.collect()}, centroids) == _plain_clusters(vectors, 6, 3, 64)


def test_clusters_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5]), (None, [9.0, 9.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(few, dimensions=2)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert centroids == [[32, 32], [32, 32], [576, 576]]
    found, centroids = cluster_vectors(few, dimensions=3)
    assert (found.collect(), found.columns, centroids) == ([], ["vec_id", "cluster", "distance"], [])


def test_huge_components_are_bounded(spark):
    huge = spark.createDataFrame([(1, [1e30, -1e300]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(huge, clusters=2, rounds=1, dimensions=2)
    assert sorted(centroids) == [[0, 0], [1 << 23, -(1 << 23)]] and {r.distance for r in found.collect()} == {0}


def _plain_negatives(rows):
    kept = [(i, label, v) for i, e, label in rows if label is not None and (v := _whole(e, 256))]
    found = set()
    for i, label, own in kept:
        if i % 10:
            continue
        others = sorted((-sum(a * b for a, b in zip(own, v)), j, l) for j, l, v in kept if j != i)
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            inside = [o for o in others if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score]
            found |= {(i, positive, k, j, -score, -s) for k, (s, j, _) in enumerate(inside[:3], 1)}
    return found


@pytest.mark.parametrize("part", [65_536, 90])
def test_negatives_equal_plain_version(vector_table, vectors, monkeypatch, part):
    monkeypatch.setattr(hard_negatives, "PART", part)
    monkeypatch.setattr(hard_negatives, "SMALL_PART", part)
    found = hard_negatives.mine_hard_negatives(vector_table, F.col("vec_id") % 10 == 0)
    want = _plain_negatives(vectors)
    assert len(want) > 300 and sorted(map(tuple, found.collect())) == sorted(want)


def test_negatives_of_few_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.75, 9.0], 2), (None, [0.75, 0.0], 2), (3, [0.7, 0.0], None), (4, [0.96, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    mine = lambda df: [tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert mine(table) == [(0, 1, 1, 2, 65_536, 49_152)]
    assert mine(table.where("label = 1")) == mine(table.where("label = 2")) == mine(table.where("false")) == []


def test_pairs_above_a_threshold_lose_none():
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(4)
    # Made-up vectors with norms of their own, so that rows keep different parts out of the index.
    rows = np.floor(rng.normal(size=(300, 70)) * rng.uniform(1, 300, (300, 1)) * np.linspace(0.2, 2, 70))
    anchors, least = rows[:40], rng.uniform(1e5, 2e6, 40)
    a, b, score = hard_negatives._pairs_above(anchors, rows, least)
    whole = anchors @ rows.T
    assert set(zip(a.tolist(), b.tolist(), score.tolist())) == {(i, j, int(whole[i, j])) for i, j in zip(*np.nonzero(whole >= least[:, None]))}
