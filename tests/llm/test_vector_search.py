"""Hard negatives and nearest neighbours against brute force; all vectors are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubereport.llm import negatives, neighbours

VECTORS = "vec_id bigint, embedding array<float>, label int, score string, dims string"


@pytest.fixture(scope="module", autouse=True)
def workers_find_the_library(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root


def odd_vectors(size: int = 6):
    """Vectors with copies, ties, nulls, non-finite parts, zeros and other lengths."""
    rng = np.random.default_rng(3)
    rows = [(k, (rng.integers(-4, 5, size) / 8).tolist(), int(rng.integers(3))) for k in range(300)]
    rows += [(300 + k, rows[k % 4][1], k % 3) for k in range(60)]
    rows += [(400, None, 1), (410, [None] * size, 1), (420, [float("nan")] * size, 2), (430, [float("inf")] * size, 2),
             (440, [0.0] * size, 1), (450, [0.5] * size, None), (460, [], 0), (470, [0.5, 0.25], 0), (471, [0.5, 0.5], 0), (472, [0.5, 0.5], 1),
             (None, [0.5] * size, 1), rows[7], rows[10]]
    return [(*row, "mine", "mine") for row in rows]


def usable(rows, zero: bool):
    good = {r[0]: r for r in rows if r[0] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])}
    return {k: r for k, r in good.items() if zero or any(r[1])}


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for low, high, dims in ((0, 1, 1), (-3, 3, 5), (-300, 300, 64), (-1 << 22, 1 << 22, 1000), (5, 6, 3)):
        a, b = rng.integers(low, high, (7, dims)), rng.integers(low, high, (23, dims))
        assert (negatives.packed_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_brute_force(spark):
    rows = odd_vectors()
    good = {k: r for k, r in usable(rows, zero=True).items() if r[2] is not None}
    steps = {k: np.floor(256 * np.array(r[1])).astype(int) for k, r in good.items()}
    want = set()
    for a in (k for k in good if k % 10 == 0):
        scores = sorted((-int(steps[a] @ steps[k]), k) for k in good if k != a and len(steps[k]) == len(steps[a]))
        for best, p in [(-s, k) for s, k in scores if good[k][2] == good[a][2]][:5]:
            fits = [(-s, k) for s, k in scores if good[k][2] != good[a][2] and 80 * best <= -100 * s <= 100 * best][:5]
            want |= {(a, p, rank, k, best, s) for rank, (s, k) in enumerate(fits, 1)}
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = [tuple(r) for r in negatives.mine_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert negatives.mine_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_neighbours_of_few_vectors_are_exact(spark):
    rows = odd_vectors()
    good = usable(rows, zero=False)
    unit = {k: np.array(r[1]) / np.linalg.norm(r[1]) for k, r in good.items()}
    df = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((round(r.score, 12), -r.vec_id))
    for a in (k for k in good if k % 10 == 0):
        near = sorted(((round(float(unit[a] @ unit[k]), 12), -k) for k in good if k != a and len(unit[k]) == len(unit[a])), reverse=True)
        assert found.pop(a, []) == near[:5]
    assert not found
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_neighbours_in_learned_partitions(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    points = centres[rng.integers(40, size=4000)] + 0.4 * rng.standard_normal((4000, 16))
    df = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    unit = neighbours.unit(points)
    router = neighbours.learn_router(unit)
    searched = (router.likelier(unit) < router.searched).mean()
    assert router.weights.shape[1] == 8 and searched < 0.5
    asked = np.arange(0, 4000, 20)
    cosine = unit[asked] @ unit.T
    cosine[np.arange(len(asked)), asked] = -1
    want = {(int(a), int(b)) for a, row in zip(asked, np.argsort(-cosine, axis=1)[:, :5]) for b in row}
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_partitions_are_balanced_and_follow_the_links():
    rng = np.random.default_rng(2)
    group = np.repeat(np.arange(4), 50)
    graph = np.stack([rng.permutation(np.flatnonzero(group == g))[:6] for g in group])
    part = neighbours.balanced_partitions(graph, 4)
    assert (np.bincount(part) == 50).all()
    assert (part[graph] == part[:, None]).mean() > 0.9
