"""Clusters equal those of a plain search through all centroids, in Python integers."""

import hashlib

import numpy as np
import pytest

from recurra.llm.centroids import centroid_clusters, nearest_centroids


def plain(rows, k, rounds, width):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == width and None not in v]
    first = sorted((x for x in kept if x[0] is not None), key=lambda x: hashlib.sha256(f"2:{x[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        at = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            own = [v for (_, v), c in zip(kept, at) if c == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((-1 if i is None else i, c, d, sum(e for _, e, o in found if o == c), total,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found)


def vectors(seed, n, width, spread):
    rnd = np.random.default_rng(seed)
    return [(i, x.tolist()) for i, x in enumerate(rnd.integers(-spread, spread, (n, width)))]


@pytest.mark.parametrize("spread", [2, 300])
def test_clusters_equal_plain_search(spark, spread):
    # Small spreads make many ties; the odd rows are left out or, with equal vectors, count each time.
    rows = vectors(5, 400, 4, spread) + [(1000, [1, 2, 3, 4])] * 30 + [(2000, None), (2001, [1, None, 2, 3]), (2002, [1]), (2003, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, cluster string").repartition(7)
    got = centroid_clusters(df, clusters=9, rounds=4, width=4).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 9, 4, 4)


def test_few_vectors_and_none(spark):
    rows = [(3, [5, 5]), (4, [9, -9]), (None, [5, 6])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = centroid_clusters(df, clusters=2, width=2).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in map(tuple, got)) == plain(rows, 2, 5, 2)
    empty = centroid_clusters(df.limit(0), width=2)
    assert empty.count() == 0 and empty.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_bounds_reject_most_centroids_and_lose_none():
    rnd = np.random.default_rng(8)
    # Groups that lie at different means and deviations, as the bounds need.
    centroids = rnd.integers(-50, 50, (64, 16)) * rnd.integers(1, 40, (64, 1)) + rnd.integers(-4000, 4000, (64, 1))
    x = centroids[rnd.integers(0, 64, 5000)] + rnd.integers(-9, 9, (5000, 16))
    every = ((x[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    at, distance, done = nearest_centroids(x, centroids)
    assert (at == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert done < 0.1 * every.size
