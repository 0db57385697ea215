"""Exact vector search against all products, on made-up vectors."""

import numpy as np
import pytest

from recurra.llm import vector_search
from recurra.llm.vector_search import exact_top_k


@pytest.mark.parametrize("block, scale", [(8192, 60), (100, 3), (8192, 10**8)])
def test_equals_all_products(spark, monkeypatch, block, scale):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    r = np.random.default_rng(block + scale)
    m = (r.normal(size=(700, 12)) * scale).astype(np.int64)
    m[100:140] = m[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(m)]
    vectors = spark.createDataFrame([*rows, (None, [1], "x"), (9999, None, "x")], "vec_id long, vector array<long>, score string")
    got = {}
    for x in exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    for q in range(0, 700, 20):
        scores = m @ m[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-int(scores[i]), i))[:7]
        assert got[q] == [(k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert len(got) == 35


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "vec_id long, vector array<long>")
    got = sorted(map(tuple, exact_top_k(vectors, vectors.where("vec_id = 0")).collect()))
    assert got == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert exact_top_k(vectors.limit(0), vectors.limit(0)).collect() == []


def test_few_vectors_of_other_groups_are_evaluated():
    r = np.random.default_rng(5)
    centres = r.normal(size=(40, 16)) * 500
    m = np.concatenate([c + r.normal(size=(200, 16)) * 10 for c in centres])
    m = (m / np.linalg.norm(m, axis=1, keepdims=True) * 4000).astype(np.int64)
    ids = np.arange(len(m))
    found = vector_search.top_products(m[::80], ids[::80], m, ids, vector_search.far_apart(m[r.permutation(len(m))[:1024]], 16), 20)
    for q, (best, scores, _) in zip(ids[::80], found):
        products = m @ m[q]
        assert best.tolist() == sorted(set(ids) - {q}, key=lambda i: (-products[i], i))[:20]
        assert scores.tolist() == products[best].tolist()
    assert np.mean([n for *_, n in found]) < 0.2 * len(m)
