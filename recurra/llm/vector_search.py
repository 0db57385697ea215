"""Exact search for the vectors with the largest inner products, with a pivot table.

With one more coordinate all candidates get the same length, and a larger inner product means a
smaller distance. Distances to a set of pivots, computed once, then bound the distance of any two
vectors from below (triangle inequality), and so the inner product from above. Candidates are
evaluated in the order of their bounds until no bound reaches the k-th best product found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
BLOCK_ROWS = 8192
#: Candidates of the first portion that a query evaluates; each next portion has twice as many.
FIRST = 256
#: Queries whose bounds are held at once.
TOGETHER = 64
#: Vectors looked at for each pivot chosen.
PIVOT_CHOICE = 64


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    rows = column.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    values = rows.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _widened(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1])))


def top_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 pivots: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """For each query, the ids and products of its k best vectors with other ids (ties: smaller ids).

    The third value is the number of vectors evaluated for it.
    """
    width = max(m.shape[1] for m in (queries, vectors, pivots))
    queries, vectors, pivots = (_widened(m, width) for m in (queries, vectors, pivots))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, width)
    # The narrowest type in which sums of products stay exact.
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    q, x, p = (m.astype(np.float64) for m in (queries, vectors, pivots))
    length = (x * x).sum(axis=1)
    top = length.max(initial=0)
    q_length, p_length = (q * q).sum(axis=1), (p * p).sum(axis=1)
    # Pivots and queries have 0 as additional coordinate, so that it only counts in the candidates' length.
    table = np.sqrt(np.maximum(0, top + p_length[None, :] - 2 * (x @ p.T))).T.astype(np.float32)
    own = np.sqrt(np.maximum(0, q_length[:, None] + p_length[None, :] - 2 * (q @ p.T))).astype(np.float32)
    slack = 1e-3 * (top + q_length.max(initial=0)) + 1
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    out = []
    for lo in range(0, len(queries), TOGETHER):
        some = slice(lo, lo + TOGETHER)
        low = np.abs(table[0] - own[some, :1])
        for j in range(1, len(table)):
            np.maximum(low, np.abs(table[j] - own[some, j:j + 1]), out=low)
        bounds = ((q_length[some, None] + top + slack).astype(np.float32) - low * low) / 2
        for query, own_id, bound in zip(queries[some], query_ids[some], bounds):
            order = np.argsort(-bound)
            order = order[ids[order] != own_id]
            best, scores = order[:0], np.zeros(0, exact)
            at, portion = 0, FIRST
            # No vector from here on can reach the k-th best product once the next bound doesn't.
            while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
                new = order[at:at + portion]
                at, portion = at + len(new), 2 * portion
                best, scores = np.concatenate([best, new]), np.concatenate([scores, vectors[new] @ query])
                if len(best) > k:
                    kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    best, scores = best[kept], scores[kept]
                first = np.lexsort((ids[best], -scores))[:k]
                best, scores = best[first], scores[first]
            out.append((ids[best], scores.astype(np.int64), at))
    return out


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to n of the vectors, each the one farthest from those before it."""
    x = vectors.astype(np.float64)
    chosen, gap = [0] if len(x) else [], np.full(len(x), np.inf)
    while chosen and len(chosen) < n:
        gap = np.minimum(gap, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
        if not gap.max() > 0:
            break
        chosen.append(int(gap.argmax()))
    return vectors[chosen]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 16) -> DataFrame:
    """The k vectors with the largest inner product with each query.

    Both tables have vec_id long and vector array<long>. A vector with the query's own id is no
    candidate. The pivots are chosen far apart among PIVOT_CHOICE times as many vectors, drawn by a
    hash of the id. Returns query_id, rank (from 1),
    vec_id, score; ties go to smaller ids. Rows without an id or a vector take no part; shorter
    vectors are filled up with zeros.
    """
    vectors, queries = (d.select("vec_id", "vector").where("vec_id is not null and vector is not null") for d in (vectors, queries))
    chosen = [x.vector for x in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_CHOICE * pivots).collect()]
    table = far_apart(_matrix(pa.chunked_array([pa.array(chosen, pa.list_(pa.int64()))])), pivots)
    parts, turns = (max(1, -(-d.count() // BLOCK_ROWS)) for d in (vectors, queries))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids = right.column("vec_id").to_numpy()
        found = top_products(_matrix(left.column("vector")), left.column("vec_id").to_numpy(), _matrix(right.column("vector")), ids, table, k)
        return pa.table({"query_id": np.repeat(left.column("vec_id").to_numpy(), [len(x) for x, *_ in found]),
                         "vec_id": np.concatenate([x for x, *_ in found]), "score": np.concatenate([x for _, x, _ in found])})

    def dealt(d: DataFrame, own: int, others: int, first: bool) -> DataFrame:
        block, other = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        d = d.select("vec_id", "vector", block.alias("own"), other.alias("other"))
        return d.select("vec_id", "vector", (F.col("own") * parts + F.col("other") if first else F.col("other") * parts + F.col("own")).alias("pair"))

    met = dealt(queries, turns, parts, True).groupBy("pair").cogroup(dealt(vectors, parts, turns, False).groupBy("pair"))
    best = met.applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
