"""Centroid clustering of integer vectors, with an equal-average equal-variance search for the nearest centroid.

Centroids are sorted by their component mean. A vector looks at them outward from its own mean. The
difference of two means bounds their distance from below, so once it is too large all centroids
further out are rejected at once. The difference of their deviations adds to the bound and rejects
single ones. What is left gets its exact distance, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import stored

#: Largest product of a vector's width and a component; beyond it, sums of squares could exceed a long.
LARGEST = 1 << 30
#: Vectors that are assigned at once.
TOGETHER = 8192


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the number of the nearest centroid (ties: the smaller one) and the squared distance.

    Also returns how many distances were worked out.
    """
    n, width = vectors.shape
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    sums, own = centroids.sum(axis=1)[order], vectors.sum(axis=1)
    # Width times the spread around the mean is an integer; its root is the deviation that bounds need.
    spread, own_spread = (np.sqrt((width * (m * m).sum(axis=1) - m.sum(axis=1) ** 2).astype(np.float64)) for m in (centroids[order], vectors))
    best, at, done = np.full(n, np.iinfo(np.int64).max), np.full(n, len(centroids)), 0
    limit = np.full(n, np.inf)  # width times the best distance, with room for rounding
    right = np.searchsorted(sums, own)
    left, rows = right - 1, np.arange(n)
    edged = np.concatenate((sums.astype(np.float64), [np.inf, -np.inf]))  # also read at -1 and at the end
    for _ in range(len(centroids)):
        below, above = own[rows] - edged[left[rows]], edged[right[rows]] - own[rows]
        down = below <= above
        gap = np.where(down, below, above)
        c = np.where(down, left[rows], right[rows])
        left[rows] -= down
        right[rows] += ~down
        open_ = gap * gap <= limit[rows]  # otherwise all further means are out of reach too
        rows, c, gap = rows[open_], c[open_], gap[open_]
        if not len(rows):
            break
        near = gap * gap + (own_spread[rows] - spread[c]) ** 2 <= limit[rows]
        some, number = rows[near], order[c[near]]
        apart = vectors[some] - centroids[number]
        distance = np.einsum("ij,ij->i", apart, apart)
        done += len(some)
        better = (distance < best[some]) | ((distance == best[some]) & (number < at[some]))
        some = some[better]
        best[some], at[some] = distance[better], number[better]
        limit[some] = width * best[some].astype(np.float64) * (1 + 1e-9) + 1
    return at, best, done


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for lo in range(0, len(batch), TOGETHER):
            some = batch.slice(lo, TOGETHER)
            yield some, some.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _sums(centroids: np.ndarray):
    """Each task's number of vectors and component sums, by centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _pieces(batches, centroids.shape[1]):
            at, _, _ = nearest_centroids(vectors, centroids)
            order = np.argsort(at, kind="stable")
            own = np.bincount(at, minlength=len(centroids))
            filled = np.flatnonzero(own)
            count += own
            total[filled] += np.add.reduceat(vectors[order], (np.cumsum(own) - own)[filled])
        cluster, place = np.divmod(np.arange(total.size), centroids.shape[1])
        keep = count[cluster] > 0
        yield pa.RecordBatch.from_arrays([x[keep] for x in (cluster, place, count[cluster], total.ravel())], names=["cluster", "place", "n", "total"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _pieces(batches, centroids.shape[1]):
            at, distance, _ = nearest_centroids(vectors, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), at.astype(np.int32), distance], names=["vec_id", "cluster", "distance"])
    return run


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: str = "2") -> DataFrame:
    """Cluster integer vectors around `clusters` centroids.

    The centroids start as the vectors with the smallest SHA-256 digests of `<seed>:<vec_id>`. Each
    round assigns every vector to the nearest centroid (squared Euclidean distance; ties: the one
    with the smaller number) and moves each centroid to the mean of its vectors, rounded down. A
    centroid without vectors stays. Then all vectors are assigned once more.

    `vectors` has vec_id long and vector array<long>. Returns vec_id, cluster, distance,
    cluster_inertia and inertia (distances summed over the cluster and over all), and
    centroid_sha256 (of the centroid's components, joined by commas). Vectors that are null, hold a null or haven't
    `width` components take no part. Fewer vectors than `clusters` make fewer clusters. Repeated rows
    count each time. Rows without an id are clustered, but start no cluster unless too few others do.
    Other columns are ignored. A component beyond LARGEST / width is an error.
    """
    kept = vectors.select(F.col("vec_id").cast("long"), "vector").where(
        f"vector is not null and size(vector) = {width} and forall(vector, x -> x is not null)")
    large = f"exists(vector, x -> x > {LARGEST // width} or x < -{LARGEST // width})"
    kept = stored(kept.select("vec_id", F.expr(
        f"if({large}, raise_error('a vector component is too large'), transform(vector, x -> int(x)))").alias("vector")), "cluster-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return kept.selectExpr("vec_id", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    centroids = np.array([x.vector for x in first], dtype=np.int64)
    for _ in range(rounds):
        sums = kept.mapInArrow(_sums(centroids), "cluster long, place long, n long, total long")
        # A row for each component of each centroid, however many vectors there are.
        centroids = centroids.copy()
        for x in sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[x.cluster, x.place] = x.total // x.n
    final = stored(kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {x.cluster: x.inertia for x in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = final.sparkSession.createDataFrame(
        [(c, n, sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c, n in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, components string")
    about = about.select("cluster", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
