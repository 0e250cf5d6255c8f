"""Clusters of vectors around centroids, in exact integer arithmetic.

Every round builds a vantage-point tree over the centroids, broadcasts it and
searches it for each vector: the branch that may hold the nearest centroid comes
first, and branches that are certainly farther than the best one found are never
entered. A branch that may be just as near is, so ties are always seen and go to
the smaller number. All vectors of a batch take their own way through the tree at
once. Only sums per task and cluster leave the tasks, so a cluster that holds most
vectors costs no more than another."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import read_table

#: Components become integers: this many steps per unit.
SCALE = 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3
#: Scaled components must stay below this, so that squared distances fit 64 bits.
LARGEST = 2 ** 27
#: Bounds of branches kept at once, rows times centroids.
_BOUNDS = 4_000_000
#: Roots of distances are rounded; a branch this much beyond the radius is still entered.
_SLACK = 1e-9


class CentroidTree:
    """A vantage-point tree over the rows of an integer matrix.

    Each node is one centroid. The others below it are halved by their distance
    to it, and each half remembers the least and greatest of these distances."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        k = len(centroids)
        self.child = np.full((2, k), -1)
        self.near, self.far = np.zeros((2, k)), np.zeros((2, k))
        waiting = [(None, np.arange(k))] if k else []
        while waiting:
            link, members = waiting.pop()
            node, others = members[0], members[1:]
            if link:
                self.child[link] = node
            gaps = np.sqrt(self._squares(centroids[others], node))
            order = np.argsort(gaps, kind="stable")
            for side, half in enumerate(np.array_split(order, 2)):
                if len(half):
                    self.near[side, node], self.far[side, node] = gaps[half[0]], gaps[half[-1]]
                    waiting.append(((side, node), others[half]))

    def _squares(self, vectors: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return np.square(vectors - self.centroids[nodes]).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """For each vector the number of its nearest centroid (of equally near
        ones the smallest) and the squared distance, then how many distances
        were computed in all."""
        k, found, squares, looked = len(self.centroids), [], [], 0
        for at in range(0, len(vectors), max(1, _BOUNDS // k)):
            own = vectors[at:at + max(1, _BOUNDS // k)]
            best, who = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), k)
            rows, bounds = np.arange(len(own)), np.full((len(own), k), np.inf)
            bounds[:, 0] = 0
            while len(rows):
                node = bounds.argmin(axis=1)
                least = bounds[np.arange(len(rows)), node]
                live = least <= np.sqrt(best[rows]) * (1 + _SLACK)
                rows, bounds, node, least = rows[live], bounds[live], node[live], least[live]
                each, square = np.arange(len(rows)), self._squares(own[rows], node)
                looked += len(rows)
                better = (square < best[rows]) | ((square == best[rows]) & (node < who[rows]))
                best[rows[better]], who[rows[better]] = square[better], node[better]
                bounds[each, node] = np.inf
                gap = np.sqrt(square)
                for side in (0, 1):
                    has = np.flatnonzero(self.child[side, node] >= 0)
                    n = node[has]
                    bounds[has, self.child[side, n]] = np.maximum(
                        least[has], np.maximum(gap[has] - self.far[side, n], self.near[side, n] - gap[has]))
            found.append(who)
            squares.append(best)
        return np.concatenate([np.empty(0, np.int64), *found]), np.concatenate([np.empty(0, np.int64), *squares]), looked


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """(vec_id, v) of the rows of `vectors` (vec_id, embedding) that have exactly
    `dims` components, none of them null, NaN or infinite."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter((F.size("embedding") == dims) & usable).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))


def _integers(column: pa.Array, dims: int) -> np.ndarray:
    scaled = np.floor(column.flatten().to_numpy() * SCALE).reshape(-1, dims)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vectors must have components below {LARGEST / SCALE:.0f}")
    return scaled.astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, dims: int, seed: int) -> np.ndarray:
    """The `k` vectors (all, if fewer) whose ids come first by a keyed digest."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(key, "v").limit(k).select("v").collect()
    return _integers(pa.array([r.v for r in rows], pa.list_(pa.float64())), dims)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floored mean of the vectors nearest
    to it; one without vectors stays."""
    k, dims = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            own = _integers(batch.column(0), dims)
            who, _, _ = tree.value.nearest(own)
            counts += np.bincount(who, minlength=k)
            order = np.argsort(who, kind="stable")
            present, starts = np.unique(who[order], return_index=True)
            if len(present):
                totals[present] += np.add.reduceat(own[order], starts, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]),
                                          pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = vectors.select("v").mapInArrow(sums, "cluster int, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.expr(f"sum(CAST(total[{i}] AS DECIMAL(38, 0)))") for i in range(dims)]).alias("total"))
    out = centroids.copy()
    for r in rows.collect():  # one row per centroid
        out[r.cluster] = [int(t) // r.n for t in r.total]
    tree.unpersist()
    return out


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector with its nearest centroid: vec_id, cluster, squared distance."""
    tree, dims = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids)), centroids.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            who, squares, _ = tree.value.nearest(_integers(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(who.astype(np.int32)), pa.array(squares)],
                                             ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "v").mapInArrow(search, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, dims: int, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """The clusters of `vectors` (vec_id, embedding) after so many rounds, and the
    centroids as rows of integers.

    Rows with another number of components than `dims`, or with missing or
    non-finite ones, are left out. Every other row has its own result, repeated
    ids and equal vectors included. With fewer than `k` rows each is a centroid;
    without any the result is empty."""
    kept = staged(whole_vectors(vectors, dims), work_path(vectors.sparkSession, "vectors"))
    centroids = first_centroids(kept, k, dims, seed)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(kept, centroids)
    return assigned(kept, centroids), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all embeddings of 64 components, with the summed distance of
    each cluster and of all, and a digest of each centroid."""
    found, centroids = cluster(read_table(spark, root, "embeddings"), 64)
    found = staged(found, work_path(spark, "clusters"))
    digests = spark.createDataFrame([(i, sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    # `sums` has one row per centroid
    out = relational.attach_row(found.join(F.broadcast(sums), "cluster"), found.agg(F.sum("distance").alias("inertia")))
    return out.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
