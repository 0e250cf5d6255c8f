"""Clusters equal plain exact clustering, however few distances are computed."""

from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.clusters import CentroidTree, cluster, embedding_clusters
from tessera.sources.tables import read_table


def plain(centroids, vectors):
    d = np.square(vectors[:, None, :] - centroids[None]).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


@given(st.integers(1, 40), st.integers(1, 3), st.integers(0, 10 ** 6), st.sampled_from([2, 50, 10 ** 6]))
@settings(max_examples=200, deadline=None)
def test_tree_finds_the_nearest_and_smallest(k, dims, seed, spread):
    # small spreads make many ties and equal centroids
    rng = np.random.default_rng(seed)
    centroids, vectors = rng.integers(-spread, spread, (k, dims)), rng.integers(-spread, spread, (60, dims))
    who, squares, _ = CentroidTree(centroids).nearest(vectors)
    want = plain(centroids, vectors)
    assert who.tolist() == want[0].tolist() and squares.tolist() == want[1].tolist()


def test_far_branches_are_not_entered():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.integers(0, 10 ** 6, (16, 4)), 16, axis=0) + rng.integers(0, 50, (256, 4))
    vectors = centroids[rng.integers(0, 256, 1000)] + rng.integers(0, 50, (1000, 4))
    who, _, looked = CentroidTree(centroids).nearest(vectors)
    assert who.tolist() == plain(centroids, vectors)[0].tolist()
    assert looked < 0.3 * 256 * 1000


def reference(rows, k, rounds):
    """{vec_id: (cluster, distance)} and the centroids, with Python integers only."""
    kept = {i: [int(np.floor(float(x) * 1024)) for x in v] for i, v in rows.items()}
    order = sorted(kept, key=lambda i: sha256(f"3:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, g in groups.items():
            centroids[j] = [sum(x) // len(g) for x in zip(*g)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def test_rows_that_take_part(spark):
    rng = np.random.default_rng(2)
    rows = {i: v.tolist() for i, v in enumerate(rng.normal(size=(60, 3)))} | {60: [0.0] * 3, 61: [0.0] * 3}
    odd = [(70, None), (71, []), (72, [1.0, 2.0]), (73, [1.0, None, 2.0]), (74, [1.0, float("nan"), 0.0]), (75, [float("inf")] * 3)]
    df = spark.createDataFrame([(i, v, 1) for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    want, centroids = reference(rows, 5, 4)
    got, found = cluster(df, 3, 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == want and found.tolist() == centroids
    few, found = cluster(df.filter("vec_id < 2"), 3, 5, 4)
    assert len(found) == 2 and {r.distance for r in few.collect()} == {0}
    assert cluster(df.filter("vec_id > 69"), 3)[0].collect() == []


def test_embeddings(spark, odd):
    rows = {r.vec_id: r.embedding for r in read_table(spark, odd, "embeddings").collect()
            if r.embedding and len(r.embedding) == 64 and all(x is not None and np.isfinite(x) for x in r.embedding)}
    want, centroids = reference(rows, 8, 10)
    out = embedding_clusters(spark, odd).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == want and len(out) == len(want)
    for r in out:
        assert r.inertia == sum(d for _, d in want.values())
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
