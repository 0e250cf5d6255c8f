"""Vector search against brute force."""

import numpy as np

from tessera.llm.vectors import near_vectors, top_products

SCHEMA = "vec_id long, embedding array<float>"
EVERY_TENTH = "vec_id % 10 = 0"


def table(spark, n=600, copies=40):
    v = np.random.default_rng(1).normal(size=(n, 20)).astype(np.float32)
    v[5:5 + copies] = v[5]
    return v, spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], SCHEMA)


def brute(scores, k):
    ids = np.arange(scores.shape[1])
    out = {}
    for q in range(0, len(ids), 10):
        own = scores[q].astype(float)
        own[q] = -np.inf
        out[q] = [int(i) for i in np.lexsort((ids, -own))[:k]]
    return out


def listed(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_products_are_exact(spark):
    v, df = table(spark)
    whole = np.floor(v.astype(float) * 256).astype(np.int64)
    assert listed(top_products(df, EVERY_TENTH)) == brute(whole @ whole.T, 5)


def test_neighbours_reach_recall_and_exact_scores(spark):
    v, df = table(spark)
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    want = brute(np.round(unit @ unit.T, 12), 5)
    out = near_vectors(df, EVERY_TENTH)
    got = listed(out)
    assert all(len(x) == 5 for x in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.9 * 5 * len(want)
    for r in out.collect():
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 0.0]),
            (5, [None, 1.0]), (6, []), (7, [0.0, 0.0]), (None, [1.0, 1.0]), (10, [2.0])]
    df = spark.createDataFrame(rows, SCHEMA)
    assert listed(near_vectors(df, EVERY_TENTH)) == {0: [10, 1], 10: [0, 1]}
    assert listed(top_products(df, EVERY_TENTH)) == {0: [10, 1, 7], 10: [0, 1, 7]}
    empty = spark.createDataFrame([], SCHEMA)
    assert near_vectors(empty, EVERY_TENTH).count() == top_products(empty, EVERY_TENTH).count() == 0
