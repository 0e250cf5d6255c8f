"""Nearest neighbours and best inner products of embedding vectors.

A stated set of query vectors is compared with all vectors in blocks: vectors
and queries are hashed into blocks of bounded size, every pair of blocks is one
task group, and only the best few of each group travel on. No group grows with
the data, and no key can make one large."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Largest number of vectors and of queries in a block.
BLOCK_ROWS, BLOCK_QUERIES = 65_536, 4_096
#: Rows on which the rotation and the search radius are learned.
SAMPLE_ROWS = 20_000


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, v) of the vectors without null, NaN or infinite components.

    Rows without an id, without a vector or with an empty one are left out. An
    id stands for one vector: of several rows with the same id the smallest
    vector counts, so repeated rows count once."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("v"), finite.alias("_ok"))
            .filter(F.col("vec_id").isNotNull() & F.col("_ok") & (F.size("v") > 0))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def best_in_blocks(vectors: DataFrame, queries: str, k: int, score_type: str,
                   best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple]) -> DataFrame:
    """The `k` best rows of `vectors` (vec_id, v) for each row that the SQL
    condition `queries` on vec_id selects.

    `best(query_ids, query_matrix, ids, matrix)` returns arrays of query ids,
    row ids and scores for one pair of blocks; ids ascend. Shorter vectors are
    padded with zeros. Ties go to the smaller vec_id."""
    n, n_queries = vectors.agg(F.count(F.lit(1)), F.count(F.when(F.expr(queries), 1))).first()
    # blocks of about 4 sqrt(n) rows spread small tables too; large ones stop at the bound
    parts = max(1, ceil(n / min(BLOCK_ROWS, max(256, 4 * sqrt(n)))))
    query_parts = max(1, ceil(n_queries / BLOCK_QUERIES))
    block = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = vectors.select("vec_id", "v", block(parts).alias("part"), every(query_parts).alias("query_part"))
    right = vectors.filter(queries).select("vec_id", "v", block(query_parts).alias("query_part"), every(parts).alias("part"))

    def pair(q: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if len(q) and len(rows):
            rows = rows.sort_values("vec_id")
            width = max(max(map(len, q.v)), max(map(len, rows.v)))
            found = best(q.vec_id.to_numpy(), _matrix(q.v, width), rows.vec_id.to_numpy(), _matrix(rows.v, width))
        else:
            found = ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = right.groupBy("part", "query_part").cogroup(left.groupBy("part", "query_part")).applyInPandas(
        pair, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _select(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` largest scores, largest first, ties by smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


# --- exact inner products ---------------------------------------------------

def accumulate_terms(k: int, slice_queries: int = 128):
    """Exhaustive search, term at a time: every component is a term whose
    posting list holds the rows where it is not zero. Each term of a query
    scatters its weighted postings into the query's dense score array."""
    def best(query_ids, queries, ids, matrix):
        weights, matrix = queries.astype(np.int64), matrix.astype(np.int64)
        postings = [(rows, matrix[rows, t]) for t in range(matrix.shape[1]) for rows in [np.flatnonzero(matrix[:, t])]]
        out = []
        for at in range(0, len(query_ids), slice_queries):
            some = weights[at:at + slice_queries]
            scores = np.zeros((len(ids), len(some)), dtype=np.int64)
            for t, (rows, values) in enumerate(postings):
                used = np.flatnonzero(some[:, t])
                if len(used) == len(some):
                    scores[rows] += values[:, None] * some[:, t]
                elif len(used) and len(rows):
                    scores[np.ix_(rows, used)] += values[:, None] * some[used, t]
            for query, own in zip(query_ids[at:at + slice_queries], np.ascontiguousarray(scores.T)):
                others = np.flatnonzero(ids != query)
                top = others[_select(own[others], ids[others], k)]
                out.append((np.full(len(top), query), ids[top], own[top]))
        return tuple(map(np.concatenate, zip(*out)))
    return best


def top_products(vectors: DataFrame, queries: str, k: int = 5, scale: float = 256.0) -> DataFrame:
    """Per query the `k` rows with the largest integer inner product.

    Components are scaled and rounded down first. Returns query_id, rank (from
    1), vec_id and score. Unusable vectors take no part (see `usable`); fewer
    than `k` candidates give fewer rows; an empty table gives none."""
    whole = usable(vectors).withColumn(
        "v", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double")))
    return best_in_blocks(whole, queries, k, "long", accumulate_terms(k))


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return top_products(read_table(spark, root, "embeddings"), "vec_id % 50 = 0")


# --- approximate nearest neighbours -----------------------------------------

def _codes(matrix: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Sign bits of the rotated vectors, packed into bytes."""
    width = rotation.shape[0]
    padded = np.zeros((len(matrix), width))
    padded[:, :min(width, matrix.shape[1])] = matrix[:, :width]
    return np.packbits(padded @ rotation > 0, axis=1)


_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)
_BYTE_DISTANCE = _ONES[np.arange(256)[:, None] ^ np.arange(256)]


def learn_codes(sample: np.ndarray, rounds: int = 40, k: int = 5, recall: float = 0.99,
                seed: int = 7) -> tuple[np.ndarray, int]:
    """A rotation that brings unit vectors close to the corners of a cube
    (alternating signs and an orthogonal fit), and the Hamming radius that
    holds the share `recall` of the true neighbours inside the sample."""
    width = -(-sample.shape[1] // 8) * 8
    unit = np.zeros((len(sample), width))
    unit[:, :sample.shape[1]] = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(unit.T @ np.sign(unit @ rotation))
        rotation = left @ right
    codes, probes = _codes(unit, rotation), np.arange(0, len(unit), max(1, len(unit) // 500))
    cosines = unit[probes] @ unit.T
    cosines[np.arange(len(probes)), probes] = -2
    near = np.argsort(-cosines, axis=1)[:, :min(k, len(unit) - 1)]
    gaps = _ONES[codes[near] ^ codes[probes][:, None]].sum(axis=2)
    return rotation, int(np.quantile(gaps, recall)) if gaps.size else width


def probe_codes(rotation: np.ndarray, radius: int, k: int):
    """Multi-index hashing in one block. Codes are split into bytes, and each
    byte position has its own index. Within a total distance r some byte is
    within r divided by the number of bytes, so probing those byte values finds
    every code within r. Distances are then checked and the original vectors
    scored. The radius grows for a query until `k` codes lie within it."""
    def best(query_ids, queries, ids, matrix):
        codes, query_codes = _codes(matrix, rotation), _codes(queries, rotation)
        norms = np.sqrt((matrix * matrix).sum(axis=1))
        m = codes.shape[1]
        order = np.argsort(codes, axis=0, kind="stable")
        counts = [np.bincount(codes[:, j], minlength=256) for j in range(m)]
        out = []
        for query, q, code in zip(query_ids, queries, query_codes):
            r, need = radius, min(k, len(ids) - int(np.any(ids == query)))
            while True:
                found = np.zeros(len(ids), dtype=bool)
                for j in range(m):
                    found[order[np.repeat(_BYTE_DISTANCE[code[j]] <= r // m, counts[j]), j]] = True
                at = np.flatnonzero(found)
                at = at[(_ONES[codes[at] ^ code].sum(axis=1) <= r) & (ids[at] != query)]
                if len(at) >= need:
                    break
                r += m
            scores = (matrix[at] * q).sum(axis=1) / (norms[at] * np.sqrt((q * q).sum()))
            top = _select(scores, ids[at], k)
            out.append((np.full(len(top), query), ids[at][top], scores[top]))
        return tuple(map(np.concatenate, zip(*out)))
    return best


def near_vectors(vectors: DataFrame, queries: str, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per query about the `k` rows of largest cosine, by multi-index hashing.

    The codes are learned on at most `sample_rows` rows; all rows are indexed
    and searched. Returns query_id, rank (from 1), vec_id and score, the exact
    cosine in double precision. Zero vectors and unusable ones (see `usable`)
    take no part; fewer than `k` candidates give fewer rows."""
    whole = (usable(vectors).withColumn("v", F.col("v").cast("array<double>"))
             .filter(F.exists("v", lambda x: x != 0)))
    rows = [r.v for r in whole.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("v").collect()]
    width = max(map(len, rows), default=8)
    rotation, radius = learn_codes(_matrix(pd.Series(rows), width)) if rows else (np.eye(8), 8)
    return best_in_blocks(whole, queries, k, "double", probe_codes(rotation, radius, k))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return near_vectors(read_table(spark, root, "embeddings"), "vec_id % 50 = 0")
