"""The line model: inference against enumeration, held-out accuracy, odd rows."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import line_quality as lq


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    counts, steps = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    score = np.column_stack([np.zeros(8), rng.normal(size=8)])
    got, moves = lq._forward_backward(score, steps, counts)
    want, expected = np.zeros(8), np.zeros((2, 2))
    for at, n in zip(np.cumsum(counts) - counts, counts):
        total, good, pairs = 0, np.zeros(n), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(score[at + i, s] for i, s in enumerate(states)) + sum(steps[a, b] for a, b in zip(states, states[1:])))
            total += weight
            good += weight * np.array(states)
            for a, b in zip(states, states[1:]):
                pairs[a, b] += weight
        want[at:at + n] = good / total
        expected += pairs / total
    assert np.allclose(got, want) and np.allclose(moves, expected)


def test_held_out_documents_are_told_apart(spark, sf001):
    out = lq.document_quality(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    tested = out.join(labels, "doc_id").filter("held_out")
    right = tested.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    caught = tested.filter("quality = 0").agg(F.avg(1 - F.col("predicted"))).first()[0]
    assert right > 0.95 and caught > 0.7


def test_odd_rows(spark):
    # made-up texts; shouted lines stand for bad ones
    texts = ["an ordinary line of words here", "BUY!! NOW!! FREE!!"] * 30 + ["", None, "\n\n", "word\n" * 5000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, None, 1)], "doc_id long, text string, quality_score int")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(0, None), (None, 1), (3, 0)], "doc_id long, quality int")
    kept = lq.good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & set(range(1, 60, 2)) and set(range(0, 60, 2)) <= ids
    scores = lq.score_documents(docs.select("doc_id", "text"), lq.train(docs, labels)).collect()
    assert len(scores) == len(texts) + 1 and all(0 <= r.quality_score <= 1 for r in scores)
    assert lq.train(docs, labels.limit(0)) is None
    assert lq.good_documents(docs, labels.limit(0)).count() == docs.count()
    assert lq.good_documents(docs.limit(0), labels).count() == 0
