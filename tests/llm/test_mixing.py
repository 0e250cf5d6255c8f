"""Targets, draws and odd rows of the source mix."""

import math

from pyspark.sql import functions as F

from tessera.llm.mixing import key_range, mix, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string"


def corpus(spark):
    # sizes: a 400 x 10, b 40 x 10, c 300 x 10 words, and a source without a name
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(10)), s)
            for i, s in enumerate(["a"] * 400 + ["b"] * 40 + ["c"] * 300 + [None] * 100)]
    return spark.createDataFrame(rows, SCHEMA)


def shared_out(sizes, weights, budget, epochs):
    """Share by weight, stop sources above their limit, share the rest again."""
    stopped = {}
    while True:
        rest = [s for s in sizes if s not in stopped]
        left = budget - sum(stopped.values())
        share = {s: left * weights[s] / sum(weights[x] for x in rest) for s in rest}
        over = {s: epochs * sizes[s] for s in rest if share[s] > epochs * sizes[s]}
        if not over:
            return stopped | share
        stopped |= over


def test_targets_are_those_of_repeated_sharing(spark):
    sizes = {"a": 4000, "b": 400, "c": 3000, "d": 10, "e": 900, None: 1000}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    want = shared_out(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[s], want[s]) for s in want)


def test_takes_come_near_targets_and_repeat(spark):
    docs = corpus(spark)
    first, again = (mix(d).withColumn("taken", F.col("size") * F.col("epochs")) for d in (docs, docs.repartition(7)))
    for r in first.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 5
    assert first.agg(F.max("epochs")).first()[0] == 2
    assert first.exceptAll(again).count() == 0


def test_better_documents_come_first(spark):
    docs = corpus(spark).filter("source = 'a'")
    heavy = F.when(F.col("doc_id") % 2 == 0, 50.0).otherwise(1.0)
    taken = mix(docs, budget_share=0.5, quality=heavy).filter("epochs > 0")
    assert taken.filter("doc_id % 2 = 0").count() > 0.85 * taken.count()


def test_documents_repeat_as_drawn(spark):
    docs = corpus(spark).withColumn("size", F.lit("kept"))
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    want = {r.doc_id: r.epochs for r in mix(docs).collect() if r.epochs}
    assert {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()} == want


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "one two", "a"), (3, "one two", "a"), (None, "three", None), (4, None, "b")]
    got = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r["size"]) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2), (4, 0)]
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_key_ranges_stay_small_for_all_weights(spark):
    keys = spark.range(100_000).select((-F.log((F.col("id") + 0.5) / 100_000)).alias("key"))
    for weight in (0.1, 1.0, 50.0):
        largest = keys.groupBy(key_range(F.col("key") / weight)).count().agg(F.max("count")).first()[0]
        assert largest <= 30


def test_copies_in_two_sources_keep_their_own_counts(spark):
    rows = [(i, "ten words make the text of every one of them", s, 0, "r") for i in range(200) for s in "ab"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int, row string")
    targets = {r.source: r.target for r in mix(docs).select("source", "target").distinct().collect()}
    taken = {r.source: 10 * r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()}
    assert all(abs(taken[s] - targets[s]) <= 10 for s in "ab")


def test_repeated_rows_share_their_draws(spark):
    docs = spark.createDataFrame([(1, "two words", "a")] * 1000 + [(2, "two words", "b")] * 1000, SCHEMA)
    for r in mixed_documents(docs, budget_share=0.75).groupBy("source").count().collect():
        want = mix(docs, budget_share=0.75).filter(F.col("source") == r.source).agg(F.sum("epochs")).first()[0]
        assert abs(r["count"] - want) < 100
