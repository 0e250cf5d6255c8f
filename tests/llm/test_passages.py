"""Repeated passages against brute force; suffix arrays against sorting."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm.passages import without_repeated_passages, without_repeats
from tessera.llm.suffix_array import common_prefixes, suffix_array


@given(st.lists(st.integers(0, 2), max_size=80), st.integers(1, 4))
@settings(max_examples=200, deadline=None)
def test_suffixes_and_prefixes(values, times):
    data = np.array(values * times, dtype=np.int64)
    order = suffix_array(data)
    whole = data.tolist()
    assert order.tolist() == sorted(range(len(whole)), key=lambda i: whole[i:])
    for length, i, j in zip(common_prefixes(data, order)[1:], order, order[1:]):
        a, b = whole[i:], whole[j:]
        assert length == next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def brute(rows):
    """Remove what a smaller id has, string by string."""
    where = {}
    texts = [(2 ** 63 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for s in range(len(t) - 49):
            where[t[s:s + 50]] = min(i, where.get(t[s:s + 50], i))
    out = []
    for (doc_id, _), (i, t) in zip(rows, texts):
        gone = bytearray(len(t))
        for s in range(len(t) - 49):
            if where[t[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        runs = bytes(gone).replace(b"\0", b" ").split()
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((doc_id or 0, len(t), sum(gone), len(runs), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    passages = [text(n) for n in (49, 50, 51, 60, 300)]
    rows = [(i, text(rng.randrange(200)) + rng.choice(passages) + text(rng.randrange(90)) + rng.choice(passages)) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(30)] + [(i + 200, rows[i][1][7:250]) for i in range(20)]
    rows += [(300, "a" * 500), (301, "a" * 70), (302, "a" * 49), (303, "a" * 49), (7, passages[4]), (7, passages[4] + "x"),
             (5, rows[5][1]), (None, passages[4]), (400, None), (401, "")]
    return rows


def test_removal_equals_brute_force(spark, monkeypatch):
    import tessera.llm.passages as module

    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (4_000_000, 3_000):
        monkeypatch.setattr(module, "SHARD_BYTES", size)
        got = without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
        assert sorted((r[0] or 0, *r[1:]) for r in got) == brute(rows)
    assert without_repeats(docs.limit(0)).count() == 0


def test_first_copy_stands_for_its_text_in_any_order(spark):
    passage = "A sentence that is long enough to count as a passage of its own. "
    rows = [(9, passage), (5, "Before. " + passage), (3, passage), (1, "x" * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert sorted(tuple(r) for r in got) == brute(rows)


def test_rows_keep_their_columns(spark):
    first = "A sentence that is long enough to count as a passage of its own. "
    rows = [(1, first, 65, "a"), (2, "Before. " + first + "After.", 79, "b"), (3, first, 65, "c"), (4, None, None, "d"), (5, "short", 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, kept string")
    got = without_repeated_passages(docs)
    assert got.schema == docs.schema
    assert sorted(got.collect()) == [rows[0], (2, "Before. After.", 14, "b"), rows[3], rows[4]]


def test_columns_of_any_name(spark):
    passage = "the same words stand in both of these texts, more than fifty bytes of them"
    docs = spark.createDataFrame([(1, passage, 1, "x"), (2, passage + " and more", 2, None)], "doc_id long, text string, left int, row string")
    got = sorted(tuple(r) for r in without_repeated_passages(docs).collect())
    assert got == [(1, passage, 1, "x"), (2, " and more", 2, None)]


def test_rows_are_joined_only_where_their_texts_come_back(spark):
    docs = spark.createDataFrame([(i, f"{i} " * 40, 80) for i in range(40)], "doc_id long, text string, n_chars int")
    plan = without_repeated_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    # first owners and remaining texts, by the same key; a third join would exchange all texts again
    assert len(re.findall(r"Join \w+", plan)) == 2
