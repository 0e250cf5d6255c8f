"""Near copies: alignment against plain dynamic programming, planted copies."""

import random

import numpy as np

from tessera.llm import near_copies
from tessera.llm.near_copies import among, bucketed, classes, near, one_per_class, shingles, sketches, within_edits, word_hashes


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_alignment_equals_dynamic_programming():
    rng = random.Random(5)
    for _ in range(400):
        a = [rng.randrange(4) for _ in range(rng.randrange(14))]
        b = [rng.randrange(4) for _ in range(rng.randrange(14))] if rng.random() < 0.5 else a[2:] + a[:1]
        d = distance(a, b)
        for limit in range(8):
            assert within_edits(a, b, limit) == (d <= limit)


def test_alignment_of_long_texts():
    rng = random.Random(7)
    for n in (150, 1000):  # longer than one block of the band
        a = [rng.randrange(50) for _ in range(n)]
        b = list(a)
        for _ in range(12):
            i = rng.randrange(len(b))
            b[i:i + 1] = rng.choice([[], [99], [b[i], 98]])
        d = distance(a, b)
        assert [within_edits(a, b, limit) for limit in (d - 1, d, d + 3)] == [False, True, True]


def corpus():
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage = text(300), text(60)
    rows = [" ".join(base)] * 3
    for _ in range(40):  # near copies with a few edits each
        words = list(base)
        for _ in range(2):
            words[rng.randrange(len(words))] = "changed"
        words.insert(rng.randrange(len(words)), "added")
        rows.append(" ".join(words))
    rows += [" ".join(text(60) + passage + text(60)) for _ in range(60)]  # unlike texts around one passage
    rows += [" ".join(base[150:] + base[:150]), " ".join(base[:150])]
    return rows


def test_planted_copies_and_nothing_else(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, head string")
    got = {r.doc_id: (r.class_id, r.class_size) for r in classes(docs).collect()}
    assert all(got[i] == (0, 43) for i in range(43))
    assert all(got[i] == (i, 1) for i in range(43, len(rows)))
    kept = one_per_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, *range(43, len(rows))]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one two"), (5, "one two"), (None, "one two"), (6, "word " * 30_000), (7, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.class_id, r.class_size) for r in classes(docs).collect())
    assert got == [(0, 4, 4), (1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 4), (5, 4, 4), (5, 4, 4), (6, 6, 1), (7, 7, 1)]
    assert sorted(r.doc_id for r in one_per_class(docs).collect()) == [1, 3, 4, 6, 7]
    assert one_per_class(docs.limit(0)).count() == 0


def test_unlike_texts_that_share_an_id_stay(spark):
    rows = [(i, " ".join(f"{name}{j}" for j in range(30))) for i, name in ((None, "a"), (None, "b"), (None, "b"), (4, "c"), (4, "d"), (5, "d"), (6, "a"))]
    kept = one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (4, "c"), (4, "d"), (6, "a")]


def test_classes_follow_every_link_of_a_bucket(spark):
    rng = random.Random(8)
    base, rows = [f"w{i}" for i in range(300)], []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(4, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
        rows.append(" ".join(words))
    hashes = word_hashes(rows)
    keys = [set(sketches(shingles(h)).tolist()) for h in hashes]
    want = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if want[i] != want[j] and keys[i] & keys[j] and near(hashes[i], hashes[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert [r.class_id for r in classes(docs).orderBy("doc_id").collect()] == want


def edited(rng, words, share):
    """`words` with so many of 100 words replaced, left out or doubled."""
    words = list(words)
    for i in sorted(rng.sample(range(len(words)), int(share * len(words))), reverse=True):
        words[i:i + 1] = rng.choice([[f"new{rng.randrange(10 ** 6)}"], [], [words[i], "more"]])
    return words


def test_copies_with_edits_up_to_the_limit_are_found(spark):
    rng, rows = random.Random(9), []
    for i in range(200):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400))]
        rows += [" ".join(words), " ".join(edited(rng, words, 0.14 * (i % 20 + 1) / 20))]
    got = [r.class_id for r in classes(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert sum(got[i] == got[i + 1] == i for i in range(0, 400, 2)) >= 190


def test_texts_around_a_common_passage(spark):
    # half of each text is one passage; among them are pairs of near copies
    rng = random.Random(10)
    passage, rows = [f"p{i}" for i in range(100)], []
    for _ in range(300):
        words = [f"w{rng.randrange(5000)}" for _ in range(100)]
        whole = words[:50] + passage + words[50:]
        rows += [" ".join(whole), " ".join(edited(rng, whole, 0.05))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = [r.class_id for r in classes(docs).orderBy("doc_id").collect()]
    assert sum(got[i] == got[i + 1] == i for i in range(0, 600, 2)) >= 285 and all(g in (i, i - 1) for i, g in enumerate(got))
    texts = [(i, sketches(shingles(h)).tolist()) for i, h in enumerate(word_hashes(rows))]
    members = bucketed(spark.createDataFrame(texts, "text_id long, sketches array<long>"), 1)
    assert members.select("text_id", "head").distinct().count() < 12 * len(rows)


def test_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8, None), (2, "a b c", 9, 9, "x")], "doc_id long, text string, _doc_id int, _text_id int, row string")
    assert [tuple(r) for r in one_per_class(docs).collect()] == [(1, "a b c", 7, 8, None)]


def test_a_large_class_is_joined_by_its_pairs_and_not_by_its_buckets(spark, monkeypatch):
    rng, rows, counts, plain = random.Random(11), [], [], near_copies.rooted
    for i in range(200):
        words = [f"w{j}" for j in range(300)]
        words[rng.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(words)))

    def counted(df, roots, text, name):
        counts.append(df.count())
        return plain(df, roots, text, name)

    monkeypatch.setattr(near_copies, "rooted", counted)
    assert {r.class_id for r in classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}
    assert max(counts) < 12 * len(rows)  # each text lies in about 32 buckets


def test_only_wanted_texts_are_exchanged(spark):
    texts = spark.range(-3000, 3000).selectExpr("xxhash64(id) AS text_id", "id AS words")
    wanted = spark.range(-3000, 4000, 7).selectExpr("xxhash64(id) AS text_id")
    found = among(texts.unionByName(texts.limit(10)), wanted)
    assert sorted({r.words for r in found.collect()}) == list(range(-3000, 3000, 7))
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in x]
    assert len(joins) == 2 and "getbit" not in joins[0] and "_marks" in joins[1]  # the bits are looked up below the join of ids
