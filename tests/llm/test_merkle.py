"""The manifest equals a tree built plainly, and finds every altered row."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle
from tessera.sources.tables import read_table


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root and the sibling digests of each leaf, level by level."""
    members, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, groups = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for j in range(len(run)):
                for leaf in members[i + j]:
                    siblings[leaf] += run[:j] + run[j + 1:]
            above.append(H(*run))
            groups.append(sum(members[i:i + 2], []))
        nodes, members = above, groups
    return nodes[0], siblings


def expected(parts):
    """{(part, place): (subroot, root, siblings)} of lists of leaves, parts in order."""
    trees = {p: tree(leaves) for p, leaves in parts.items()}
    root, above = tree([t[0] for t in trees.values()])
    return {(p, i): (t[0], root, own + above[k]) for k, (p, t) in enumerate(trees.items()) for i, own in enumerate(t[1])}


@pytest.mark.parametrize("levels", [2, 10])
def test_any_size_and_number_of_parts(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "": 2, "Z": 17, "a": 64, "é": 5, "漢": 33}
    parts = {p: [H(str((p, i))) for i in range(n)] for p, n in sizes.items()}
    # keys descend with the row number here, so the order must come from them
    rows = [(p, i, leaf, str(i), "extra") for p, leaves in parts.items() for i, leaf in enumerate(leaves)][::-1]
    df = spark.createDataFrame(rows, "part string, key long, leaf string, note string, proof string")
    m = merkle.manifest(df)
    out = m.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    of_leaf = {leaf: (p, i) for p, leaves in parts.items() for i, leaf in enumerate(leaves)}
    want = expected(parts)
    assert len(out) == len(rows)
    for r in out:
        subroot, root, siblings = want[of_leaf[r.leaf]]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert [s[1:] for s in r.proof if len(s) > 1] == siblings
        assert r.note == str(r.key) == str(of_leaf[r.leaf][1])


def test_odd_rows(spark):
    schema = "part string, key long, leaf string, note string"
    one = merkle.manifest(spark.createDataFrame([("x", 2 ** 62 + 1, "leaf", None)], schema)).collect()
    assert [(r.key, r.subroot, r.root, r.proof) for r in one] == [(2 ** 62 + 1, "leaf", "leaf", [])]
    assert merkle.manifest(spark.createDataFrame([], schema)).collect() == []
    same = merkle.manifest(spark.createDataFrame([(None, None, "b", None), (None, None, "b", None), (None, 1, "a", None)], schema))
    assert {r.root for r in same.collect()} == {H(H("b", "b"), H("a"))} and same.count() == 3


def test_documents(spark, odd):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    docs = sorted(read_table(spark, odd, "documents").collect(), key=lambda r: r.doc_id)
    leaf = lambda r, n: H(*map(field, (r.doc_id, r.source, r.lang, n, r.text)))
    langs = sorted({r.lang for r in docs}, key=lambda x: b"" if x is None else b" " + x.encode())
    want = expected({p: [leaf(r, r.n_chars) for r in docs if r.lang == p] for p in langs})
    place, at = {}, dict.fromkeys(langs, 0)
    for r in docs:
        place[r.doc_id] = want[r.lang, at[r.lang]]
        at[r.lang] += 1
    out = merkle.document_manifest(spark, odd).collect()
    assert len(out) == len(docs)
    rows = {r.doc_id: r for r in docs}
    assert len(rows) == len(docs)
    for r in out:
        d, (subroot, root, siblings) = rows[r.doc_id], place[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(d, d.n_chars), subroot, root, H(*siblings))
        assert r.verified == (d.n_chars is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 0)
        assert (r.folded_root == r.root) == r.verified
    assert {r.verified for r in out} == {True, False}
