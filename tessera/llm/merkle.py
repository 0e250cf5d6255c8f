"""A Merkle manifest of a dataset: one digest for all rows, and per row a proof
that it belongs to it.

Rows are leaves of one binary hash tree per group; the groups' roots are leaves of
the tree above. Both trees are worked through by time-forward processing: nodes
have labels that ascend from the leaves to the root, and a priority queue in label
order delivers each digest to the parent that waits for it. A second sweep in
the reversed order delivers to each child what its proof shares with its parent's.

The trees are cut into blocks of 2^BLOCK_LEVELS leaves. Messages inside a block
wait in the task's queue, which that bounds. Messages to other blocks are the
external part of the queue: rows that Spark sorts, spills and sends, and that lie
in written tables between sweeps. A block depends on nothing but those tables, so
a lost task is simply run again, and a group of any size spreads over all tasks."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ordered, relational
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import read_table

#: Levels of the tree in a block.
BLOCK_LEVELS = 10

#: A proof holds one step per level from the leaf up: where the sibling stands,
#: then its digest. A node without a sibling is hashed alone.
LEFT, RIGHT, ALONE = "<", ">", "-"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def labels(n: int, levels: int) -> list[tuple[int, int]]:
    """The first label and the number of nodes of each level above `n` leaves,
    the leaves' own level included."""
    out, first = [], 0
    for _ in range(levels + 1):
        out.append((first, n))
        first, n = first + n, (n + 1) // 2
    return out


def parents(n: int, levels: int) -> Iterator[tuple[int, int]]:
    """(node, parent) labels of all nodes below the last level, ascending."""
    steps = labels(n, levels)
    for (first, count), (above, _) in zip(steps, steps[1:]):
        for i in range(count):
            yield first + i, above + i // 2


def sweep_up(leaves: list[str], levels: int) -> tuple[list[str], list[int]]:
    """The digest of every node by label, and each node's parent."""
    known, parent_of = list(leaves), [p for _, p in parents(len(leaves), levels)]
    queue = [(p, i, known[i]) for i, p in enumerate(parent_of[:len(leaves)])]
    heapq.heapify(queue)
    while queue:
        node, _, first = heapq.heappop(queue)
        children = [first]
        while queue and queue[0][0] == node:
            children.append(heapq.heappop(queue)[2])
        known.append(digest(*children))
        if node < len(parent_of):
            heapq.heappush(queue, (parent_of[node], node, known[node]))
    return known, parent_of


def sweep_down(known: list[str], parent_of: list[int], above: str, n: int) -> list[str]:
    """The proofs of the `n` leaves, when `above` is that of the last node."""
    top = len(known) - 1
    children = {}
    for i, p in enumerate(parent_of):
        children.setdefault(p, []).append(i)
    queue, proofs = [(-top, above)], [""] * n
    while queue:
        label, proof = heapq.heappop(queue)
        if -label < n:
            proofs[-label] = proof
        pair = children.get(-label, [])
        for i in pair:
            step = ALONE if len(pair) == 1 else RIGHT + known[pair[1]] if i == pair[0] else LEFT + known[pair[0]]
            heapq.heappush(queue, (-i, step + "," + proof))
    return proofs


def _top(step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from a block of this step to the node above it."""
    levels = BLOCK_LEVELS

    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("idx")
        known, _ = sweep_up(block.digest.tolist(), _height(block, step, levels))
        return pd.DataFrame({"tree": block.tree[:1], "n": block.n[:1], "idx": block.idx[:1] // 2 ** levels, "digest": known[-1]})

    return top


def _proofs(step: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function from a block of this step and the proof of the node above it to
    the block with its proofs."""
    levels = BLOCK_LEVELS

    def proofs(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("idx")
        known, parent_of = sweep_up(block.digest.tolist(), _height(block, step, levels))
        return block.drop(columns="n").assign(proof=sweep_down(known, parent_of, above.proof.iloc[0], len(block)),
                                              top=above.top.iloc[0])

    return proofs


def _height(block: pd.DataFrame, step: int, levels: int) -> int:
    """How many levels the block's tree still grows in this step of so many levels."""
    return min(levels, max(0, (int(block.n.iloc[0]) - 1).bit_length() - step * levels))


def _blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("idx", BLOCK_LEVELS))


def grow(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The written tables of nodes (tree, n, idx, digest) at every block border,
    from the leaves, numbered from 0 in each `tree` of `n` leaves, to the roots."""
    most = leaves.agg(F.max("n")).first()[0] or 0
    out = [leaves]
    for step in range(max(1, -(-(most - 1).bit_length() // BLOCK_LEVELS))):
        blocks = _blocks(out[-1].select("tree", "n", "idx", "digest"))
        out.append(staged(blocks.applyInPandas(_top(step), "tree long, n long, idx long, digest string"), f"{path}/{step}"))
    return out


def prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of `levels` (see `grow`) with their proofs: key, note, digest,
    proof, top. `above` gives the proof that follows at the root of each tree,
    and a text for all its leaves: tree, proof, top."""
    above = above.select("tree", F.lit(0).cast("long").alias("idx"), "proof", "top")
    for step in reversed(range(len(levels) - 1)):
        own = ["key string", "note string"] if step == 0 else []
        nodes = levels[step].select("tree", "n", "idx", "digest", *[c.split()[0] for c in own])
        above = _blocks(nodes).cogroup(above.groupBy("tree", "idx")).applyInPandas(
            _proofs(step), ", ".join(["tree long, idx long, digest string", *own, "proof string, top string"]))
    return above.select("key", "note", "digest", "proof", "top")


def manifest(rows: DataFrame) -> DataFrame:
    """The manifest of `rows` (part, key, leaf, note): each row's key, note and
    leaf with the root of its part (`subroot`), the `root` of all, and its
    `proof`, an array of steps. A note is any text that is needed beside them.

    Leaves stand in the order of `key` (an integer) in each part, parts in the
    order of their names, missing ones first; rows with equal keys in the order
    of their leaves, so repeated rows count as often as they occur. A table
    without rows has no root and gives no rows."""
    path = work_path(rows.sparkSession, "manifest")
    rows = staged(rows.select("part", F.col("key").cast("long"), "leaf", F.col("note").cast("string")), f"{path}/rows")
    numbered = ordered.number_rows(rows, [F.col(c).asc_nulls_first() for c in ("part", "key", "leaf")])
    # A part is known from here on by the number of its first row.
    parts = numbered.groupBy("part").agg(F.min("row_num").alias("tree"), F.count(F.lit(1)).alias("n"))
    leaves = relational.null_safe_join(numbered, parts, ["part"]).select(
        "tree", "n", (F.col("row_num") - F.col("tree")).alias("idx"), F.col("leaf").alias("digest"),
        F.col("key").cast("string"), "note")
    lower = grow(staged(leaves, f"{path}/leaves"), f"{path}/parts")
    tops = ordered.number_rows(lower[-1].select("tree", "digest"), [F.col("tree").asc()])
    tops = relational.attach_row(tops, lower[-1].agg(F.count(F.lit(1)).alias("n"))).select(
        F.lit(0).cast("long").alias("tree"), "n", (F.col("row_num") - 1).alias("idx"), "digest",
        F.col("tree").cast("string").alias("key"), F.lit("").alias("note"))
    upper = grow(staged(tops, f"{path}/tops"), f"{path}/whole")
    root = upper[-1].select("tree", F.lit("").alias("proof"), F.col("digest").alias("top"))
    subroots = staged(prove(upper, root), f"{path}/subroots")
    proven = prove(lower, subroots.select(F.col("key").cast("long").alias("tree"), "proof", F.col("digest").alias("top")))
    return relational.attach_row(proven, root.select(F.col("top").alias("root"))).select(
        F.col("key").cast("long"), "note", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.filter(F.split("proof", ","), lambda s: s != "").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    def up(at: Column, step: Column) -> Column:
        side, sibling = F.substring(step, 1, 1), F.substring(step, 2, 64)
        return F.sha2(F.when(side == LEFT, F.concat(sibling, at)).otherwise(F.concat(at, sibling)), 256)

    return F.aggregate(proof, leaf, up)


def row_digest(*values: Column) -> Column:
    """The digest of a row's values. Each is written with its length in bytes, a
    missing one as '-', so different rows are never written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, one part per language, and a trial of it:
    every seventh document or so is altered after the fact (by a checksum of its
    id), and the proofs must find exactly those."""
    docs = read_table(spark, root, "documents")
    fields = lambda n_chars: row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    m = manifest(docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), fields(F.col("n_chars")).alias("leaf"),
                             F.when(altered, fields(F.col("n_chars").cast("long") + 1)).alias("note")))
    siblings = F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), "")
    out = m.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                   fold(F.coalesce("note", "leaf"), F.col("proof")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
