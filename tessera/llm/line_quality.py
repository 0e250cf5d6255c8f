"""Quality of documents from their lines.

A linear-chain conditional random field labels every line good or bad from its
own features, those of the lines next to it and the label of the line before.
The probability of each line is weighted by its length, and the weighted mean is
turned into the document's score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCS = 5_000
#: Documents with a score below this are rejected.
THRESHOLD = 0.3

#: Bytes counted per line, as shares of its length.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"!", b"|", b"#$%&*", b".,;:?", b"<>{}[]()=/\\_~^@",
            bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), dtype=np.uint8)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i
_OWN = len(_CLASSES) + 4


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines in a row, line lengths and lines per text.

    Per line: shares of byte classes, logarithm of the length, share of words
    equal to the word before or the one before that, mean word length; then the
    same of the previous and the next line (zeros at the ends of a text), and a
    constant. Every text has at least one line."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    counts = np.array([r.count(b"\n") + 1 for r in raw])
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    shown = np.maximum(sizes, 1)
    kind, lines = _CLASS[data], np.repeat(np.arange(len(ends)), sizes + 1)
    own = np.zeros((len(ends), _OWN))
    width = len(_CLASSES) + 1
    table = np.bincount(lines * width + kind, minlength=len(ends) * width).reshape(-1, width)
    own[:, :width - 1] = table[:, :-1] / shown[:, None]
    own[:, -4] = np.log1p(sizes) / 5

    # words are told apart by the sum of a mixed value per byte and place
    gap = (data == 32) | (data == 10)
    opens = np.flatnonzero(~gap & np.append(True, gap[:-1]))
    if len(opens):
        marks = np.zeros(len(data), dtype=np.int64)
        marks[opens] = opens
        place = np.arange(len(data)) - np.maximum.accumulate(marks)
        mixed = (data.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1))
        mixed[gap] = 0
        words = np.add.reduceat(mixed, opens)
        at = lines[opens]
        repeat = np.zeros(len(words), dtype=bool)
        for lag in (1, 2):
            repeat[lag:] |= (words[lag:] == words[:-lag]) & (at[lag:] == at[:-lag])
        n = np.bincount(at, minlength=len(ends))
        own[:, -3] = np.bincount(at, repeat, minlength=len(ends)) / np.maximum(n, 1)
        own[:, -2] = sizes / np.maximum(n, 1) / 10
    own[:, -1] = sizes == 0

    first, last = np.cumsum(counts) - counts, np.cumsum(counts) - 1
    previous, following = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    previous[first], following[last] = 0, 0
    return np.hstack([own, previous, following, np.ones((len(own), 1))]), sizes, counts


@dataclass
class LineModel:
    """Weights of the field (state 1 is good) and of the document score."""

    weights: np.ndarray
    steps: np.ndarray
    scale: np.ndarray = None

    def marginals(self, features: np.ndarray, counts: np.ndarray):
        """Probability of state 1 per line, and expected transitions."""
        score = np.zeros((len(features), 2))
        score[:, 1] = features @ self.weights
        return _forward_backward(score, self.steps, counts)

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        features, sizes, counts = line_features(texts)
        good, _ = self.marginals(features, counts)
        return _sigmoid(self._summary(good, sizes, counts) @ self.scale)

    @staticmethod
    def _summary(good: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        docs, weight = np.repeat(np.arange(len(counts)), counts), sizes + 1.0
        mean = np.bincount(docs, weight * good) / np.bincount(docs, weight)
        return np.column_stack([np.ones(len(mean)), mean, np.log(np.clip(mean, 1e-4, 1)), -np.log(np.clip(1 - mean, 1e-4, 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward_backward(score: np.ndarray, steps: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of state 1 and expected transitions, all texts side by side."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")
    potential = np.exp(np.clip(score, -30, 30) - np.clip(score, -30, 30).max(axis=1, keepdims=True))
    move = np.exp(steps)
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    state = None
    for t, n in enumerate(active):
        at = first[:n] + t
        state = potential[at] if t == 0 else (state[:n] @ move) * potential[at]
        state = state / state.sum(axis=1, keepdims=True)
        forward[at] = state
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        message = potential[at] * backward[at]
        pair = forward[at - 1][:, :, None] * move * message[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        message = message @ move.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), expected


def fit(texts: list[str], labels: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> LineModel:
    """Fit by gradient ascent on the likelihood of the labels, which the lines of
    a document share, then fit the score to the documents' labels."""
    slices = [line_features(texts[at:at + 200]) for at in range(0, len(texts), 200)]
    features, sizes, counts = map(np.concatenate, zip(*slices))
    wanted = np.repeat(labels.astype(float), counts)
    share = np.repeat(1 / counts, counts)
    moves = np.zeros((2, 2))
    for state in (0, 1):
        moves[state, state] = (counts[labels == state] - 1).sum()
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    speed = [[np.zeros_like(x), np.zeros_like(x)] for x in (model.weights, model.steps)]
    for i in range(1, rounds + 1):
        good, expected = model.marginals(features, counts)
        slopes = [features.T @ ((wanted - good) * share) / len(counts) - penalty * model.weights,
                  (moves - expected) / len(features) - penalty * model.steps]
        for x, g, (m, v) in zip((model.weights, model.steps), slopes, speed):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += 0.1 * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-8)
    good, _ = model.marginals(features, counts)
    inputs, scale = LineModel._summary(good, sizes, counts), np.zeros(4)
    for _ in range(30):  # Newton steps of a logistic regression
        p = _sigmoid(inputs @ scale)
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(4)
        scale += np.linalg.solve(bend, inputs.T @ (labels - p) - 1e-2 * scale)
    model.scale = scale
    return model


def held_out(doc_id) -> F.Column:
    """Whether a document is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineModel | None:
    """Fit on at most `sample_docs` labelled documents that are not held out.

    `labels` has doc_id and quality (0 or 1; others and nulls are passed over;
    an id with several labels counts as the lowest). None where no document or
    only one kind is labelled."""
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
              .orderBy(F.xxhash64("doc_id")).limit(sample_docs))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
            .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"), F.first("_quality").alias("_quality"))
            .orderBy("doc_id").collect())
    known = np.array([r._quality for r in rows])
    return fit([r.text for r in rows], known) if len(set(known.tolist())) == 2 else None


def score_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """`docs` with a column quality_score from 0 to 1.

    Null texts are scored like empty ones. Without a model every score is 1, so
    nothing is rejected. Columns stay as they are; one with this name is replaced."""
    if model is None:
        return docs.withColumn("quality_score", F.lit(1.0))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = texts.fillna("").tolist()
            parts = [model.score(texts[at:at + 500]) for at in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return docs.withColumn("quality_score", scored("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction for every document of the corpus."""
    docs = read_table(spark, root, "documents")
    model = train(docs, read_table(spark, root, "labels"))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that the model trained on `labels` does not reject."""
    scored = score_documents(docs.withColumn("_kept", F.struct(*[F.col(f"`{c}`") for c in docs.columns])).select("text", "_kept"),
                             train(docs, labels))
    return scored.filter(F.col("quality_score") >= threshold).select("_kept.*")
