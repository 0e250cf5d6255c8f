"""Merge dropout: lossless, repeatable, varied, and plain merging without it."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tessera.llm.pieces import PieceCoder, encode_documents, occurrences, slices

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PLAIN, VARIED = PieceCoder(MODEL, dropout=0), PieceCoder(MODEL, dropout=0.3)
TEXTS = ["The unbelievable segmentation of words", "  two  gaps   and a tail  ", "▁literal ▁", "<0x41> <s> </s> <unk>",
         "Größe élève 漢字 \U0001F600 \x00", "", " ", "a\n\tb", "x" * 5000]


def test_without_dropout_equals_the_library():
    model = SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS:
        if "▁" not in text and "<s>" not in text:
            assert PLAIN.encode([text], [0])[0].tolist() == model.encode(text)


@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text("ab ▁ "))
@settings(max_examples=300, deadline=None)
def test_every_segmentation_is_lossless(text):
    for coder in (PLAIN, VARIED):
        assert coder.decode(coder.encode([text], [len(text)])[0]) == text


def test_words_vary_and_reruns_agree():
    text = " ".join(["segmentation"] * 50)
    ids = VARIED.encode([text], [5])[0].tolist()
    assert ids == PieceCoder(MODEL, dropout=0.3).encode([text], [5])[0].tolist()
    assert ids != PieceCoder(MODEL, dropout=0.3, seed=8).encode([text], [5])[0].tolist()
    assert len({tuple(VARIED.segment("segmentation", v)) for v in range(4)}) > 1


def test_documents(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, None, None), (3, TEXTS[3], "other")]
    out = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, pieces string"), MODEL).collect()
    assert len(out) == len(rows)
    for r in out:
        assert len(r.pieces) == r.n_pieces
        assert VARIED.decode(r.pieces) == ("" if r.doc_id is None else TEXTS[r.doc_id])
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0


@given(st.lists(st.tuples(st.text(st.characters(exclude_categories=["Cs"])) | st.text("etaoins▁ é漢", max_size=60),
                          st.integers(0, 3)), max_size=30))
@settings(max_examples=200, deadline=None)
def test_words_merged_side_by_side_equal_words_merged_alone(pairs):
    for coder in (PLAIN, VARIED):
        ids, sizes = coder.segment_all([w for w, _ in pairs], np.array([v for _, v in pairs], dtype=np.int64))
        alone = [coder.segment(w, v) for w, v in pairs]
        assert sizes.tolist() == [len(x) for x in alone]
        assert ids.tolist() == [i for x in alone for i in x]


def test_each_occurrence_draws_its_own_skips():
    words = ["segmentation", "unbelievable", "x" * 60] * 300
    ids, _ = VARIED.encode([" ".join(words)], [11])
    alone = [VARIED.segment(w, v) for w, v in zip(words, occurrences([11], np.array([len(words)])).tolist())]
    assert ids.tolist() == [i for x in alone for i in x]
    assert len(set(map(tuple, alone[::3]))) > 4


def test_repeated_documents_vary(spark):
    docs = spark.createDataFrame([(1, "unbelievable segmentation of words " * 20)] * 3, "doc_id long, text string")
    assert len({tuple(r.pieces) for r in encode_documents(docs, MODEL).collect()}) == 3


def test_memory_follows_neither_the_length_of_documents_nor_their_number():
    rng, coder = random.Random(3), PieceCoder(MODEL)
    texts = pa.array([None, ""] + [" ".join(f"w{rng.randrange(10 ** 7)}" for _ in range(5000)) for _ in range(200)])
    seen = []
    tracemalloc.start()
    for at, rows in slices(texts):
        some = [t or "" for t in texts.slice(at, rows).to_pylist()]
        ids, counts = coder.encode(some, range(at, at + rows))
        assert len(counts) == rows and len(ids) == counts.sum()
        seen += range(at, at + rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == list(range(len(texts))) and peak < 250e6  # all at once: 680e6
