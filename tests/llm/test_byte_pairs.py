"""Batched byte-pair merges equal the library that the tokenizer file is for."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.byte_pairs import BytePairCoder, decode_documents, document_tokens, encode_documents
from tessera.sources.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY, CODER = Tokenizer.from_file(FILE), BytePairCoder(FILE)
TEXTS = ["The unbelievable segmentation of words", "  two  gaps   and a tail  ", "it's we'll\n\n\tDON'T 12345 $%^", "a" * 5001,
         "x <|endoftext|><|endoftext|> y<|endoftext|>", "Größe élève 漢字漢字 \U0001F600 \x00 \x1c \x85  ࢏", "", " ", "\n", "\r\n \n",
         "abcab" * 700, "<|endoftext", "ab  c  d", "1 a ! b  "]


def check(texts):
    ids, counts = CODER.encode(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1]) if texts else []):
        want = LIBRARY.encode(text, add_special_tokens=False).ids
        assert got.tolist() == want, text[:80]
        assert CODER.decode(got) == LIBRARY.decode(want, skip_special_tokens=False) == text


def test_chosen_texts():
    check(TEXTS)
    check([])


@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])) | st.text("aaabs'  \n\t1!é漢<|endoftext|>"), max_size=8))
@settings(max_examples=400, deadline=None)
def test_any_text(texts):
    check(texts)


def test_part_of_a_character_decodes_as_the_library_does():
    ids = LIBRARY.encode("漢", add_special_tokens=False).ids[:1]
    assert CODER.decode(np.array(ids)) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_a_file_with_other_rules_is_refused():
    with pytest.raises(ValueError):
        BytePairCoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_documents(spark, sf001):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)] + [(None, None, None), (3, TEXTS[3], "other")]
    coded = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), FILE)
    out = decode_documents(coded, FILE).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in out) == sorted(
        (-1 if i is None else i, t or "") for i, t, _ in rows)
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, [64])], "doc_id long, ids array<int>")
    assert [r.text for r in decode_documents(nulls, FILE).collect()] == ["", "a"]


def test_digests_of_the_corpus(spark, sf001):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for r in read_table(spark, sf001, "documents").collect():
        ids = LIBRARY.encode(r.text or "", add_special_tokens=False).ids
        want[r.doc_id] = len(ids), sha(",".join(map(str, ids))), sha(LIBRARY.decode(ids, skip_special_tokens=False))
    assert {r.doc_id: tuple(r)[1:] for r in document_tokens(spark, sf001).collect()} == want
