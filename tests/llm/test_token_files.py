"""Token files: exact round trips and the tokenizer's own ids."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import ans
from tessera.llm.token_files import byte_pair_encoder, read_tokens, write_tokens
from tessera.session import work_path

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["A plain line, isn't it?", "two  gaps   here", " lead", "tail ", "tail  ", "", None, "a\n b", "a \n \nb", "a \nb\n\n c",
         "x  y   z", "é" * 50, "1 22 333", "\x00 \x00", "<|endoftext|> x", "long " * 30_000, "A plain line, isn't it?"]


def test_ids_survive_coding():
    rng = np.random.default_rng(3)
    for n, top in [(1, 1), (31, 2), (32, 60_000), (70_000, 300), (100_001, 50_000)]:
        ids = (rng.random(n) ** 4 * top).astype(np.int64)
        segment = ans.encode(ids)
        assert (ans.decode(segment) == ids).all()
    part = ans.decode(segment, 2, 4)
    assert (part == ids[2 * 16384:4 * 16384]).all()
    words = bytearray(segment["words"])
    words[100] ^= 1
    with pytest.raises(ValueError):
        ans.decode(segment | {"words": bytes(words)})


def test_words_give_the_ids_of_whole_texts():
    texts = [t or "" for t in TEXTS]
    ids, counts = byte_pair_encoder(FILE)(texts)
    want = [x.ids for x in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == [i for x in want for i in x]


@pytest.mark.parametrize("segment_tokens", [50, 1_000_000])
def test_files_hold_every_document_in_order(spark, segment_tokens):
    rows = [(i * 7 % 17, t) for i, t in enumerate(TEXTS)]
    path = work_path(spark, "token-test")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, FILE, segment_tokens=segment_tokens)
    tokenizer, start = Tokenizer.from_file(FILE), 0
    for row, (doc_id, text) in zip(read_tokens(spark, path).orderBy("doc_id").collect(), sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert row == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_no_documents(spark):
    path = work_path(spark, "token-test")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert read_tokens(spark, path).count() == 0
