"""The whole preparation of a small corpus."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.pieces import PieceCoder
from tessera.session import work_path


@pytest.fixture
def folder(spark, sf001):
    """Documents with odd rows among them, and their labels."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    some = docs.filter("doc_id % 3 = 0")
    null = [F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema.fields]
    empty = some.limit(5).withColumns({"text": F.lit(""), "source": F.lit(None).cast("string"), "doc_id": F.col("doc_id") + 10 ** 6})
    path = work_path(spark, "test_pipeline")
    docs.unionByName(some).unionByName(docs.limit(3).select(*null)).unionByName(empty).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_hand_on_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.text for r in docs.select("text").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.staged(stage(spark, docs, folder), work_path(spark, "test_stage"))
        assert out.columns == docs.columns and 0 < out.count(), name
        if name == "near-duplicate removal":
            assert out.count() == out.select("text").distinct().count()
        if name != "repeated passages":
            assert {r.text for r in out.select("text").collect()} <= texts, name
        texts, docs = {r.text for r in out.select("text").collect()}, out
    coder = PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = corpus_pipeline.encode(spark, docs, folder).collect()
    assert sorted(coder.decode(r.pieces) for r in pieces) == sorted(r.text or "" for r in docs.collect())


def test_stages_without_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), folder)
        assert out.count() == 0, name
        assert name == "piece encoding" or out.columns == docs.columns
