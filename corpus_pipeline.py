"""Prepare a corpus for training: from raw documents to piece ids.

Every stage takes (spark, docs, folder of tables) and returns the rows that go
on; all but the last keep the columns of the documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.line_quality import good_documents
from tessera.llm.mixing import mixed_documents
from tessera.llm.near_copies import one_per_class
from tessera.llm.passages import without_repeated_passages
from tessera.llm.pieces import encode_documents
from tessera.session import work_path
from tessera.sources.report import staged
from tessera.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents whose lines look bad to a model trained on the labels."""
    return good_documents(docs, read_table(spark, root, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return one_per_class(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    return without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw and repeat documents to the target weights of their sources."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into piece ids with merge dropout."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passages", cut_passages),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`, each written before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), work_path(spark, name.replace(" ", "-")))
    return docs
