"""Prepare a document table for language-model training, stage by stage.

Each stage gets the documents that the one before it kept. All but the last return documents;
the last returns their places in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sellermargin.llm.exact_dedup import drop_copies
from sellermargin.llm.mixture import mixed_documents
from sellermargin.llm.near_dedup import drop_near_copies
from sellermargin.llm.packing import pack
from sellermargin.llm.tables import read
from sellermargin.llm.toxicity import drop_toxic, train, training_rows
from sellermargin.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds ordinary."""
    return drop_toxic(docs, train(training_rows(docs, read(spark, sf_dir, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn from their sources by weight, some of them twice, in random order."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all tokens in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below `sf_dir`; each result is stored as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
