"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns; the last returns token pieces with their places in the sequences. ``run``
writes every stage's result as Parquet under the shared working folder and reads it back,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.common import read_corpus
from tillwise.llm.exact_dedup import drop_copies
from tillwise.llm.mixing import mix_sources
from tillwise.llm.near_duplicates import keep_one_of_each_class
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality_rules import keep_good_documents
from tillwise.llm.queries import learned_limits
from tillwise.session import job_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word, repetition and compression rules, with limits from the labels if there are any."""
    return keep_good_documents(docs, learned_limits(spark, sf_dir, docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near duplicates", near_dedup),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    folder = job_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
