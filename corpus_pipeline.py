"""Cleans a document table for training and packs what remains into token windows.

Toxic documents go first, then exact copies, near duplicates and documents with benchmark
passages. Every stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationwx.llm.common import read_documents, share_package, stored
from stationwx.llm.decontamination import drop_contaminated
from stationwx.llm.exact_dedup import keep_first_copies
from stationwx.llm.near_dedup import keep_one_per_group
from stationwx.llm.packing import pack_documents
from stationwx.llm.toxicity import drop_toxic
from stationwx.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic, learned from the folder's labels."""
    share_package(spark)
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    share_package(spark)
    return keep_first_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    share_package(spark)
    return keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the folder's benchmark."""
    share_package(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in windows of 2048; the vocabulary is in ``TOKENIZER_DIR``."""
    share_package(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
