"""Ready-made runs of the operators over the tables of a data folder.

Every function takes ``(spark, data_dir)`` and applies one operator, with the parameters
meant for production, to its whole table. Results carry ids and digests of what the
operator returns, so that they can be compared across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    near_dedup,
    ngram_lm,
    packing,
    quality,
    sharding,
    token_file,
    toxicity,
)
from stationwx.llm.common import read_documents
from stationwx.session import new_run_dir
from stationwx.sources.tables import read_table


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes, with each text's size and checksum."""
    sharded = sharding.shard_by_bytes(read_documents(spark, data_dir), shards=8)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), words=4, percent=80)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as token pieces packed into windows of 2048, each piece with its ids' checksum.

    The vocabulary file comes from the folder named in ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_documents(spark, data_dir), tokenizer_file, end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as written to a table of bit-packed token ids and read back, with checksums.

    The vocabulary file comes from the folder named in ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_run_dir(spark, "token-ids")
    token_file.write_tokens(read_documents(spark, data_dir), path, tokenizer_file, end_id=2)
    documents = token_file.read_tokens(spark, path)
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id, fixed across runs and systems."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model that learns from six folds of seven."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scores = ngram_lm.score_texts(docs, training=_fold(7) != 2)
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), *scores.columns[1:])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two folds of three."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(docs, docs.where(_fold(3) != 1), labels.where(_fold(3) != 1))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from the labels of three folds of four."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    scores = quality.score_quality(docs, docs.where(_fold(4) != 2), labels.where(_fold(4) != 2))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir))


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the number of edits between them."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(read_documents(spark, data_dir), benchmark)
