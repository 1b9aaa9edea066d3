"""A bounded, repeatable sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents, or all if fewer.

    Rows are chosen by a hash of ``doc_id``, so the same ones come back on every run. The
    label table is thinned before the join, which therefore never moves the texts. Null
    labels are left out.
    """
    named = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    named = named.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, rows / max(1, named.count()))
    draw = F.pmod(F.xxhash64("_id", F.lit(label)), F.lit(1_000_000))
    chosen = named.where(draw < int(share * 1_000_000)).dropDuplicates(["_id"])
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).drop("_id")
