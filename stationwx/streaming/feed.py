"""Streaming ingestion of the reading feed and the daily wide table kept from it.

Ingestion normalises element codes, quarantines unknown codes, and appends each
message once to a feed table partitioned by arrival month (UTC), with the arrival
day as a column. Redelivered copies are identical, arrival time included, so a copy
always falls in the partition of its original: checking only the partitions a batch
touches removes copies across batches exactly, with no unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators.feed import (
    is_known_element,
    latest_by_element,
    latest_by_element_union,
    normalize_elements,
    utc_day,
    wide_values,
)
from stationwx.schemas import FEED_COLUMNS, FEED_SCHEMA
from stationwx.session import checkpointed, new_run_dir
from stationwx.sources.partitioned import append_new_keys, upsert_partitions
from stationwx.streaming.common import parquet_stream, run_available, table_stream_path

#: Files per batch, which bounds what a first run over a long feed holds at once.
FILES_PER_BATCH = 64


def arrival_counts(feed_table: DataFrame) -> DataFrame:
    """Distinct messages and stations per UTC arrival day (daily windows) and element."""
    return (
        feed_table.groupBy(F.window("received_at", "1 day").alias("w"), "element")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("station_id").alias("stations"))
        .select(utc_day(F.col("w.start")).alias("arrival_day"), "element", "messages", "stations")
    )


def refresh_arrival_counts(spark: SparkSession, feed_path: str, counts_path: str, batch: DataFrame) -> None:
    """Recount the arrival days present in ``batch`` from the stored feed.

    Only the touched days are recounted: a month range prunes the feed's partitions
    and a semi join with the batch's days (one row per calendar day, so a bounded
    broadcast) keeps their rows. Their months in the small counts table are
    rewritten with the other days kept.
    """
    days = F.broadcast(batch.select("arrival_day").distinct())
    span = days.agg(F.min("arrival_day").alias("lo"), F.max("arrival_day").alias("hi")).first()
    if span["lo"] is None:
        return
    months = F.col("arrival_month").between(span["lo"].strftime("%Y-%m"), span["hi"].strftime("%Y-%m"))
    stored = spark.read.parquet(feed_path).where(months).join(days, "arrival_day", "left_semi")
    counts = arrival_counts(stored).withColumn("arrival_month", F.date_format("arrival_day", "yyyy-MM"))
    fresh = checkpointed(counts)  # a few rows a day, used several times below

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        return old.join(days, "arrival_day", "left_anti").unionByName(new)

    upsert_partitions(spark, counts_path, fresh, "arrival_month", merge)


def ingest_feed(
    spark: SparkSession,
    source: str,
    feed_path: str,
    quarantine_path: str,
    checkpoint: str,
    counts_path: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Append every newly arrived message once to ``feed_path``; unknown codes go to quarantine.

    With ``counts_path`` the per-day arrival counts of the days each batch touches
    are recomputed from the stored feed, so a replayed batch recounts, never adds.
    """
    stream = normalize_elements(parquet_stream(spark, source, FEED_SCHEMA, max_files_per_trigger))
    stream = stream.withColumn("arrival_day", utc_day(F.col("received_at"))).withColumn(
        "arrival_month", F.date_format("arrival_day", "yyyy-MM")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            known = batch.where(is_known_element())
            unknown = batch.where(~is_known_element() | F.col("element").isNull())
            append_new_keys(session, feed_path, known, "msg_id", "arrival_month")
            append_new_keys(session, quarantine_path, unknown, "msg_id", "arrival_month")
            if counts_path:
                refresh_arrival_counts(session, feed_path, counts_path, known)
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_feed_table(spark: SparkSession, feed_path: str) -> DataFrame:
    return spark.read.parquet(feed_path).select(*FEED_COLUMNS)


def upsert_daily_wide(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Keep a per-station, per-day table of each element's latest reading current.

    Each batch is reduced to per-element latest structs and max-merged into the
    months of ``obs_date`` it touches. The merge is commutative and idempotent, so
    batch boundaries, replays and late corrections all end in the same table.
    """
    stream = parquet_stream(spark, source, FEED_SCHEMA, max_files_per_trigger)

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if old is None else old.unionByName(new)
        return latest_by_element_union(rows).withColumn("month", F.date_format("obs_date", "yyyy-MM"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        msgs = normalize_elements(batch).where(is_known_element())
        changes = latest_by_element(msgs).withColumn("month", F.date_format("obs_date", "yyyy-MM")).persist()
        try:
            upsert_partitions(batch.sparkSession, table_path, changes, "month", merge)
        finally:
            changes.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_daily_wide(spark: SparkSession, table_path: str) -> DataFrame:
    return wide_values(spark.read.parquet(table_path))


def ingest_reading_feed_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into a deduplicated feed table and return the table."""
    run = out_dir or new_run_dir(spark, "feed_ingest")
    ingest_feed(spark, table_stream_path(data_dir, "reading_feed"), f"{run}/feed", f"{run}/quarantine", f"{run}/_checkpoint")
    return read_feed_table(spark, f"{run}/feed")


def feed_arrivals_per_day_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep distinct message and station counts per arrival day."""
    run = out_dir or new_run_dir(spark, "feed_arrivals")
    ingest_feed(
        spark,
        table_stream_path(data_dir, "reading_feed"),
        f"{run}/feed",
        f"{run}/quarantine",
        f"{run}/_checkpoint",
        counts_path=f"{run}/arrivals",
    )
    return spark.read.parquet(f"{run}/arrivals").select("arrival_day", "element", "messages", "stations")
