"""Batch jobs over the reading feed: latest readings, daily rows, lateness, copies, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators.feed import (
    accepted_messages,
    daily_wide,
    late_messages,
    latest_readings,
    merge_daily_into_observations,
    redelivered_messages,
)
from stationwx.plans.catalog import station_catalog
from stationwx.plans.cleaning import clean_observations
from stationwx.schemas import CLEAN_SCHEMA, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationwx.session import checkpointed, new_run_dir
from stationwx.sources.csv import read_csv, write_csv
from stationwx.sources.partitioned import rebalanced, retire_pending, upsert_partitions
from stationwx.sources.tables import read_table

#: A month with more observations is merged and written in several shares of its stations.
MONTH_ROWS_PER_TASK = 2_000_000
#: A merge has so many tasks that each sorts about this many rows, which take some 90 MB.
ROWS_PER_TASK = 500_000


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_feed")


def feed_latest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_readings(read_feed(spark, data_dir))


def feed_to_daily_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_wide(read_feed(spark, data_dir))


def feed_redelivered_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivered_messages(read_feed(spark, data_dir))


def feed_late_readings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write messages that arrive more than seven days late to a quarantine table."""
    out_dir = out_dir or new_run_dir(spark, "late_readings")
    late_messages(accepted_messages(read_feed(spark, data_dir))).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def merge_feed_into_observations(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """Observations with the feed's latest daily readings upserted by (ID, DATE)."""
    return merge_daily_into_observations(obs, daily_wide(feed))


def month_of(date_col: str = "DATE"):
    return F.date_format(F.col(date_col), "yyyy-MM")


def store_observations(obs: DataFrame, path: str) -> None:
    """Store observations as Parquet partitioned by month, the layout merges update in place.

    A table that was there before is replaced, and so is what a stopped merge left to finish.
    """
    retire_pending(obs.sparkSession, path)
    stored = rebalanced(obs.withColumn("month", month_of()), "month")
    stored.write.mode("overwrite").partitionBy("month").parquet(path)


def read_stored_observations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OBSERVATION_COLUMNS)


def merge_feed_into_stored_observations(spark: SparkSession, path: str, feed: DataFrame) -> None:
    """Upsert the feed's daily readings into the stored observation table in place.

    Only the months that the feed's days fall in are read and rewritten. Merging
    the same feed again rewrites the same rows.
    """
    daily = daily_wide(feed).withColumn("month", month_of()).persist()

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        target = old if old is not None else spark.createDataFrame([], OBSERVATION_SCHEMA)
        months, stored = max(1, new.select("month").distinct().count()), target.count()
        share = F.pmod(F.hash("ID"), F.lit(1 + stored // (months * MONTH_ROWS_PER_TASK)))
        tasks = max(spark.sparkContext.defaultParallelism, (stored + new.count()) // ROWS_PER_TASK)
        target, new = (df.withColumn("dealt", F.hash(month_of(), share)) for df in (target, new))
        merged = merge_daily_into_observations(target, new, ["dealt"], tasks)
        return merged.drop("dealt").withColumn("month", month_of())

    try:
        upsert_partitions(spark, path, daily, "month", merge, True)
    finally:
        daily.unpersist()


def clean_merged_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The cleaning job over observations with the feed's latest daily readings merged in.

    Corrections and late readings from the feed replace the exported values before
    any fence is measured, and station-days known only from the feed take part
    (without coordinates). Written as headered CSV, replacing earlier output.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_merged_observations")
    obs, feed = read_table(spark, data_dir, "observations"), read_feed(spark, data_dir)
    merged = checkpointed(merge_daily_into_observations(obs, checkpointed(daily_wide(feed))))
    write_csv(clean_observations(merged, station_catalog(spark, data_dir)), out_dir)
    return read_csv(spark, out_dir, schema=CLEAN_SCHEMA)
