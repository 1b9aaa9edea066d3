"""Alerts on feed temperatures that are far from what their station usually reports.

The yardstick is a table of monthly means and deviations per station, written before the stream
starts and read by every later run, so an alert never depends on when its message was judged.
Alerts are appended by message key: a repeated batch or a redelivered copy adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators.feed import normalize_elements, utc_day
from stationwx.operators.joins import broadcast_if_bounded
from stationwx.plans.cleaning import clean_from, station_days
from stationwx.schemas import FEED_SCHEMA
from stationwx.session import new_run_dir
from stationwx.sources.partitioned import append_new_keys, read_if_exists
from stationwx.streaming.common import parquet_stream, run_available, table_stream_path
from stationwx.streaming.feed import FILES_PER_BATCH

ALERT_COLUMNS = ["msg_id", "station_id", "obs_date", "element", "temperature", "monthly_mean", "received_at"]
ALERT_SCHEMA = (
    "msg_id bigint, station_id string, obs_date date, element string,"
    " temperature double, monthly_mean double, received_at timestamp"
)
CLIMATE_BROADCAST_MAX_ROWS = 2_000_000


def usual_temperatures(days: DataFrame) -> DataFrame:
    """Mean and sample deviation per station, calendar month and element, from two days on."""
    return (
        days.withColumnsRenamed({"temp_max": "TMAX", "temp_min": "TMIN"})
        .unpivot(["ID", "DATE"], ["TMAX", "TMIN"], "element", "value")
        .groupBy("ID", F.month("DATE").alias("month"), "element")
        .agg(F.avg("value").alias("monthly_mean"), F.stddev_samp("value").alias("deviation"), F.count("value").alias("n"))
        .where("n >= 2")
        .drop("n")
    )


def unusual_readings(feed: DataFrame, usual: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Messages whose temperature lies more than so many deviations from the monthly mean."""
    temperatures = normalize_elements(feed).where(F.col("element").isin("TMAX", "TMIN") & F.col("value").isNotNull())
    judged = temperatures.withColumns({"temperature": F.col("value") / 10, "month": F.month("obs_date")}).join(
        usual.withColumnRenamed("ID", "station_id"), ["station_id", "month", "element"]
    )
    return judged.where(
        F.abs(F.col("temperature") - F.col("monthly_mean")) > deviations * F.col("deviation")
    ).select(*ALERT_COLUMNS)


def watch_feed(
    spark: SparkSession,
    source: str,
    climate_path: str,
    alerts_path: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Append an alert for every unusual message that has arrived since the last run."""
    usual = broadcast_if_bounded(spark.read.parquet(climate_path), CLIMATE_BROADCAST_MAX_ROWS)
    alerts = unusual_readings(parquet_stream(spark, source, FEED_SCHEMA, max_files_per_trigger), usual)
    alerts = alerts.withColumn("arrival_month", F.date_format(utc_day(F.col("received_at")), "yyyy-MM"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            append_new_keys(batch.sparkSession, alerts_path, batch, "msg_id", "arrival_month")
        finally:
            batch.unpersist()

    run_available(alerts.writeStream.foreachBatch(write_batch), checkpoint)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts so far; none if no message was unusual yet."""
    alerts = read_if_exists(spark, alerts_path)
    return alerts.select(*ALERT_COLUMNS) if alerts else spark.createDataFrame([], ALERT_SCHEMA)


def feed_unusual_readings_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the reading feed by the climate of the folder's observations.

    A second run with the same ``out_dir`` keeps the climate table and goes on where the first stopped.
    """
    run = out_dir or new_run_dir(spark, "feed_alerts")
    if read_if_exists(spark, f"{run}/climate") is None:
        usual_temperatures(station_days(clean_from(spark, data_dir))).write.mode("overwrite").parquet(f"{run}/climate")
    watch_feed(
        spark, table_stream_path(data_dir, "reading_feed"), f"{run}/climate", f"{run}/alerts", f"{run}/_checkpoint"
    )
    return read_alerts(spark, f"{run}/alerts")
