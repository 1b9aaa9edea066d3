"""Streaming jobs over arriving observations: station count, enrichment, cleaning, sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.functions.columns import scale_units
from stationwx.operators.joins import enrich_with_stations
from stationwx.operators.outliers import CleaningFences, cleaning_fences
from stationwx.operators.sampling import sample_rows
from stationwx.plans.catalog import station_catalog
from stationwx.plans.cleaning import finish_clean, joined_from, joined_observations
from stationwx.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, TEMPERATURE_COLUMNS
from stationwx.session import new_run_dir
from stationwx.sources.tables import table_path, with_source_position
from stationwx.streaming.common import parquet_stream, run_available, table_stream_path


def observation_stream(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Observations from the files that match ``source``.

    With ``table``, the folder or file that holds them, each row also has its stable identity,
    ``_src_file`` and ``_src_row``.
    """
    stream = parquet_stream(spark, source, OBSERVATION_SCHEMA)
    return with_source_position(stream, table, "_src_file", "_src_row") if table else stream


def append_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append through the file sink, whose commit log makes each batch visible exactly once."""
    run_available(stream.writeStream.format("parquet").option("path", sink), checkpoint)


def running_station_count(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Keep the count of distinct coordinate pairs seen so far in a one-row table.

    The stream keeps the distinct pairs (about one per station) as state. Grouping combines
    in every task before the shuffle, so a station with a large share of the rows sends one
    row per task. Each batch rewrites the one-row result, so replays are harmless.
    """
    counts = (
        observation_stream(spark, source)
        .groupBy("Latitude", "Longitude")
        .agg(F.count(F.lit(1)).alias("readings"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("stations")).write.mode("overwrite").parquet(sink)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)


def stream_count_stations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "stream_station_count")
    running_station_count(spark, table_stream_path(data_dir, "observations"), f"{run}/count", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/count")


def stream_enrich_observations_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arriving observations left-joined to the fixed station catalog (stream-static join)."""
    run = out_dir or new_run_dir(spark, "stream_enrich")
    stream = observation_stream(spark, table_stream_path(data_dir, "observations"))
    enriched = enrich_with_stations(stream, station_catalog(spark, data_dir))
    append_to_files(enriched, f"{run}/enriched", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/enriched")


def clean_stream(stream: DataFrame, catalog: DataFrame, fences: CleaningFences) -> DataFrame:
    """Arriving observations cleaned against fences fixed beforehand."""
    joined = joined_observations(stream, catalog)
    kept = joined.where(fences.predicate() & F.col("Precipitation").isNotNull())
    return finish_clean(kept)


def stream_clean_with_fixed_fences_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fences from a batch run over the same data, then a stream cleaned against them."""
    run = out_dir or new_run_dir(spark, "stream_clean")
    fences = cleaning_fences(joined_from(spark, data_dir), TEMPERATURE_COLUMNS)
    stream = observation_stream(spark, table_stream_path(data_dir, "observations"))
    append_to_files(clean_stream(stream, station_catalog(spark, data_dir), fences), f"{run}/clean", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/clean")


def stream_sample_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a 1% sample (seed 42) of arriving observations to a table."""
    run = out_dir or new_run_dir(spark, "stream_sample")
    table = table_path(data_dir, "observations")
    stream = observation_stream(spark, table_stream_path(data_dir, "observations"), table)
    sample = sample_rows(stream, 0.01, 42, key=["_src_file", "_src_row"]).select(*OBSERVATION_COLUMNS)
    append_to_files(sample, f"{run}/sample", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/sample")
