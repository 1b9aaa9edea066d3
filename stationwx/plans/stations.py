"""Station counts and observation data-quality reports.

A station is a distinct (Latitude, Longitude) pair: two keys at one point count
once and one key at two points counts twice. Pairs with NULLs count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators.stats import approx_count_distinct_rows, count_distinct_rows, distinct_rows
from stationwx.operators.validation import (
    COORDINATES,
    duplicate_observations,
    shared_coordinates,
    station_coordinate_changes,
    unmatched_observation_ids,
)
from stationwx.plans.catalog import station_catalog
from stationwx.sources.tables import read_observations


def count_stations(obs: DataFrame) -> DataFrame:
    return count_distinct_rows(obs, COORDINATES, alias="stations")


def count_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_stations(read_observations(spark, data_dir))


def distinct_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(read_observations(spark, data_dir), COORDINATES)


def approx_count_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the station count (1% relative standard deviation)."""
    est = approx_count_distinct_rows(read_observations(spark, data_dir), COORDINATES, "stations")
    return est.select(F.col("stations").cast("long"))


def duplicate_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_observations(read_observations(spark, data_dir))


def unmatched_observation_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_observation_ids(read_observations(spark, data_dir), station_catalog(spark, data_dir))


def station_coordinate_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coordinate_changes(read_observations(spark, data_dir))


def shared_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_coordinates(read_observations(spark, data_dir))
