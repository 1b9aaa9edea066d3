"""Naming station coordinates by the nearest place, in place of a per-row web geocoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.operators.joins import broadcast_if_bounded
from stationwx.operators.nearest import nearest_place
from stationwx.operators.validation import COORDINATES
from stationwx.plans.cleaning import clean_from
from stationwx.schemas import CLEAN_COLUMNS
from stationwx.session import checkpointed
from stationwx.sources.tables import read_observations, read_table

MAX_KM = 25.0
# The lookup has one row per distinct coordinate pair, about one per station.
LOOKUP_BROADCAST_MAX_ROWS = 5_000_000


def nearest_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct complete observed coordinate with the nearest place within 25 km."""
    obs = read_observations(spark, data_dir)
    return nearest_place(obs, read_table(spark, data_dir, "places"), MAX_KM)


def geocode(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach ``place_id`` and ``place_name`` by coordinates; rows and multiplicity unchanged."""
    names = lookup.select(*COORDINATES, "place_id", "place_name")
    return clean.join(
        broadcast_if_bounded(names, LOOKUP_BROADCAST_MAX_ROWS), COORDINATES, "left"
    ).select(*CLEAN_COLUMNS, "place_id", "place_name")


def geocode_clean_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations with the nearest place within 25 km of their coordinates."""
    lookup = checkpointed(nearest_place_job(spark, data_dir))
    return geocode(clean_from(spark, data_dir), lookup)
