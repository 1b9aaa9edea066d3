"""Data-quality reports over observations and the station catalog.

Each report aggregates in two levels: a first grouping on the finest key collapses
repeated rows on the map side (so one station with a large share of the rows is
reduced before any shuffle), and a second grouping over that much smaller result
gives the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.operators.joins import broadcast_if_bounded
from stationwx.schemas import OBSERVATION_COLUMNS

COORDINATES = ["Latitude", "Longitude"]
KEY_BROADCAST_MAX_ROWS = 5_000_000
#: Whole rows grouped by one task, which take about 200 MB.
ROWS_PER_TASK = 500_000
LEAST_TASKS = 8


def both_present(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def duplicate_observations(obs: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Station-days with two or more rows: how many, and how many differ.

    Rows compare on all columns with NULL equal to NULL, so ``distinct_rows > 1``
    marks conflicting readings and ``distinct_rows == 1`` exact repeats. Most rows are
    distinct, so a task would hold nearly all of its input while grouping; rows are first
    dealt by station-day to as many tasks as keep each one small.
    """
    cols = cols or OBSERVATION_COLUMNS
    tasks = max(LEAST_TASKS, obs.count() // ROWS_PER_TASK)
    per_row = obs.repartition(tasks, "ID", "DATE").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("ID", "DATE")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
    )


def unmatched_observation_ids(
    obs: DataFrame, catalog: DataFrame, max_broadcast_rows: int = KEY_BROADCAST_MAX_ROWS
) -> DataFrame:
    """Observation station keys absent from the catalog (exact, case-sensitive), with row counts."""
    per_id = obs.groupBy("ID").agg(F.count(F.lit(1)).alias("rows"))
    keys = catalog.select(F.col("station_id").alias("ID")).where(F.col("ID").isNotNull()).distinct()
    return per_id.join(broadcast_if_bounded(keys, max_broadcast_rows), "ID", "left_anti")


def station_coordinate_changes(obs: DataFrame) -> DataFrame:
    """IDs reported at two or more complete coordinate pairs, with their date span."""
    per_pair = obs.groupBy("ID", *COORDINATES).agg(
        F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date")
    )
    return (
        per_pair.groupBy("ID")
        .agg(
            F.count(F.when(both_present(*COORDINATES), F.lit(1))).alias("pairs"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .where(F.col("pairs") >= 2)
    )


def shared_coordinates(obs: DataFrame) -> DataFrame:
    """Complete coordinate pairs reported under two or more station keys."""
    per_id = (
        obs.where(both_present(*COORDINATES))
        .groupBy(*COORDINATES, "ID")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_id.groupBy(*COORDINATES)
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("rows").alias("rows"))
        .where(F.col("ids") >= 2)
    )
