"""Climate jobs against SQL statements, plain loops and made-up series with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from stationwx.operators.series import split_series
from stationwx.plans.cleaning import clean_from, station_climate_anomalies


def _clean(spark, rows):
    """Made-up clean rows: station, date, maximum, minimum, precipitation, position."""
    schema = "ID string, DATE date, temp_max double, temp_min double, Precipitation int, Latitude double, Longitude double"
    return spark.createDataFrame(rows, schema)


def test_planted_jumps_are_found_and_steady_series_stay_whole():
    rng = np.random.default_rng(3)
    series = rng.normal(size=300) * 0.3
    assert split_series(series) == [0]
    series[100:] += 2
    series[220:] -= 3
    assert split_series(series) == [0, 100, 220]
    assert split_series(np.zeros(100)) == split_series(np.array([1.0])) == [0]
    assert split_series(np.array([0.0] * 11 + [9.0] * 12)) == [0]  # too short a side
    assert split_series(np.array([0.0] * 12 + [9.0] * 12)) == [0, 12]


def test_anomalies_move_the_days_once(spark):
    days = spark.range(100).selectExpr(
        "concat('S', id % 3) AS ID", "date'2020-01-01' + int(id) AS DATE",
        "id * 1.0 AS temp_max", "id * 0.5 AS temp_min", "int(id % 4) AS Precipitation",
    )
    plan = station_climate_anomalies(days)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
