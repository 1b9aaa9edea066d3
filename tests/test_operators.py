"""Edge cases of the small operators: units, rounding, distinct tuples, the station join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationwx.functions.columns import round_to_integer, scale_units
from stationwx.operators import validation
from stationwx.operators.joins import enrich_with_stations
from stationwx.operators.stats import approx_count_distinct_rows, count_distinct_rows
from stationwx.sources import csv


def test_tenths_divide_exactly(spark):
    df = spark.createDataFrame([(3,), (-1,), (None,)], "TMAX int")
    got = [r.temp_max for r in scale_units(df, {"temp_max": "TMAX"}).collect()]
    assert got == [0.3, -0.1, None]


def test_rounding_is_half_away_from_zero(spark):
    values = [2.5, -2.5, 0.5, -0.4, -999.9, None, float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, Elevation double")
    got = [r.Elevation for r in round_to_integer(df, ["Elevation"]).orderBy("i").collect()]
    assert got == [3, -3, 1, 0, -1000, None, None]


def test_distinct_tuples_count_nulls(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (1.0, None), (None, None), (None, 1.0), (-0.0, 0.0), (0.0, 0.0)],
                               "Latitude double, Longitude double")
    assert count_distinct_rows(df, ["Latitude", "Longitude"]).first()[0] == 5
    assert approx_count_distinct_rows(df, ["Latitude", "Longitude"]).first()[0] == 5


def test_station_join_multiplies_and_keeps_unmatched(spark):
    obs = spark.createDataFrame([("a",), ("b",), (None,)], "ID string")
    cat = spark.createDataFrame([("a", "A1"), ("a", "A2"), (None, "N")], "station_id string, name string")
    rows = enrich_with_stations(obs, cat).collect()
    assert len(rows) == 4
    assert sorted((r.ID or "", r.Location or "") for r in rows) == [("", ""), ("a", "A1"), ("a", "A2"), ("b", "")]


def test_station_join_without_broadcast_gives_the_same_rows(spark, small):
    obs = spark.read.parquet(f"{small}/observations.parquet")
    from stationwx.plans.catalog import station_catalog

    cat = station_catalog(spark, small)
    a = enrich_with_stations(obs, cat)
    b = enrich_with_stations(obs, cat, broadcast_max_rows=0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioned_csv_is_written_without_sorting(spark, scratch):
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "concat('p', id % 3) AS part")
    before = spark.conf.get(csv.OPEN_FILES_CONF)
    with csv._open_files(spark):
        assert int(spark.conf.get(csv.OPEN_FILES_CONF)) >= 3
    csv.write_csv(rows, f"{scratch}/parts", partition_by=["part"])
    assert spark.conf.get(csv.OPEN_FILES_CONF) == before
    found = csv.read_csv(spark, f"{scratch}/parts", schema="id long, part string")
    assert found.exceptAll(rows).count() == 0 and found.count() == 100


def test_duplicates_are_grouped_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(validation, "ROWS_PER_TASK", 10)
    rows = spark.range(200).selectExpr("concat('S', id % 150) AS ID", "date'2020-01-01' AS DATE", "id % 150 AS TMAX")
    found = validation.duplicate_observations(rows, ["ID", "DATE", "TMAX"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(ID" in plan and ", 20)" in plan
    assert {(r["rows"], r["distinct_rows"]) for r in found.collect()} == {(2, 1)} and found.count() == 50
