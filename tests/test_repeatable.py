"""Results that must not depend on file layout, cores, repeated rows or interrupted runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from stationwx.plans.catalog import deduplicate_station_catalog
from stationwx.plans.cleaning import station_climate_anomalies, station_monthly_climate
from stationwx.plans.feed import store_observations
from stationwx.schemas import CATALOG_COLUMNS
from stationwx.sources.partitioned import pending_folder, read_if_exists, upsert_partitions
from stationwx.sources.tables import read_observations, with_source_position


def test_rows_of_a_partitioned_table_have_their_own_identity(spark, tiny, scratch):
    path = f"{scratch}/observations"
    store_observations(read_observations(spark, tiny), path)
    rows = with_source_position(spark.read.parquet(path), path, "file", "row")
    assert rows.select("file", "row").distinct().count() == rows.count()
    copy = shutil.copytree(path, f"{scratch}/elsewhere/observations")
    moved = with_source_position(spark.read.parquet(copy), copy, "file", "row")
    assert rows.select("file", "row").exceptAll(moved.select("file", "row")).count() == 0


def table(spark, rows):
    return spark.createDataFrame(rows, "month string, k int, v int")


def test_upsert_continues_after_a_stop_between_delete_and_rename(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    table(spark, [("2024-01", 1, 1), ("2024-02", 2, 2)]).write.partitionBy("month").parquet(path)

    def merge(old, changes):
        columns = ["month", "k", "v"]
        return old.select(columns).union(changes.select(columns)).groupBy("month", "k").agg(F.max("v").alias("v"))

    def stop_halfway(df, target, column):
        os.rename(f"{target}/month=2024-01", f"{scratch}/lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr("stationwx.sources.partitioned.overwrite_partitions", stop_halfway)
        with pytest.raises(KeyboardInterrupt):
            upsert_partitions(spark, path, table(spark, [("2024-01", 3, 3)]), "month", merge)
    assert spark.read.parquet(path).count() == 1
    for _ in range(2):
        upsert_partitions(spark, path, table(spark, [("2024-01", 4, 4)]), "month", merge)
        assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
    assert len(os.listdir(pending_folder(path))) == 1


def test_only_a_missing_table_counts_as_missing(spark, scratch):
    assert read_if_exists(spark, f"{scratch}/none") is None
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("this is not a Parquet file, made up for the test")
    with pytest.raises(Exception):
        read_if_exists(spark, f"{scratch}/broken.parquet")


def test_repeated_rows_do_not_weigh_in_the_climate(spark):
    day, next_day = dt.date(2024, 5, 1), dt.date(2023, 5, 2)
    rows = [("S", day, 20.0, 10.0, 0)] * 5 + [("S", day, 22.0, 12.0, 4), ("S", next_day, 11.0, 1.0, 8)]
    clean = spark.createDataFrame(rows, "ID string, DATE date, temp_max double, temp_min double, Precipitation int")
    assert [tuple(r) for r in station_monthly_climate(clean).collect()] == [("S", 5, 2, 16.0, 6.0, 5.0)]
    found = {r["DATE"]: tuple(r[5:]) for r in station_climate_anomalies(clean).collect()}
    assert found == {day: (5.0, 5.0, -3.0, 2), next_day: (-5.0, -5.0, 3.0, 2)}


def test_unknown_elevation_counts_as_missing(spark):
    line = dict.fromkeys(CATALOG_COLUMNS) | {"station_id": "S", "latitude": 1.0, "longitude": 2.0}
    rows = [line | {"elevation": -999.9, "name": "A"}, line | {"elevation": 5.0, "name": "B"}]
    columns = ", ".join(
        f"{c} {'double' if c in ('latitude', 'longitude', 'elevation') else 'string'}" for c in CATALOG_COLUMNS
    )
    found = deduplicate_station_catalog(spark.createDataFrame(rows, columns)).first()
    assert (found["name"], found["elevation"], found["lines"]) == ("B", 5.0, 2)
