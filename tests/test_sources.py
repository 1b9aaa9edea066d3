"""Fixed-width parsing and CSV round trips on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from stationwx.plans.catalog import (
    catalog_malformed_lines,
    deduplicate_station_catalog,
    parse_station_catalog,
)
from stationwx.plans import cleaning
from stationwx.plans.cleaning import clean_observations_from_files_job
from stationwx.plans.oracle import sql_text
from stationwx.schemas import CATALOG_SCHEMA, OBSERVATION_COLUMNS
from stationwx.sources.csv import read_csv, read_observations_csv, write_csv
from tests.conftest import assert_same_rows, duck_for

# Made-up catalog lines: a full record, blank fields with quotes and a comma,
# a short non-ASCII line, a malformed line, a blank line and a carriage return.
LINES = [
    "ZZC00000001  40.1234 -105.5000 1650.5 CO NORTH RIDGE                    GSN HCN 01001",
    'ZZC00000002  -3.5000   12.2500   -2.5    LAKE "B", EAST                         72000',
    "ZZC00000003  38.7000   -9.1500   77.0    SÃO VALE",
    f"{'ZZC00000004':<11} {'N/A':>8} {'N/A':>9} {'-----':>6} VT SOUTH",
    "   ",
    "ZZC00000005  10.0000   20.0000 -999.9 AK CR NAME\r",
]


def _catalog(spark):
    return parse_station_catalog(spark.createDataFrame([(l,) for l in LINES], "line string"))


def test_fixed_width_fields(spark):
    rows = _catalog(spark).collect()
    assert len(rows) == len(LINES)
    assert rows[0].wmo_id == "01001" and rows[0].elevation == 1650.5 and rows[0].gsn_flag == "GSN"
    assert rows[1].name == 'LAKE "B", EAST' and rows[1].state is None and rows[1].wmo_id == "72000"
    assert rows[2].name == "SÃO VALE" and rows[2].gsn_flag is None and rows[2].wmo_id is None
    assert rows[3].latitude is None and rows[3].elevation is None and rows[3].state == "VT"
    assert all(v is None for v in rows[4])
    assert rows[5].name == "CR NAME" and rows[5].elevation == -999.9


def test_malformed_lines(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "line string")
    got = sorted((r.line, r.reason) for r in catalog_malformed_lines(df).collect())
    assert got == sorted([(LINES[3], "bad_number"), (LINES[4], "blank")])


def test_deduplicated_catalog_keeps_most_complete_line(spark):
    # Made-up lines: key 1 three times (bare, full, full again), key 2 twice with
    # equally complete lines, and the blank line, whose key is NULL.
    lines = [
        "ZZC00000001  40.1234 -105.5000",
        LINES[0],
        LINES[0],
        "ZZC00000002  -3.5000   12.2500   -2.5    LAKE B",
        "ZZC00000002  -4.5000   12.2500   -2.5    LAKE A",
        LINES[4],
    ]
    catalog = parse_station_catalog(spark.createDataFrame([(l,) for l in lines], "line string"))
    got = {r.station_id: r for r in deduplicate_station_catalog(catalog).collect()}
    assert set(got) == {"ZZC00000001", "ZZC00000002"}
    assert got["ZZC00000001"].lines == 3 and got["ZZC00000001"].wmo_id == "01001"
    assert got["ZZC00000002"].lines == 2 and got["ZZC00000002"].latitude == -4.5
    assert got["ZZC00000002"].name == "LAKE A"


def test_catalog_csv_round_trip_is_lossless(spark, scratch):
    catalog = _catalog(spark)
    write_csv(catalog, scratch + "/cat", single_file=True)
    parts = [f for f in os.listdir(scratch + "/cat") if f.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, scratch + "/cat", schema=CATALOG_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, catalog.collect()), key=str)


def test_observations_bind_by_header_name(spark, small, scratch):
    obs = spark.read.parquet(f"{small}/observations.parquet")
    shuffled = obs.select(*[obs[c].alias(c.lower()) for c in reversed(OBSERVATION_COLUMNS)])
    write_csv(shuffled, scratch + "/obs")
    back = read_observations_csv(spark, scratch + "/obs")
    assert back.columns == OBSERVATION_COLUMNS
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0


def test_missing_column_is_an_error(spark, small, scratch):
    obs = spark.read.parquet(f"{small}/observations.parquet").drop("SNWD")
    write_csv(obs, scratch + "/partial")
    with pytest.raises(ValueError):
        read_observations_csv(spark, scratch + "/partial")


def test_read_fixed_width_text_files(spark, scratch):
    from stationwx.schemas import CATALOG_LAYOUT, CATALOG_NUMERIC_FIELDS
    from stationwx.sources.fixed_width import read_fixed_width

    path = scratch + "/stations.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(LINES[:4]) + "\n")
    got = read_fixed_width(spark, path, CATALOG_LAYOUT, CATALOG_NUMERIC_FIELDS)
    expected = parse_station_catalog(spark.createDataFrame([(l,) for l in LINES[:4]], "line string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_cleaning_from_raw_files_equals_cleaning_the_tables(spark, odd, scratch):
    obs = spark.read.parquet(f"{odd}/observations.parquet")
    write_csv(obs.select(*reversed(obs.columns)).repartition(3), f"{scratch}/csv")
    spark.read.parquet(f"{odd}/station_lines.parquet").write.text(f"{scratch}/stations")
    expected = duck_for(odd).execute(sql_text("clean_observations")).fetchall()
    for _ in range(2):  # the second run replaces the first one's output
        got = clean_observations_from_files_job(spark, f"{scratch}/csv", f"{scratch}/stations", f"{scratch}/out")
        assert_same_rows(got, expected)
    assert read_csv(spark, f"{scratch}/out/stations").count() == spark.read.text(f"{scratch}/stations").count()
    for paths in ((f"{scratch}/none", f"{scratch}/stations"), (f"{scratch}/csv", f"{scratch}/none")):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            clean_observations_from_files_job(spark, *paths, f"{scratch}/other")


def test_raw_files_are_parsed_once(spark, scratch, monkeypatch):
    """Made-up readings: a repeated row, one without precipitation and one of an unlisted station."""
    row = "'ZZC00000001' ID, DATE'2020-01-01' DATE, 100 TMAX, 10 TMIN, 1 EVAP, 2 PRCP, 0 SNOW, 0 SNWD, 1D Latitude, 2D Longitude, 3D Elevation"
    rows = [row, row, row.replace("2 PRCP", "NULL PRCP"), row.replace("'ZZC00000001'", "'ZZC00000009'")]
    write_csv(spark.sql(" UNION ALL ".join(f"SELECT {r}" for r in rows)), f"{scratch}/csv")
    spark.createDataFrame([(LINES[0],)], "line string").write.text(f"{scratch}/stations")
    inputs, clean = [], cleaning.clean_observations

    def watched(*tables):
        inputs.extend(tables)
        assert all(t.storageLevel.useDisk and not t.storageLevel.useMemory for t in tables)
        return clean(*tables)

    monkeypatch.setattr(cleaning, "clean_observations", watched)
    got = clean_observations_from_files_job(spark, f"{scratch}/csv", f"{scratch}/stations", f"{scratch}/out")
    assert sorted((r.ID, r.Location) for r in got.collect() if r.Location) == [("ZZC00000001", "NORTH RIDGE")] * 2
    assert [r.ID for r in got.collect() if r.Location is None] == ["ZZC00000009"]
    assert len(inputs) == 2 and not any(t.storageLevel.useDisk for t in inputs)
