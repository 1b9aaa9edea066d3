"""Each query with a SQL statement of its result agrees with DuckDB, row for row."""

from __future__ import annotations

import pytest

from stationwx.plans import catalog, cleaning, places, stations
from stationwx.plans.oracle import sql_text
from tests.conftest import assert_same_rows, duck_for

QUERIES = {
    "build_station_catalog": catalog.build_station_catalog_job,
    "station_catalog_csv_round_trip": catalog.station_catalog_csv_round_trip_job,
    "catalog_duplicate_ids": catalog.catalog_duplicate_ids_job,
    "catalog_malformed_lines": catalog.catalog_malformed_lines_job,
    "station_catalog_deduplicated": catalog.station_catalog_deduplicated_job,
    "enrich_with_stations": cleaning.enrich_with_stations_job,
    "temperature_quartiles": cleaning.temperature_quartiles_job,
    "iqr_fences": cleaning.iqr_fences_job,
    "iqr_survivor_moments": cleaning.iqr_survivor_moments_job,
    "zscore_fences": cleaning.zscore_fences_job,
    "remove_outliers_iqr": cleaning.remove_outliers_iqr_job,
    "remove_outliers_zscore": cleaning.remove_outliers_zscore_job,
    "remove_outliers": cleaning.remove_outliers_job,
    "drop_incomplete": cleaning.drop_incomplete_job,
    "rejected_observations": cleaning.rejected_observations_job,
    "plausible_temperature_rows": cleaning.plausible_temperature_rows_job,
    "count_stations": stations.count_stations_job,
    "distinct_coordinates": stations.distinct_coordinates_job,
    "duplicate_observations": stations.duplicate_observations_job,
    "unmatched_observation_ids": stations.unmatched_observation_ids_job,
    "station_coordinate_changes": stations.station_coordinate_changes_job,
    "shared_coordinates": stations.shared_coordinates_job,
    "nearest_place": places.nearest_place_job,
    "geocode_clean_observations": places.geocode_clean_observations_job,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    expected = duck_for(data).execute(sql_text(name)).fetchall()
    got = QUERIES[name](spark, data)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_monthly_climate_matches_sql(spark, request, folder):
    # Means summed in another order may differ in the last bits, so they compare
    # within a relative 1e-9; keys and day counts compare exactly.
    data = request.getfixturevalue(folder)
    expected = {
        (r[0], r[1]): r[2:]
        for r in duck_for(data).execute(sql_text("station_monthly_climate")).fetchall()
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in cleaning.station_monthly_climate_job(spark, data).collect()}
    assert set(got) == set(expected)
    for key, (days, *means) in got.items():
        assert days == expected[key][0]
        assert means == pytest.approx(list(expected[key][1:]), rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_climate_anomalies_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = {(r[0], r[1]): r[2:] for r in duck_for(data).execute(sql_text("station_climate_anomalies")).fetchall()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in cleaning.station_climate_anomalies_job(spark, data).collect()}
    assert set(got) == set(expected)
    for key, values in got.items():
        assert values == pytest.approx(expected[key], rel=1e-9, abs=1e-6)
