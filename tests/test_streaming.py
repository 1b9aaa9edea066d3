"""Observation streams end in the same rows as the batch queries."""

from __future__ import annotations

from stationwx.plans.feed import store_observations
from stationwx.plans.oracle import sql_text
from stationwx.streaming import observations as obs_stream
from tests.conftest import assert_same_rows, duck_for


def test_stream_station_count(spark, small, scratch):
    got = obs_stream.stream_count_stations_job(spark, small, scratch)
    assert_same_rows(got, duck_for(small).execute(sql_text("count_stations")).fetchall())


def test_stream_enrichment(spark, odd, scratch):
    got = obs_stream.stream_enrich_observations_job(spark, odd, scratch)
    assert_same_rows(got, duck_for(odd).execute(sql_text("enrich_with_stations")).fetchall())


def test_stream_clean_with_fixed_fences(spark, small, scratch):
    got = obs_stream.stream_clean_with_fixed_fences_job(spark, small, scratch)
    assert_same_rows(got, duck_for(small).execute(sql_text("clean_observations")).fetchall())


def test_stream_sample_is_a_sub_multiset_of_plausible_size(spark, small, scratch):
    got = obs_stream.stream_sample_observations_job(spark, small, scratch)
    obs = spark.read.parquet(f"{small}/observations.parquet")
    n, k = obs.count(), got.count()
    assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert got.exceptAll(obs).count() == 0


def test_streamed_rows_of_a_partitioned_table_have_their_own_identity(spark, small, scratch):
    obs = spark.read.parquet(f"{small}/observations.parquet").limit(3000)
    table = f"{scratch}/observations.parquet"
    store_observations(obs, table)
    stream = obs_stream.observation_stream(spark, f"{scratch}/observations.parque[t]", table)
    obs_stream.append_to_files(stream, f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/out")
    assert rows.select("_src_file", "_src_row").distinct().count() == rows.count() == 3000
