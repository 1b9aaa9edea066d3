"""Run one job from the command line.

    spark-submit --py-files stationwx.zip -m stationwx clean_observations DATA_DIR [OUT_DIR]
    python -m stationwx model_weather DATA_DIR
    python -m stationwx clean_observations_from_files CSV_PATH [OUT_DIR] --stations TEXT_PATH

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory
and ``spark.checkpoint.dir`` are set by ``spark-submit`` or ``spark-defaults.conf``.
Jobs that write put their output in OUT_DIR (or a fresh folder below the output
root); the runner prints the number of result rows, or the rows of small results.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stationwx.plans import batch, catalog, cleaning, climate, feed, modelling, places, sampling, stations
from stationwx.streaming import alerts
from stationwx.streaming import feed as feed_stream
from stationwx.streaming import observations as observation_stream

JOBS = {
    "build_station_catalog": catalog.build_station_catalog_job,
    "catalog_duplicate_ids": catalog.catalog_duplicate_ids_job,
    "station_catalog_deduplicated": catalog.station_catalog_deduplicated_job,
    "catalog_malformed_lines": catalog.catalog_malformed_lines_job,
    "clean_observations": cleaning.clean_observations_job,
    "rejected_observations": cleaning.rejected_observations_job,
    "approx_clean_observations": cleaning.approx_clean_observations_job,
    "remove_outliers_iqr": cleaning.remove_outliers_iqr_job,
    "remove_outliers_zscore": cleaning.remove_outliers_zscore_job,
    "remove_outliers": cleaning.remove_outliers_job,
    "drop_incomplete": cleaning.drop_incomplete_job,
    "plausible_temperature_rows": cleaning.plausible_temperature_rows_job,
    "iterated_zscore_trim": cleaning.iterated_zscore_trim_job,
    "enrich_with_stations": cleaning.enrich_with_stations_job,
    "approx_temperature_quartiles": cleaning.approx_temperature_quartiles_job,
    "temperature_quartiles": cleaning.temperature_quartiles_job,
    "iqr_fences": cleaning.iqr_fences_job,
    "zscore_fences": cleaning.zscore_fences_job,
    "station_monthly_climate": cleaning.station_monthly_climate_job,
    "station_climate_anomalies": cleaning.station_climate_anomalies_job,
    "neighbour_temperature_gaps": climate.neighbour_temperature_gaps_job,
    "station_temperature_trends": climate.station_temperature_trends_job,
    "state_monthly_weather": climate.state_monthly_weather_job,
    "fill_missing_readings": climate.fill_missing_readings_job,
    "station_series_breaks": climate.station_series_breaks_job,
    "weather_spells": climate.weather_spells_job,
    "distinct_coordinates": stations.distinct_coordinates_job,
    "count_stations": stations.count_stations_job,
    "approx_count_stations": stations.approx_count_stations_job,
    "duplicate_observations": stations.duplicate_observations_job,
    "unmatched_observation_ids": stations.unmatched_observation_ids_job,
    "station_coordinate_changes": stations.station_coordinate_changes_job,
    "shared_coordinates": stations.shared_coordinates_job,
    "extract_sample": sampling.extract_sample_job,
    "train_test_split": sampling.train_test_split_job,
    "station_holdout_split": sampling.station_holdout_split_job,
    "nearest_place": places.nearest_place_job,
    "geocode_clean_observations": places.geocode_clean_observations_job,
    "model_weather": modelling.model_weather_job,
    "model_weather_station_holdout": modelling.model_weather_station_holdout_job,
    "model_weather_by_season": modelling.model_weather_by_season_job,
    "predict_station_weather": modelling.predict_station_weather_job,
    "assemble_features": modelling.assemble_features_job,
    "forest_predictions": modelling.forest_predictions_job,
    "actual_vs_predicted": modelling.actual_vs_predicted_job,
    "prediction_density": modelling.prediction_density_job,
    "weather_batch": batch.weather_batch_job,
    "feed_latest_readings": feed.feed_latest_readings_job,
    "feed_redelivered_messages": feed.feed_redelivered_messages_job,
    "clean_merged_observations": feed.clean_merged_observations_job,
    "feed_to_daily_wide": feed.feed_to_daily_wide_job,
    "feed_late_readings": feed.feed_late_readings_job,
    "ingest_reading_feed": feed_stream.ingest_reading_feed_job,
    "feed_arrivals_per_day": feed_stream.feed_arrivals_per_day_job,
    "feed_unusual_readings": alerts.feed_unusual_readings_job,
    "stream_count_stations": observation_stream.stream_count_stations_job,
    "stream_enrich_observations": observation_stream.stream_enrich_observations_job,
    "stream_sample_observations": observation_stream.stream_sample_observations_job,
    "stream_clean_with_fixed_fences": observation_stream.stream_clean_with_fixed_fences_job,
}

FILE_JOBS = {"clean_observations_from_files": cleaning.clean_observations_from_files_job}

SMALL_RESULT_ROWS = 20


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stationwx", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *FILE_JOBS]))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--stations", help="fixed-width station list, for jobs on raw files")
    args = parser.parse_args(argv)
    if (args.job in FILE_JOBS) != bool(args.stations):
        parser.error("--stations is for jobs on raw files, and they need it")
    spark = SparkSession.builder.appName(f"stationwx-{args.job}").getOrCreate()
    job = JOBS.get(args.job)
    if args.job in FILE_JOBS:
        result = FILE_JOBS[args.job](spark, args.data_dir, args.stations, args.out_dir)
    elif args.out_dir and "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data_dir, args.out_dir)
    else:
        result = job(spark, args.data_dir)
    rows = result.count()
    if rows <= SMALL_RESULT_ROWS:
        result.show(SMALL_RESULT_ROWS, truncate=False)
    print(f"{args.job}: {rows} rows")


if __name__ == "__main__":
    main()
