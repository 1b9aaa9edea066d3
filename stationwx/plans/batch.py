"""The single batch entry point: catalog, cleaning, station count and models in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.plans.catalog import build_station_catalog_job
from stationwx.plans.cleaning import clean_from
from stationwx.plans.modelling import model_weather
from stationwx.plans.stations import count_stations_job
from stationwx.schemas import CATALOG_SCHEMA, CLEAN_SCHEMA
from stationwx.session import new_run_dir
from stationwx.sources.csv import read_csv, write_csv

STAGE_SCHEMA = "stage string, value bigint"


def weather_batch_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalog, clean, count stations and model weather; a failing stage stops the run.

    Writes ``catalog/`` and ``clean/`` (headered CSV) and ``model_metrics/`` (Parquet)
    below ``out_dir`` and returns the size of each stage: catalog rows, clean rows
    and the station count.
    """
    run = out_dir or new_run_dir(spark, "weather_batch")
    build_station_catalog_job(spark, data_dir, f"{run}/catalog")
    catalog_rows = read_csv(spark, f"{run}/catalog", schema=CATALOG_SCHEMA).count()
    clean = clean_from(spark, data_dir, keep_row_id=True)
    write_csv(clean.select(*CLEAN_SCHEMA.fieldNames()), f"{run}/clean")
    clean_rows = read_csv(spark, f"{run}/clean", schema=CLEAN_SCHEMA).count()
    stations = count_stations_job(spark, data_dir).first()["stations"]
    model_weather(spark, clean).write.mode("overwrite").parquet(f"{run}/model_metrics")
    rows = [("catalog", catalog_rows), ("clean", clean_rows), ("stations", stations)]
    return spark.createDataFrame(rows, STAGE_SCHEMA)
