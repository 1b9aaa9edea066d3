"""Working-copy samples of the observations and train/test splits of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwx.operators.sampling import sample_rows, split_rows
from stationwx.plans.cleaning import clean_from
from stationwx.schemas import CLEAN_COLUMNS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, ROW_ID_COLUMNS
from stationwx.session import new_run_dir
from stationwx.sources.csv import read_csv, write_csv
from stationwx.sources.tables import read_observations

SEED = 42


def extract_sample(obs_with_row_id: DataFrame, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """A repeatable Bernoulli sample; each row, repeats included, drawn on its own."""
    key = [c for c in ROW_ID_COLUMNS if c in obs_with_row_id.columns]
    return sample_rows(obs_with_row_id, fraction, seed, key=key).select(*OBSERVATION_COLUMNS)


def extract_sample_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a 1% sample (seed 42) of all observation rows as headered CSV."""
    out_dir = out_dir or new_run_dir(spark, "observation_sample")
    write_csv(extract_sample(read_observations(spark, data_dir, with_row_id=True)), out_dir)
    return read_csv(spark, out_dir, schema=OBSERVATION_SCHEMA)


def train_test_split(clean_with_row_id: DataFrame, seed: int = SEED) -> DataFrame:
    """Every clean row tagged 'train' (about 80%) or 'test', each row drawn on its own."""
    key = [c for c in ROW_ID_COLUMNS if c in clean_with_row_id.columns]
    return split_rows(clean_with_row_id, (0.8, 0.2), seed, key=key)


def station_holdout_split(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Every clean row tagged by its station: about 20% of station keys are all 'test'."""
    return split_rows(clean, (0.8, 0.2), seed, key=["ID"])


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_from(spark, data_dir, keep_row_id=True)
    return train_test_split(clean).select(*CLEAN_COLUMNS, "split")


def station_holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_holdout_split(clean_from(spark, data_dir)).select(*CLEAN_COLUMNS, "split")
