"""Parquet tables of a data folder, read with an optional stable row identity."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def source_file(table: str) -> Column:
    """The scanned file's path below the folder ``table``, or its name if ``table`` is the file.

    Tasks give their files the same name in every partition folder, so the name alone
    would not tell those files apart.
    """
    path, below = F.col("_metadata.file_path"), f"/{quote(table.rstrip('/').rsplit('/', 1)[-1])}/"
    return F.when(F.contains(path, F.lit(below)), F.substring_index(path, below, -1)).otherwise(
        F.col("_metadata.file_name")
    )


def with_source_position(df: DataFrame, table: str, file_col: str, row_col: str) -> DataFrame:
    """Add the row's file, named below the folder ``table``, and its position in that file.

    The pair identifies a row independently of how Spark splits the files into
    tasks, so hash-based sampling gives the same answer on any cluster. ``df`` must
    be a file scan, since the columns come from its hidden ``_metadata`` column.
    """
    return df.select(
        "*",
        source_file(table).alias(file_col),
        F.col("_metadata.row_index").alias(row_col),
    )


def read_observations(
    spark: SparkSession, data_dir: str, with_row_id: bool = False
) -> DataFrame:
    """The observation table; with ``with_row_id`` also ``_src_file`` and ``_src_row``."""
    df = read_table(spark, data_dir, "observations")
    if with_row_id:
        df = with_source_position(df, table_path(data_dir, "observations"), "_src_file", "_src_row")
    return df


def read_station_lines(
    spark: SparkSession, data_dir: str, with_line_no: bool = False
) -> DataFrame:
    """The raw fixed-width catalog, one ``line`` per row; optionally with ``_cat_line``."""
    df = read_table(spark, data_dir, "station_lines")
    if with_line_no:
        df = df.select(
            "*",
            F.xxhash64(source_file(table_path(data_dir, "station_lines")), F.col("_metadata.row_index")).alias(
                "_cat_line"
            ),
        )
    return df
