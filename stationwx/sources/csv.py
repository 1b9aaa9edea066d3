"""Headered CSV: quoting that survives quotes and commas, and header-checked reads.

Quotes inside fields are doubled (RFC 4180) on both write and read, surrounding
spaces are kept, NULL is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationwx.schemas import OBSERVATION_SCHEMA
from stationwx.session import spread

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


#: A task writes up to this many partition folders side by side; with more it sorts its rows first.
OPEN_FILES = 16
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _open_files(spark: SparkSession):
    """Let tasks keep several partition folders open, so that they need not hold and sort their rows."""
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, max(OPEN_FILES, int(before)))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as headered CSV to ``path``, replacing earlier output.

    With ``single_file`` the rows go through one final task after a shuffle, so the
    work before it stays parallel; use it only for outputs of bounded size.
    """
    if single_file:
        df = df.repartition(1)
    elif not partition_by:
        df = spread(df)
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    if partition_by:
        with _open_files(df.sparkSession):
            writer.partitionBy(*partition_by).csv(path)
    else:
        writer.csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read headered CSV; types are inferred when no schema is given."""
    reader = spark.read.options(**_CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV data at ``path``."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv_by_header(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Read headered CSV, binding each declared column by its header name.

    Names match case-insensitively and the file may order its columns freely. A
    declared column missing from the header is an error. Spark checks the header of
    every file against the bound order, so files that disagree fail the read instead
    of shifting values into the wrong columns.
    """
    header = read_header(spark, path)
    by_lower = {name.lower(): name for name in header}
    declared = {f.name.lower(): f for f in schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"CSV header at {path} lacks declared columns {missing}")
    file_schema = T.StructType(
        [
            T.StructField(name, declared[name.lower()].dataType)
            if name.lower() in declared
            else T.StructField(name, T.StringType())
            for name in header
        ]
    )
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .schema(file_schema)
        .csv(path)
    )
    return df.select(*[df[by_lower[f.name.lower()]].alias(f.name) for f in schema.fields])


def read_observations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Observations from headered CSV with the eleven declared columns and types."""
    return read_csv_by_header(spark, path, OBSERVATION_SCHEMA)
