"""Station catalog jobs: parse the fixed-width catalog, validate it, round-trip it as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationwx.schemas import (
    CATALOG_COLUMNS,
    CATALOG_LAYOUT,
    CATALOG_NUMERIC_FIELDS,
    CATALOG_SCHEMA,
)
from stationwx.session import new_run_dir
from stationwx.sources.csv import read_csv, write_csv
from stationwx.sources.fixed_width import cut_field, number_or_null, strip_whitespace
from stationwx.sources.fixed_width import cut_fixed_width
from stationwx.sources.tables import read_station_lines


def parse_station_catalog(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One typed nine-column row per catalog line, blank and repeated lines included.

    Coordinates and elevation are doubles (NULL when not a number; -999.9 stays a
    value). Text fields keep case, inner spaces, quotes and leading zeros.
    """
    keep = [c for c in ("_cat_line",) if c in lines.columns]
    return cut_fixed_width(
        lines, CATALOG_LAYOUT, line_col=line_col, numeric=CATALOG_NUMERIC_FIELDS, keep=keep
    )


def station_catalog(spark: SparkSession, data_dir: str, with_line_no: bool = False) -> DataFrame:
    return parse_station_catalog(read_station_lines(spark, data_dir, with_line_no=with_line_no))


def catalog_duplicate_ids(catalog: DataFrame) -> DataFrame:
    """Station keys on two or more catalog lines; such keys multiply joined rows."""
    return (
        catalog.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )


#: Stands for an unknown elevation in the catalog.
UNKNOWN_ELEVATION = -999.9


def deduplicate_station_catalog(catalog: DataFrame) -> DataFrame:
    """One row per station key: its most complete catalog line, with the key's line count.

    Joining observations to a catalog with repeated keys multiplies the observations;
    this table joins one to one. Among a key's lines the one with the most filled
    fields wins, where an elevation of -999.9 counts as missing; ties go to a known elevation, then to the smallest fields in column order (NULL first), so the
    choice never depends on file order or partitioning. The pick is a ``min`` over a
    struct, which Spark combines on the map side: a key listed on many lines is
    reduced in every task before the shuffle instead of landing whole in one task.
    """
    fields = [c for c in CATALOG_COLUMNS if c != "station_id"]
    unknown = F.coalesce(F.col("elevation") == UNKNOWN_ELEVATION, F.lit(False)).cast("int")
    filled = sum(F.col(c).isNotNull().cast("int") for c in fields) - unknown
    best = F.min(F.struct((-filled).alias("_missing_rank"), unknown.alias("_unknown"), *[F.col(c) for c in fields]))
    return (
        catalog.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(best.alias("_best"), F.count(F.lit(1)).alias("lines"))
        .select("station_id", *[F.col(f"_best.{c}").alias(c) for c in fields], "lines")
    )


def malformed_reason(line: Column) -> Column:
    """Why a catalog line is unusable: 'blank', 'bad_number', or NULL for a good line."""
    spans = {name: (start, end) for name, start, end in CATALOG_LAYOUT}
    bad_number = F.lit(False)
    for name in CATALOG_NUMERIC_FIELDS:
        text = cut_field(line, *spans[name])
        bad_number = bad_number | (text.isNotNull() & number_or_null(text).isNull())
    blank = strip_whitespace(line) == F.lit("")
    return F.when(blank, F.lit("blank")).when(bad_number, F.lit("bad_number"))


def catalog_malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Quarantine: blank lines, and lines whose coordinate or elevation is not a number."""
    line = F.col(line_col)
    tagged = lines.select(line.alias("line"), malformed_reason(line).alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def station_states(lines: DataFrame) -> DataFrame:
    """The distinct (station_id, state) pairs of the catalog's good lines.

    A station can be listed under several states; repeated lines add nothing.
    """
    good = parse_station_catalog(lines.where(malformed_reason(F.col("line")).isNull()))
    named = good.where(F.col("station_id").isNotNull() & F.col("state").isNotNull())
    return named.select("station_id", "state").distinct()


def build_station_catalog_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the catalog and write it as headered CSV (replacing earlier output)."""
    out_dir = out_dir or new_run_dir(spark, "station_catalog")
    catalog = station_catalog(spark, data_dir)
    write_csv(catalog, out_dir)
    return catalog


def catalog_duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_duplicate_ids(station_catalog(spark, data_dir))


def station_catalog_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_station_catalog(station_catalog(spark, data_dir))


def catalog_malformed_lines_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write quarantined catalog lines apart from the catalog and return them."""
    out_dir = out_dir or new_run_dir(spark, "catalog_quarantine")
    bad = catalog_malformed_lines(read_station_lines(spark, data_dir))
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def station_catalog_csv_round_trip_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the parsed catalog as one headered CSV file and read it back with its types."""
    out_dir = out_dir or new_run_dir(spark, "station_catalog_csv")
    write_csv(station_catalog(spark, data_dir), out_dir, single_file=True)
    return read_csv(spark, out_dir, schema=CATALOG_SCHEMA)
