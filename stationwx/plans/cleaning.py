"""The cleaning job and its stages.

Observations are left-joined to the station catalog (a repeated catalog key repeats
rows, an unknown key keeps a NULL Location), temperatures are converted from tenths
of a degree, rows outside the Tukey fences and then outside three standard
deviations are removed, rows without precipitation are dropped and the elevation is
rounded. The join comes before the statistics because repeated catalog keys weigh
the repeated rows again.

Plan: the measured temperatures pass once through a map-side-combined aggregation
into a checkpointed value histogram; all fences come from it as literals; a second
pass filters, with the catalog broadcast after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationwx.functions.columns import round_half_away, scale_units
from stationwx.operators.filters import all_present, drop_incomplete, within_bounds
from stationwx.operators.joins import CATALOG_BROADCAST_MAX_ROWS, enrich_with_stations
from stationwx.operators.outliers import (
    QUARTILES,
    CleaningFences,
    StatisticsSource,
    cleaning_fences,
    iterated_zscore_fences,
)
from stationwx.operators.stats import (
    approx_quantiles,
    bounds_frame,
    exact_quantiles,
    iqr_bounds_table,
)
from stationwx.plans.catalog import parse_station_catalog, station_catalog
from stationwx.schemas import (
    CATALOG_SCHEMA,
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    JOINED_COLUMNS,
    MEASURE_RENAMES,
    OBSERVATION_COLUMNS,
    ROW_ID_COLUMNS,
    TEMPERATURE_COLUMNS,
    TEMPERATURE_SCALE,
)
from stationwx.session import new_run_dir
from stationwx.sources.csv import read_csv, read_observations_csv, write_csv
from stationwx.sources.tables import read_observations

APPROX_RELATIVE_ERROR = 1e-4

#: The observation columns that the cleaning job uses.
MEASURED_COLUMNS = ["ID", "DATE", "TMAX", "TMIN", "PRCP", "Latitude", "Longitude", "Elevation"]


def joined_observations(
    obs: DataFrame,
    catalog: DataFrame,
    broadcast_max_rows: int | None = CATALOG_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Observations joined to the catalog with temperatures in degrees: nine columns.

    Row-identity columns present on the inputs are carried along.
    """
    enriched = enrich_with_stations(obs, catalog, broadcast_max_rows=broadcast_max_rows)
    scaled = scale_units(enriched, TEMPERATURE_SCALE).withColumnsRenamed(MEASURE_RENAMES)
    extra = [c for c in ROW_ID_COLUMNS if c in scaled.columns]
    return scaled.select(*JOINED_COLUMNS, *extra)


def finish_clean(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """The nine clean columns in order, with Elevation rounded half away from zero."""
    extra = [c for c in ROW_ID_COLUMNS if c in df.columns] if keep_extra else []
    return df.withColumn("Elevation", round_half_away(F.col("Elevation"))).select(
        *CLEAN_COLUMNS, *extra
    )


def clean_observations(
    obs: DataFrame,
    catalog: DataFrame,
    k: float = 1.5,
    z: float = 3.0,
    relative_error: float = 0.0,
    keep_row_id: bool = False,
) -> DataFrame:
    """Named, converted, outlier-free, complete observations (nine columns)."""
    joined = joined_observations(obs, catalog)
    fences = cleaning_fences(joined, TEMPERATURE_COLUMNS, k=k, z=z, relative_error=relative_error)
    kept = joined.where(fences.predicate() & F.col("Precipitation").isNotNull())
    return finish_clean(kept, keep_extra=keep_row_id)


def load_inputs(spark: SparkSession, data_dir: str, with_row_id: bool = False):
    obs = read_observations(spark, data_dir, with_row_id=with_row_id)
    catalog = station_catalog(spark, data_dir, with_line_no=with_row_id)
    return obs, catalog


def joined_from(spark: SparkSession, data_dir: str, with_row_id: bool = False) -> DataFrame:
    return joined_observations(*load_inputs(spark, data_dir, with_row_id))


def clean_from(
    spark: SparkSession, data_dir: str, relative_error: float = 0.0, keep_row_id: bool = False
) -> DataFrame:
    obs, catalog = load_inputs(spark, data_dir, with_row_id=keep_row_id)
    return clean_observations(obs, catalog, relative_error=relative_error, keep_row_id=keep_row_id)


def clean_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the observations and write them as headered CSV, replacing earlier output."""
    out_dir = out_dir or new_run_dir(spark, "clean_observations")
    write_csv(clean_from(spark, data_dir), out_dir)
    return read_csv(spark, out_dir, schema=CLEAN_SCHEMA)


def rerun_clean_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job into ``out_dir`` and return the table as written.

    The overwrite replaces whatever a stopped earlier run left there (part files,
    task attempts, no success marker): Spark's commit protocol publishes the new
    files only when every task has finished, so a repeated run ends in the same table.
    """
    return clean_observations_job(spark, data_dir, out_dir)


def clean_observations_from_files_job(
    spark: SparkSession, observations_path: str, stations_path: str, out_dir: str | None = None
) -> DataFrame:
    """The cleaning job from the raw exports: headered CSV and the fixed-width station list.

    ``observations_path`` names CSV files whose columns are bound by their headers,
    ``stations_path`` text files with one station per line. The station catalog is written to
    ``<out_dir>/stations`` and the clean table to ``<out_dir>/clean``, both as headered CSV in
    place of earlier output. A path that doesn't exist is an error.

    Cleaning passes over its inputs more than once, so the parsed columns are kept on the
    executors' disks meanwhile and the text is parsed once.
    """
    out_dir = out_dir or new_run_dir(spark, "clean_observations_from_files")
    lines = spark.read.text(stations_path).withColumnRenamed("value", "line")
    observations = read_observations_csv(spark, observations_path).select(*MEASURED_COLUMNS)
    write_csv(parse_station_catalog(lines), f"{out_dir}/stations")
    catalog = read_csv(spark, f"{out_dir}/stations", schema=CATALOG_SCHEMA).select("station_id", "name")
    parsed = [df.persist(StorageLevel.DISK_ONLY) for df in (observations, catalog)]
    try:
        write_csv(clean_observations(*parsed), f"{out_dir}/clean")
    finally:
        for df in parsed:
            df.unpersist()
    return read_csv(spark, f"{out_dir}/clean", schema=CLEAN_SCHEMA)


def approx_clean_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The cleaning job with approximate quartiles (relative rank error 1e-4)."""
    out_dir = out_dir or new_run_dir(spark, "approx_clean_observations")
    write_csv(clean_from(spark, data_dir, relative_error=APPROX_RELATIVE_ERROR), out_dir)
    return read_csv(spark, out_dir, schema=CLEAN_SCHEMA)


def temperature_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first and third quartiles of temp_max and temp_min over the joined rows."""
    return exact_quantiles(joined_from(spark, data_dir), TEMPERATURE_COLUMNS, QUARTILES)


def approx_temperature_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles with rank error within 1e-4 of the row count, in bounded memory."""
    return approx_quantiles(
        joined_from(spark, data_dir),
        TEMPERATURE_COLUMNS,
        QUARTILES,
        accuracy=int(1 / APPROX_RELATIVE_ERROR),
    )


def iqr_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences of temp_max and temp_min from their exact quartiles."""
    return iqr_bounds_table(temperature_quartiles_job(spark, data_dir), 1.5)


def _iqr_survivors(spark: SparkSession, data_dir: str) -> StatisticsSource:
    source = StatisticsSource.of(joined_from(spark, data_dir), TEMPERATURE_COLUMNS)
    return source.restrict(source.iqr_fences(1.5))


def iqr_survivor_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each temperature over the IQR survivors."""
    return _iqr_survivors(spark, data_dir).moments().select("column_name", "mean", "stddev")


def zscore_fences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma bounds of each temperature, measured on the IQR survivors."""
    fences = _iqr_survivors(spark, data_dir).zscore_fences(3.0)
    return bounds_frame(spark, fences, TEMPERATURE_COLUMNS)


def _filtered_joined(spark: SparkSession, data_dir: str, fences: CleaningFences, joined=None):
    joined = joined if joined is not None else joined_from(spark, data_dir)
    return joined.where(fences.predicate()).select(*JOINED_COLUMNS)


def remove_outliers_iqr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows inside both Tukey fences; nothing else is filtered."""
    joined = joined_from(spark, data_dir)
    fences = cleaning_fences(joined, TEMPERATURE_COLUMNS, zscore_passes=0)
    return _filtered_joined(spark, data_dir, fences, joined)


def remove_outliers_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows within three standard deviations, measured over all joined rows."""
    joined = joined_from(spark, data_dir)
    fences = cleaning_fences(joined, TEMPERATURE_COLUMNS, iqr=False)
    return _filtered_joined(spark, data_dir, fences, joined)


def remove_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows kept by the IQR stage, then by one z-score stage on its survivors."""
    joined = joined_from(spark, data_dir)
    fences = cleaning_fences(joined, TEMPERATURE_COLUMNS)
    return _filtered_joined(spark, data_dir, fences, joined)


def iterated_zscore_trim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR survivors trimmed by repeated three-sigma passes until one removes nothing."""
    joined = joined_from(spark, data_dir)
    fences = iterated_zscore_fences(joined, TEMPERATURE_COLUMNS)
    return _filtered_joined(spark, data_dir, fences, joined).withColumn(
        "passes", F.lit(len(fences.zscore)).cast("int")
    )


def drop_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with precipitation and both temperatures, without outlier tests."""
    return drop_incomplete(
        joined_from(spark, data_dir), ["Precipitation", "temp_max", "temp_min"]
    ).select(*JOINED_COLUMNS)


def rejected_observations_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Every joined row the cleaning job drops, with the first stage that dropped it.

    One pass tags every joined row with its outcome and writes all of them as CSV
    partitioned by outcome: ``outcome=kept`` is the clean table and the other
    partitions (``iqr``, ``zscore``, ``incomplete``) are the quarantine beside it.
    """
    out_dir = out_dir or new_run_dir(spark, "cleaning_outcome")
    joined = joined_from(spark, data_dir)
    fences = cleaning_fences(joined, TEMPERATURE_COLUMNS)
    zs = CleaningFences(zscore=fences.zscore).predicate()
    outcome = (
        F.when(~within_bounds(fences.iqr), F.lit("iqr"))
        .when(~zs, F.lit("zscore"))
        .when(~all_present(["Precipitation"]), F.lit("incomplete"))
        .otherwise(F.lit("kept"))
    )
    tagged = finish_clean(joined).withColumn("outcome", outcome)
    write_csv(tagged, out_dir, partition_by=["outcome"])
    schema = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("outcome", T.StringType())])
    written = read_csv(spark, out_dir, schema=schema)
    return written.where(F.col("outcome") != "kept").withColumnRenamed("outcome", "reason")


def plausible_temperature_rows(
    obs: DataFrame, bounds: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Observations with both temperatures (in degrees) within closed bounds; no join."""
    bounds = bounds or {"temp_max": (-90.0, 60.0), "temp_min": (-90.0, 60.0)}
    scaled = scale_units(obs, TEMPERATURE_SCALE)
    return scaled.where(within_bounds(bounds)).select(*OBSERVATION_COLUMNS, *TEMPERATURE_COLUMNS)


def plausible_temperature_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plausible_temperature_rows(read_observations(spark, data_dir))


def enrich_with_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with the attributes of each catalog line for its station key."""
    obs, catalog = load_inputs(spark, data_dir)
    return enrich_with_stations(obs, catalog)


def _station_days_by_month(clean: DataFrame, spans: Sequence[str] = ()) -> DataFrame:
    """``station_days`` with their calendar ``month``, all days of a station's month in one task.

    Rows move once, by station and month, which serves every later grouping by these or finer keys.
    For each column of ``spans`` there are also the day's ``least_`` and ``greatest_`` value.
    """
    readings = ["temp_max", "temp_min", "Precipitation"]
    days = ["ID", "month", "DATE"]
    rows = clean.withColumn("month", F.month("DATE")).select(*days, *readings, *spans).repartition("ID", "month")
    ends = [(f(c).alias(name), f(name).alias(name)) for c in spans for f, name in ((F.min, f"least_{c}"), (F.max, f"greatest_{c}"))]
    distinct = rows.groupBy(*days, *readings).agg(*[e for e, _ in ends]) if ends else rows.distinct()
    return distinct.groupBy(*days).agg(*[F.avg(c).alias(c) for c in readings], *[e for _, e in ends])


def station_days(clean: DataFrame) -> DataFrame:
    """One row per station key and date: the means of the day's distinct readings.

    Repeated rows and repeated catalog keys therefore carry no extra weight.
    """
    return _station_days_by_month(clean).drop("month")


def station_monthly_climate(clean: DataFrame) -> DataFrame:
    """Per station key and calendar month (1-12): clean days and means of the daily readings.

    The station's monthly climate over all years in the data.
    """
    return (
        _station_days_by_month(clean)
        .groupBy("ID", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("temp_max").alias("mean_temp_max"),
            F.avg("temp_min").alias("mean_temp_min"),
            F.avg("Precipitation").alias("mean_precipitation"),
        )
    )


def station_monthly_climate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_monthly_climate(clean_from(spark, data_dir))


def station_climate_anomalies(clean: DataFrame, spans: Sequence[str] = ()) -> DataFrame:
    """Each clean station day's departure from its station's mean for that calendar month.

    Positive is warmer or wetter than usual; ``days`` counts the days behind the mean. A
    window holds one station's days of one calendar month, at most 31 a year. ``spans`` adds the
    day's ``least_`` and ``greatest_`` value of other columns.
    """
    month = Window.partitionBy("ID", "month")
    departures = {
        "temp_max_anomaly": "temp_max",
        "temp_min_anomaly": "temp_min",
        "precipitation_anomaly": "Precipitation",
    }
    return _station_days_by_month(clean, spans).select(
        "ID",
        "DATE",
        *[f"{end}_{c}" for c in spans for end in ("least", "greatest")],
        *departures.values(),
        *[(F.col(c) - F.avg(c).over(month)).alias(name) for name, c in departures.items()],
        F.count(F.lit(1)).over(month).alias("days"),
    )


def station_climate_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_climate_anomalies(clean_from(spark, data_dir))
