"""Column names, types and layouts shared by the operators and jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Daily observation table, one wide row per station reading.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("TMAX", T.IntegerType()),
        T.StructField("TMIN", T.IntegerType()),
        T.StructField("EVAP", T.IntegerType()),
        T.StructField("PRCP", T.IntegerType()),
        T.StructField("SNOW", T.IntegerType()),
        T.StructField("SNWD", T.IntegerType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Elevation", T.DoubleType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# Element codes of the reading feed, which are also the measure columns of an observation.
ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "EVAP")

# Fixed-width station catalog: field name, zero-based start offset, end offset (exclusive).
CATALOG_LAYOUT = (
    ("station_id", 0, 11),
    ("latitude", 12, 20),
    ("longitude", 21, 30),
    ("elevation", 31, 37),
    ("state", 38, 40),
    ("name", 41, 71),
    ("gsn_flag", 72, 75),
    ("hcn_crn_flag", 76, 79),
    ("wmo_id", 80, 85),
)
CATALOG_NUMERIC_FIELDS = ("latitude", "longitude", "elevation")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType() if name in CATALOG_NUMERIC_FIELDS else T.StringType(),
        )
        for name, _, _ in CATALOG_LAYOUT
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# Catalog columns that clash with observation columns, and the names they take after the join.
CATALOG_RENAMES = {
    "latitude": "station_latitude",
    "longitude": "station_longitude",
    "elevation": "station_elevation",
    "name": "Location",
}

# Observation measures renamed in the clean table.
MEASURE_RENAMES = {"EVAP": "Evaporation", "PRCP": "Precipitation"}

# Temperatures arrive in tenths of a degree Celsius.
TEMPERATURE_SCALE = {"temp_max": "TMAX", "temp_min": "TMIN"}
TEMPERATURE_COLUMNS = ["temp_max", "temp_min"]

JOINED_COLUMNS = [
    "ID",
    "DATE",
    "temp_max",
    "temp_min",
    "Precipitation",
    "Latitude",
    "Longitude",
    "Elevation",
    "Location",
]
# Clean table: the same nine columns, with Elevation rounded to a whole number.
CLEAN_COLUMNS = JOINED_COLUMNS

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("Precipitation", T.IntegerType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("Elevation", T.LongType()),
        T.StructField("Location", T.StringType()),
    ]
)

FEATURE_COLUMNS = ["Latitude", "Longitude", "Elevation"]
MODEL_LABELS = ["temp_max", "temp_min", "Precipitation"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Columns that identify a source row, carried through joins so that sampling and
# splitting can draw each row independently, even exact repeats.
ROW_ID_COLUMNS = ["_src_file", "_src_row", "_cat_line"]
