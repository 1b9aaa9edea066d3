"""Readers and writers: Parquet tables, headered CSV and fixed-width text."""

from stationwx.sources.csv import read_csv, read_observations_csv, write_csv
from stationwx.sources.fixed_width import cut_fixed_width, strip_whitespace
from stationwx.sources.tables import read_observations, read_station_lines, read_table

__all__ = [
    "cut_fixed_width",
    "read_csv",
    "read_observations",
    "read_observations_csv",
    "read_station_lines",
    "read_table",
    "strip_whitespace",
    "write_csv",
]
