"""Joins that attach station attributes to observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.functions.columns import rename_columns, require_columns
from stationwx.schemas import CATALOG_RENAMES

# A station catalog of up to this many rows is shipped whole to every task.
# Catalog rows are about 150 bytes, so the bound keeps a broadcast under ~300 MB.
CATALOG_BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it within ``max_rows``.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed partitions of the large side.
    """
    if max_rows is None:
        return df
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def enrich_with_stations(
    obs: DataFrame,
    stations: DataFrame,
    left_key: str = "ID",
    right_key: str = "station_id",
    broadcast_max_rows: int | None = CATALOG_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left outer equi-join of observations to catalog rows on the station key.

    Keys compare exactly. A key listed k times yields k rows; an unknown key
    yields one row with NULL catalog columns. The catalog's latitude, longitude,
    elevation and name are renamed so they do not clash with observation columns.
    """
    require_columns(obs, [left_key])
    right = rename_columns(
        stations, {k: v for k, v in CATALOG_RENAMES.items() if k in stations.columns}
    )
    right = broadcast_if_bounded(right, broadcast_max_rows)
    return obs.join(right, obs[left_key] == right[right_key], "left")
