"""SQL statements of what the queries return, for DuckDB over the same tables.

They restate each query's semantics independently of the Spark plans and serve
the tests as oracles. A statement may name another in braces (``{joined}``); the
placeholder is replaced by that statement. ``{name@table}`` reads observations
from ``table`` instead of the ``observations`` table, and ``{observation_table}``
marks where a statement reads them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_ALIASES = {
    "catalog": "station_catalog",
    "joined": "joined_observations",
    "build_station_catalog": "station_catalog",
    "station_catalog_csv_round_trip": "station_catalog",
    "observations_csv_round_trip": "observations",
    "rerun_clean_observations": "clean_observations",
    "clean_observations_from_files": "clean_observations",
    "stream_count_stations": "count_stations",
    "stream_enrich_observations": "enrich_with_stations",
    "stream_clean_with_fixed_fences": "clean_observations",
    "feed_restart_upsert": "feed_to_daily_wide",
}


@cache
def sql_text(name: str, observation_table: str = "observations") -> str:
    """The statement ``name`` with every ``{other}`` placeholder expanded."""
    name = _ALIASES.get(name, name)
    text = resources.files("stationwx.plans").joinpath(f"{name}.sql").read_text()
    text = "\n".join(l for l in text.splitlines() if not l.lstrip().startswith("--"))

    def expand(m: re.Match) -> str:
        ref, _, table = m.group(1).partition("@")
        if ref == "observation_table":
            return observation_table
        return sql_text(ref, table or observation_table)

    return re.sub(r"\{([\w@]+)\}", expand, text)


def has_sql(name: str) -> bool:
    name = _ALIASES.get(name, name)
    return resources.files("stationwx.plans").joinpath(f"{name}.sql").is_file()


def station_catalog_sql() -> str:
    return sql_text("station_catalog")


def clean_observations_sql() -> str:
    return sql_text("clean_observations")
