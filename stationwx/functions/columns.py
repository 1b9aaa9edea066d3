"""Scalar column expressions used by the cleaning job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Fail early: renaming or selecting a missing column would otherwise be silent or late."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in cols if c.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    require_columns(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def scale_units(df: DataFrame, mapping: Mapping[str, str], divisor: float = 10) -> DataFrame:
    """Add ``out = src / divisor`` for each ``out: src``; division keeps 3 / 10 exactly 0.3."""
    require_columns(df, mapping.values())
    return df.withColumns(
        {out: F.col(src).cast("double") / F.lit(float(divisor)) for out, src in mapping.items()}
    )


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def round_half_away(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as bigint; NULL and NaN give NULL."""
    return F.round(nan_to_null(c.cast("double"))).cast("long")


def round_to_integer(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    require_columns(df, cols)
    return df.withColumns({c: round_half_away(F.col(c)) for c in cols})


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    require_columns(df, cols)
    return df.select(*cols)
