"""Row filters: closed per-column bounds and completeness."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.functions.columns import require_columns
from stationwx.operators.stats import Bounds


def within_bounds(bounds: Bounds) -> Column:
    """True when every listed column lies in its closed interval; NULL fails.

    Missing bounds (a column without values) fail every row.
    """
    tests = [
        F.col(c).between(F.lit(lo).cast("double"), F.lit(hi).cast("double"))
        for c, (lo, hi) in bounds.items()
    ]
    return F.coalesce(reduce(lambda a, b: a & b, tests, F.lit(True)), F.lit(False))


def filter_within_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    require_columns(df, bounds.keys())
    return df.where(within_bounds(bounds))


def all_present(cols: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL (NaN is a value here, unlike ``dropna``)."""
    cols = list(cols)
    require_columns(df, cols)
    return df.where(all_present(cols))
