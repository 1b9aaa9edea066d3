"""Outlier removal: Tukey (IQR) fences, three-sigma fences, and both in sequence.

Statistics are gathered once per stage and brought to the driver as a few
literals, so the final filter is a plain predicate inside generated code. In exact
mode all statistics come from one checkpointed value histogram of the measured
columns: a single pass over the rows, whatever the number of stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwx.operators.filters import filter_within_bounds, within_bounds
from stationwx.operators.stats import (
    approx_quantiles,
    collect_bounds,
    column_moments,
    histogram_moments,
    histogram_quantiles,
    iqr_bounds_table,
    value_histogram,
    zscore_bounds_table,
)
from stationwx.session import checkpointed

Fences = dict[str, tuple[float | None, float | None]]

QUARTILES = (0.25, 0.75)


@dataclass
class StatisticsSource:
    """Rows to measure: a checkpointed value histogram (exact) or the rows themselves."""

    frame: DataFrame
    cols: Sequence[str]
    weighted: bool
    accuracy: int = 10000

    @classmethod
    def of(cls, df: DataFrame, cols: Sequence[str], relative_error: float = 0.0):
        if relative_error > 0:
            return cls(df, list(cols), False, max(1, int(round(1.0 / relative_error))))
        return cls(checkpointed(value_histogram(df, cols)), list(cols), True)

    def restrict(self, *fences: Fences) -> "StatisticsSource":
        frame = self.frame
        for f in fences:
            frame = filter_within_bounds(frame, f)
        return StatisticsSource(frame, self.cols, self.weighted, self.accuracy)

    def quantiles(self, probs: Sequence[float] = QUARTILES) -> DataFrame:
        if self.weighted:
            return histogram_quantiles(self.frame, self.cols, probs)
        return approx_quantiles(self.frame, self.cols, probs, self.accuracy)

    def moments(self) -> DataFrame:
        if self.weighted:
            return histogram_moments(self.frame, self.cols)
        return column_moments(self.frame, self.cols)

    def rows(self) -> int:
        if self.weighted:
            return self.frame.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        return self.frame.count()

    def iqr_fences(self, k: float = 1.5) -> Fences:
        return collect_bounds(iqr_bounds_table(self.quantiles(QUARTILES), k))

    def zscore_fences(self, z: float = 3.0) -> Fences:
        return collect_bounds(zscore_bounds_table(self.moments(), z))


@dataclass
class CleaningFences:
    """Fences of the two cleaning stages; a row is kept when it passes all of them."""

    iqr: Fences = field(default_factory=dict)
    zscore: list[Fences] = field(default_factory=list)

    def predicate(self) -> Column:
        test = within_bounds(self.iqr) if self.iqr else F.lit(True)
        for f in self.zscore:
            test = test & within_bounds(f)
        return test


def cleaning_fences(
    df: DataFrame,
    cols: Sequence[str],
    k: float = 1.5,
    z: float = 3.0,
    relative_error: float = 0.0,
    iqr: bool = True,
    zscore_passes: int = 1,
) -> CleaningFences:
    """Fences of an IQR stage then ``zscore_passes`` three-sigma stages.

    Both columns' IQR fences come from the same rows, and each z-score stage
    measures the rows that passed every earlier stage. ``zscore_passes=0`` with
    ``iqr=True`` gives the IQR stage alone; ``iqr=False`` the z-score stage alone.
    """
    source = StatisticsSource.of(df, cols, relative_error)
    fences = CleaningFences()
    if iqr:
        fences.iqr = source.iqr_fences(k)
    current = source.restrict(fences.iqr) if iqr else source
    for _ in range(zscore_passes):
        f = current.zscore_fences(z)
        fences.zscore.append(f)
        current = current.restrict(f)
    return fences


def iterated_zscore_fences(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, z: float = 3.0
) -> CleaningFences:
    """IQR fences, then three-sigma passes over the survivors until one removes nothing.

    Each pass measures the histogram of the current survivors, so the loop touches
    only the small histogram, never the rows. The last fence set is the pass that
    removed nothing.
    """
    source = StatisticsSource.of(df, cols, 0.0)
    fences = CleaningFences(iqr=source.iqr_fences(k))
    current = source.restrict(fences.iqr)
    remaining = current.rows()
    while True:
        f = current.zscore_fences(z)
        fences.zscore.append(f)
        current = current.restrict(f)
        kept = current.rows()
        if kept == remaining:
            return fences
        remaining = kept


def remove_outliers_iqr(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.0
) -> DataFrame:
    """Keep rows whose columns all lie within their Tukey fences (closed; NULL fails)."""
    fences = cleaning_fences(df, cols, k=k, relative_error=relative_error, zscore_passes=0)
    return df.where(fences.predicate())


def remove_outliers_zscore(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    """Keep rows within ``z`` sample standard deviations of the mean in every column."""
    fences = cleaning_fences(df, cols, z=z, iqr=False)
    return df.where(fences.predicate())


def remove_outliers(
    df: DataFrame,
    cols: Sequence[str],
    k: float = 1.5,
    z: float = 3.0,
    relative_error: float = 0.0,
) -> DataFrame:
    """The IQR stage, then one z-score stage measured on its survivors."""
    fences = cleaning_fences(df, cols, k=k, z=z, relative_error=relative_error)
    return df.where(fences.predicate())
