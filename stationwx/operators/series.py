"""Change points in a short series, by splitting it again and again at its largest jump."""

from __future__ import annotations

import numpy as np
import pandas as pd

LEAST_LENGTH = 12
LEAST_STRENGTH = 10.0


def split_series(
    values: np.ndarray, least_length: int = LEAST_LENGTH, least_strength: float = LEAST_STRENGTH
) -> list[int]:
    """Where the steady stretches of ``values`` start, the first at 0.

    A split's strength is the variation between its two sides over the variance of the whole
    stretch. A stretch is split at its strongest place, the earliest of equals, if that exceeds
    ``least_strength`` and leaves ``least_length`` values on each side; then both sides are
    searched alike. A stretch that never varies isn't split.
    """
    sums = np.concatenate([[0.0], np.cumsum(values)])
    starts, open_ = [0], [(0, len(values))]
    while open_:
        start, end = open_.pop()
        n, part = end - start, values[start:end]
        if n < 2 * least_length or part.var() < 1e-12:
            continue
        left = np.arange(least_length, n - least_length + 1)
        before = (sums[start + left] - sums[start]) / left
        after = (sums[end] - sums[start + left]) / (n - left)
        mean = part.mean()
        strength = (left * (before - mean) ** 2 + (n - left) * (after - mean) ** 2) / part.var()
        best = int(strength.argmax())
        if strength[best] > least_strength:
            cut = start + int(left[best])
            starts.append(cut)
            open_ += [(start, cut), (cut, end)]
    return sorted(starts)


def steady_periods(series: pd.DataFrame) -> pd.DataFrame:
    """The steady periods of one station and label, with each one's shift from the one before."""
    series = series.sort_values("month", ignore_index=True)
    values = series["anomaly"].to_numpy()
    starts = split_series(values)
    ends = [*starts[1:], len(values)]
    means = np.array([values[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame(
        {
            "ID": series["ID"].iloc[0],
            "label": series["label"].iloc[0],
            "period": range(1, len(starts) + 1),
            "first_month": series["month"].iloc[starts].to_numpy(),
            "last_month": series["month"].iloc[[e - 1 for e in ends]].to_numpy(),
            "months": np.diff([*starts, len(values)]),
            "mean_anomaly": means,
            "shift": [None, *np.diff(means)],
        }
    )
