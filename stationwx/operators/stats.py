"""Global statistics: value histograms, quantiles, moments and outlier fences.

Exact quantiles and moments are computed from a *value histogram*: the number of
rows per distinct tuple of the measured columns. Building it is one distributed
aggregation with partial (map-side) combining, so a hot station or a repeated value
costs no more than any other, and its size follows the number of distinct values,
not the number of rows. Every later statistic reads only the histogram.
Temperatures in tenths of a degree have a few thousand distinct values whatever the
row count. For continuous columns with very many distinct values use the
approximate quantiles (Greenwald-Khanna summaries, bounded memory per task).

Quantiles are discrete: the value at rank ``ceil(p * m)`` among the ``m`` non-null
values in ascending order, never interpolated. NULL and NaN are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationwx.functions.columns import nan_to_null, require_columns
from stationwx.session import checkpointed

Bounds = Mapping[str, tuple[float | None, float | None]]

QUANTILE_SCHEMA = "column_name string, prob double, value double"
MOMENT_SCHEMA = "column_name string, mean double, stddev double"
BOUND_SCHEMA = "column_name string, lower double, upper double"


def value_histogram(df: DataFrame, cols: Sequence[str], weight: str = "n") -> DataFrame:
    """Row count per distinct tuple of ``cols`` (as doubles, NaN as NULL)."""
    require_columns(df, cols)
    return (
        df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def _skeleton(spark: SparkSession, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(p)) for c in cols for p in probs], "column_name string, prob double"
    )


def _marginal(hist: DataFrame, cols: Sequence[str], weight: str) -> DataFrame:
    """Rows per distinct non-null value of each column: ``column_name, value, cnt``."""
    return (
        hist.unpivot([weight], list(cols), "column_name", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.sum(weight).alias("cnt"))
    )


def _narrow(
    marginal: DataFrame, column: str, rank: int, lo: float, hi: float, distinct: int,
    max_candidates: int, buckets: int,
) -> tuple[int, float, float]:
    """Shrink ``[lo, hi]`` around the value of 1-based ``rank`` (counted from ``lo``).

    Each round is one aggregation into ``buckets`` equal-width value buckets; the
    bucket holding the rank becomes the new range. Returns the rank within the final
    range and its bounds, once at most ``max_candidates`` distinct values remain.
    """
    rounds = 0
    while distinct > max_candidates and hi > lo and rounds < 64:
        rounds += 1
        v = F.col("value")
        width = F.lit(float(hi) - float(lo))
        bucket = F.least(F.lit(buckets - 1), F.floor((v - F.lit(lo)) / width * F.lit(buckets)))
        stats = (
            marginal.where((F.col("column_name") == column) & v.between(lo, hi))
            .groupBy(bucket.alias("b"))
            .agg(F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("d"), F.min(v).alias("lo"), F.max(v).alias("hi"))
            .orderBy("b")
            .collect()
        )
        for row in stats:
            if rank <= row["n"]:
                lo, hi, distinct = row["lo"], row["hi"], row["d"]
                break
            rank -= row["n"]
    return rank, lo, hi


def histogram_quantiles(
    hist: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    weight: str = "n",
    max_candidates: int = 100_000,
    buckets: int = 1024,
) -> DataFrame:
    """Exact discrete quantiles from a value histogram, one row per (column, prob).

    The distinct values of each column stay distributed. While more than
    ``max_candidates`` distinct values could hold a quantile, bucket counts narrow
    the value range around its rank; the final running count then covers at most
    ``max_candidates`` values. A column without values gives NULL.
    """
    spark = hist.sparkSession
    marginal = checkpointed(_marginal(hist, cols, weight))
    summary = {
        r["column_name"]: r
        for r in marginal.groupBy("column_name")
        .agg(F.sum("cnt").alias("m"), F.count(F.lit(1)).alias("d"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        .collect()
    }
    targets = []
    for c in cols:
        if c not in summary:
            continue
        s = summary[c]
        for p in probs:
            rank = max(1, math.ceil(float(p) * s["m"]))
            rank, lo, hi = _narrow(marginal, c, rank, s["lo"], s["hi"], s["d"], max_candidates, buckets)
            targets.append((c, float(p), rank, lo, hi))
    if not targets:
        return _skeleton(spark, cols, probs).withColumn("value", F.lit(None).cast("double"))
    ranges = spark.createDataFrame(
        targets, "column_name string, prob double, target long, lo double, hi double"
    )
    candidates = marginal.join(F.broadcast(ranges), "column_name").where(
        F.col("value").between(F.col("lo"), F.col("hi"))
    )
    running = Window.partitionBy("column_name", "prob").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = (
        candidates.withColumn("cum", F.sum("cnt").over(running))
        .where(F.col("cum") >= F.col("target"))
        .groupBy("column_name", "prob")
        .agg(F.min("value").alias("value"))
    )
    return _skeleton(spark, cols, probs).join(picked, ["column_name", "prob"], "left")


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.25, 0.75)
) -> DataFrame:
    """Exact discrete quantiles of each column over all rows of ``df``.

    The histogram is checkpointed, so the rows are read once however many small
    passes the rank search makes over it.
    """
    return histogram_quantiles(checkpointed(value_histogram(df, cols)), cols, probs)


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.75),
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles with rank error at most ``m / accuracy``, in bounded memory per task.

    Each value is one of the column's values. One aggregation covers all columns.
    """
    require_columns(df, cols)
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    row = df.select(
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols]
    ).agg(
        *[
            F.percentile_approx(F.col(c), prob_array, accuracy).alias(c)
            for c in cols
        ]
    )
    stacked = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.arrays_zip(prob_array.alias("prob"), F.col(c).alias("value")).alias("qs"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.column_name", F.explode_outer("s.qs").alias("q"))
    picked = stacked.select(
        "column_name", F.col("q.prob").alias("prob"), F.col("q.value").alias("value")
    ).where(F.col("prob").isNotNull())
    return _skeleton(df.sparkSession, cols, probs).join(picked, ["column_name", "prob"], "left")


def quantile_table(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.75),
    relative_error: float = 0.0,
) -> DataFrame:
    """Exact quantiles when ``relative_error`` is 0, otherwise approximate ones."""
    if relative_error <= 0:
        return exact_quantiles(df, cols, probs)
    return approx_quantiles(df, cols, probs, accuracy=max(1, int(round(1.0 / relative_error))))


def iqr_bounds_table(quantiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Tukey fences ``q1 - k*iqr`` and ``q3 + k*iqr`` from a 0.25/0.75 quantile table."""
    q = quantiles.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    )
    spread = F.col("q3") - F.col("q1")
    return q.select(
        "column_name",
        (F.col("q1") - F.lit(k) * spread).alias("lower"),
        (F.col("q3") + F.lit(k) * spread).alias("upper"),
    )


def histogram_moments(hist: DataFrame, cols: Sequence[str], weight: str = "n") -> DataFrame:
    """Mean and sample standard deviation per column from a value histogram.

    Centered second moments are summed over the histogram after the means are
    known, which avoids the cancellation of a raw sum of squares. With one value the
    standard deviation is 0; with none both are NULL.
    """
    long = hist.unpivot([weight], list(cols), "column_name", "value").where(
        F.col("value").isNotNull()
    )
    first = long.groupBy("column_name").agg(
        F.sum(weight).alias("w"),
        (F.sum(F.col(weight) * F.col("value")) / F.sum(weight)).alias("mean"),
    )
    second = (
        long.join(first, "column_name")
        .groupBy("column_name", "w", "mean")
        .agg(F.sum(F.col(weight) * F.pow(F.col("value") - F.col("mean"), 2)).alias("ss"))
    )
    stats = second.select(
        "column_name",
        "mean",
        F.when(F.col("w") > 1, F.sqrt(F.col("ss") / (F.col("w") - 1)))
        .when(F.col("w") == 1, F.lit(0.0))
        .alias("stddev"),
    )
    skeleton = hist.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return skeleton.join(stats, "column_name", "left")


def column_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation per column over all rows, in one aggregation."""
    require_columns(df, cols)
    vals = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    row = vals.agg(
        *[
            F.struct(
                F.avg(c).alias("mean"),
                F.when(F.count(c) == 1, F.lit(0.0))
                .otherwise(F.stddev_samp(c))
                .alias("stddev"),
            ).alias(c)
            for c in cols
        ]
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}.mean").alias("mean"),
                        F.col(f"{c}.stddev").alias("stddev"),
                    )
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.*")


def zscore_bounds_table(moments: DataFrame, z: float = 3.0) -> DataFrame:
    """``mean - z*stddev`` and ``mean + z*stddev`` per column."""
    return moments.select(
        "column_name",
        (F.col("mean") - F.lit(z) * F.col("stddev")).alias("lower"),
        (F.col("mean") + F.lit(z) * F.col("stddev")).alias("upper"),
    )


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring a bounds table (one row per column) to the driver as literals."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in bounds.collect()}


def bounds_frame(spark: SparkSession, bounds: Bounds, cols: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        [(c, *bounds.get(c, (None, None))) for c in cols], BOUND_SCHEMA
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``cols``; NULLs are values and equal doubles are one value."""
    require_columns(df, cols)
    return df.select(*cols).distinct()


def count_distinct_rows(df: DataFrame, cols: Sequence[str], alias: str = "n") -> DataFrame:
    """Exact number of distinct tuples, tuples with NULLs included."""
    return distinct_rows(df, cols).agg(F.count(F.lit(1)).alias(alias))


def approx_count_distinct_rows(
    df: DataFrame, cols: Sequence[str], alias: str = "n", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tuples, NULLs included.

    Each part is encoded with a NULL marker and normalised so that -0.0 equals 0.0,
    which keeps (NULL, x) and (x, NULL) apart.
    """
    require_columns(df, cols)
    parts = []
    for c in cols:
        col = F.col(c)
        parts += [col.isNull(), F.coalesce(col + F.lit(0.0), F.lit(0.0))]
    return df.agg(F.approx_count_distinct(F.struct(*parts), rsd).alias(alias))


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.75),
    relative_error: float = 0.0,
) -> DataFrame:
    """Quantiles of each column over the whole table: ``column_name, prob, value``."""
    return quantile_table(df, cols, probs, relative_error)


def iqr_bounds(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, relative_error: float = 0.0
) -> DataFrame:
    """Tukey fences per column: ``column_name, lower, upper``."""
    return iqr_bounds_table(quantile_table(df, cols, (0.25, 0.75), relative_error), k)


def zscore_bounds(df: DataFrame, cols: Sequence[str], z: float = 3.0) -> DataFrame:
    """``mean ± z * stddev`` per column over all rows: ``column_name, lower, upper``."""
    return zscore_bounds_table(column_moments(df, cols), z)
