"""The cleaning job and its stages against SQL statements of the same semantics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationwx.operators.outliers import remove_outliers, remove_outliers_iqr, remove_outliers_zscore
from stationwx.operators.stats import exact_quantiles, histogram_moments, value_histogram
from stationwx.plans import cleaning
from stationwx.plans.oracle import clean_observations_sql, station_catalog_sql
from stationwx.schemas import CLEAN_COLUMNS
from stationwx.sources.csv import read_csv
from stationwx.schemas import CLEAN_SCHEMA
from tests.conftest import assert_same_rows, duck_for, rows_of


def _values(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_quartiles_are_discrete(spark):
    q = exact_quantiles(_values(spark, [1.0, 2.0, 3.0, 4.0]), ["v"]).collect()
    assert sorted((r.prob, r.value) for r in q) == [(0.25, 1.0), (0.75, 3.0)]


def test_quartiles_skip_null_and_nan(spark):
    q = exact_quantiles(_values(spark, [1.0, 2.0, None, float("nan"), float("nan")]), ["v"])
    assert sorted((r.prob, r.value) for r in q.collect()) == [(0.25, 1.0), (0.75, 2.0)]


def test_quartiles_of_empty_column_are_null(spark):
    q = exact_quantiles(_values(spark, [None, None]), ["v"]).collect()
    assert [r.value for r in q] == [None, None]


@pytest.mark.parametrize(
    "values,kept",
    [([1, 2, 3, 4, 7], 5), ([1, 2, 3, 4, 8], 4)],
)
def test_iqr_fences_are_inclusive(spark, values, kept):
    df = _values(spark, [float(v) for v in values])
    assert remove_outliers_iqr(df, ["v"]).count() == kept


def test_zscore_needs_enough_rows(spark):
    ten = _values(spark, [0.0] * 10 + [100.0])
    nine = _values(spark, [0.0] * 9 + [100.0])
    assert remove_outliers_zscore(ten, ["v"]).count() == 10
    assert remove_outliers_zscore(nine, ["v"]).count() == 10


def test_zscore_stage_measures_iqr_survivors(spark):
    df = _values(spark, [-1.0] * 20 + [1.0] * 20 + [4.0, 100.0])
    assert sorted(r.v for r in remove_outliers(df, ["v"]).collect()) == [-1.0] * 20 + [1.0] * 20
    assert 4.0 in [r.v for r in remove_outliers_iqr(df, ["v"]).collect()]
    assert 4.0 in [r.v for r in remove_outliers_zscore(df, ["v"]).collect()]


def test_constant_and_single_rows_are_kept(spark):
    assert remove_outliers(_values(spark, [5.0, 5.0, 5.0]), ["v"]).count() == 3
    assert remove_outliers(_values(spark, [2.0]), ["v"]).count() == 1
    assert remove_outliers(_values(spark, [None]), ["v"]).count() == 0


def test_histogram_moments_match_row_moments(spark, small):
    joined = cleaning.joined_from(spark, small)
    cols = ["temp_max", "temp_min"]
    got = {r.column_name: (r.mean, r.stddev) for r in histogram_moments(value_histogram(joined, cols), cols).collect()}
    row = joined.agg(*[F.avg(c) for c in cols], *[F.stddev_samp(c) for c in cols]).first()
    assert got["temp_max"] == pytest.approx((row[0], row[2]), rel=1e-12)
    assert got["temp_min"] == pytest.approx((row[1], row[3]), rel=1e-12)


def test_clean_observations_matches_sql(spark, small, scratch):
    con = duck_for(small)
    expected = con.execute(clean_observations_sql()).fetchall()
    out = scratch + "/clean"
    clean = cleaning.clean_observations_job(spark, small, out)
    assert clean.columns == CLEAN_COLUMNS
    assert_same_rows(clean, expected)
    written = read_csv(spark, out, schema=CLEAN_SCHEMA)
    assert rows_of(written.collect()) == rows_of(expected)


def test_clean_observations_on_odd_rows(spark, odd, scratch):
    expected = duck_for(odd).execute(clean_observations_sql()).fetchall()
    assert_same_rows(cleaning.clean_observations_job(spark, odd, scratch + "/c"), expected)


def test_clean_is_independent_of_partitioning(spark, small):
    obs, catalog = cleaning.load_inputs(spark, small)
    a = cleaning.clean_observations(obs, catalog)
    b = cleaning.clean_observations(obs.repartition(13), catalog.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rejected_plus_clean_is_everything(spark, small, scratch):
    rejected = cleaning.rejected_observations_job(spark, small, scratch + "/outcome")
    clean = cleaning.clean_from(spark, small)
    joined = cleaning.finish_clean(cleaning.joined_from(spark, small))
    union = clean.unionByName(rejected.drop("reason"))
    assert union.exceptAll(joined).count() == 0 and joined.exceptAll(union).count() == 0
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"iqr", "zscore", "incomplete"}


def test_quartiles_and_fences_match_sql(spark, small):
    con = duck_for(small)
    con.execute(f"CREATE VIEW cat AS {station_catalog_sql()}")
    q = con.execute(
        "SELECT quantile_disc(TMAX / 10, 0.25), quantile_disc(TMAX / 10, 0.75), "
        "quantile_disc(TMIN / 10, 0.25), quantile_disc(TMIN / 10, 0.75) "
        "FROM observations o LEFT JOIN cat c ON o.ID = c.station_id"
    ).fetchall()[0]
    got = {(r.column_name, r.prob): r.value for r in cleaning.temperature_quartiles_job(spark, small).collect()}
    assert (got[("temp_max", 0.25)], got[("temp_max", 0.75)], got[("temp_min", 0.25)], got[("temp_min", 0.75)]) == q
    fences = {r.column_name: (r.lower, r.upper) for r in cleaning.iqr_fences_job(spark, small).collect()}
    spread = q[1] - q[0]
    assert fences["temp_max"] == pytest.approx((q[0] - 1.5 * spread, q[1] + 1.5 * spread))


def test_iterated_trim_is_subset_of_single_pass(spark, small):
    it = cleaning.iterated_zscore_trim_job(spark, small)
    once = cleaning.remove_outliers_job(spark, small)
    assert it.drop("passes").exceptAll(once).count() == 0
    passes = {r.passes for r in it.select("passes").distinct().collect()}
    assert len(passes) == 1 and passes.pop() >= 1


def test_quantiles_narrowing_matches_sorting(spark):
    import math
    import random

    rng = random.Random(7)
    values = [rng.gauss(0, 1) for _ in range(5000)] + [1e9, -1e9] + [0.5] * 300
    df = _values(spark, values)
    hist = value_histogram(df, ["v"])
    from stationwx.operators.stats import histogram_quantiles

    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    got = {r.prob: r.value for r in histogram_quantiles(hist, ["v"], probs, max_candidates=50, buckets=8).collect()}
    ordered = sorted(values)
    for p in probs:
        assert got[p] == ordered[max(1, math.ceil(p * len(ordered))) - 1]


def test_approx_quartiles_within_rank_bound(spark, small):
    joined = cleaning.joined_from(spark, small)
    approx = {(r.column_name, r.prob): r.value for r in cleaning.approx_temperature_quartiles_job(spark, small).collect()}
    for c in ("temp_max", "temp_min"):
        vals = sorted(r[0] for r in joined.select(c).where(F.col(c).isNotNull()).collect())
        m = len(vals)
        for p in (0.25, 0.75):
            v = approx[(c, p)]
            target = math.ceil(p * m)
            first = vals.index(v) + 1
            last = m - vals[::-1].index(v)
            assert first - 0.001 * m <= target <= last + 0.001 * m


def test_approx_station_count_within_tolerance(spark, small):
    from stationwx.plans import stations

    exact = stations.count_stations_job(spark, small).first()["stations"]
    est = stations.approx_count_stations_job(spark, small).first()["stations"]
    assert abs(est - exact) <= max(0.02 * exact, 5)


def test_iterated_trim_matches_brute_force(spark, small):
    import statistics

    joined = cleaning.joined_from(spark, small)
    pairs = [(r.temp_max, r.temp_min) for r in joined.select("temp_max", "temp_min").collect()]
    fences = {r.column_name: (r.lower, r.upper) for r in cleaning.iqr_fences_job(spark, small).collect()}

    def inside(rows, f):
        return [
            (a, b) for a, b in rows
            if a is not None and b is not None
            and f["temp_max"][0] <= a <= f["temp_max"][1] and f["temp_min"][0] <= b <= f["temp_min"][1]
        ]

    rows, passes = inside(pairs, fences), 0
    while True:
        passes += 1
        f = {}
        for i, c in enumerate(("temp_max", "temp_min")):
            vals = [r[i] for r in rows]
            m, sd = statistics.fmean(vals), statistics.stdev(vals)
            f[c] = (m - 3 * sd, m + 3 * sd)
        kept = inside(rows, f)
        if len(kept) == len(rows):
            break
        rows = kept
    got = cleaning.iterated_zscore_trim_job(spark, small)
    assert got.count() == len(rows)
    assert {r.passes for r in got.select("passes").distinct().collect()} == {passes}
