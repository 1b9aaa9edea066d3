"""Samples and splits: repeatable, independent of partitioning, of plausible size."""

from __future__ import annotations

from pyspark.sql import functions as F
from stationwx.plans import sampling
from stationwx.plans.cleaning import clean_from
from stationwx.sources.tables import read_observations


def _bound(n, p):
    return 4 * (p * (1 - p) * n) ** 0.5 + 1


def test_extract_sample_repeats_and_draws_repeats_independently(spark, small, scratch):
    obs = read_observations(spark, small, with_row_id=True)
    one = sampling.extract_sample(obs)
    two = sampling.extract_sample(read_observations(spark, small, with_row_id=True).repartition(5))
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    n, k = obs.count(), one.count()
    assert abs(k - 0.01 * n) <= _bound(n, 0.01)
    assert one.exceptAll(obs.drop("_src_file", "_src_row")).count() == 0
    hot = obs.groupBy("ID").count().orderBy(F.desc("count")).first()
    k_hot = one.where(F.col("ID") == hot["ID"]).count()
    assert abs(k_hot - 0.01 * hot["count"]) <= _bound(hot["count"], 0.01)


def test_train_test_split_covers_rows_once(spark, small):
    tagged = sampling.train_test_split_job(spark, small)
    clean = clean_from(spark, small)
    assert tagged.drop("split").exceptAll(clean).count() == 0
    assert clean.exceptAll(tagged.drop("split")).count() == 0
    n, t = tagged.count(), tagged.where(F.col("split") == "test").count()
    assert abs(t - 0.2 * n) <= _bound(n, 0.2)
    again = sampling.train_test_split_job(spark, small)
    assert tagged.exceptAll(again).count() == 0


def test_station_holdout_keeps_stations_whole(spark, small):
    tagged = sampling.station_holdout_split_job(spark, small)
    per_id = tagged.groupBy("ID").agg(F.count_distinct("split").alias("sides"))
    assert per_id.where(F.col("sides") > 1).count() == 0
    s = per_id.count()
    u = tagged.where(F.col("split") == "test").select("ID").distinct().count()
    assert abs(u - 0.2 * s) <= _bound(s, 0.2)
