"""Reading-feed jobs, batch and streaming, against SQL statements of their results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stationwx.operators.feed import (
    latest_by_element,
    merge_daily_into_observations,
    merge_latest,
    normalize_elements,
    wide_values,
)
from stationwx.plans import feed
from stationwx.plans.oracle import sql_text
from stationwx.schemas import OBSERVATION_SCHEMA
from stationwx.sources import partitioned
from stationwx.streaming import alerts
from stationwx.streaming import feed as feed_stream
from stationwx.streaming.feed import read_daily_wide, read_feed_table, upsert_daily_wide
from tests.conftest import assert_same_rows, duck_for

BATCH = {
    "feed_latest_readings": feed.feed_latest_readings_job,
    "feed_to_daily_wide": feed.feed_to_daily_wide_job,
    "feed_redelivered_messages": feed.feed_redelivered_messages_job,
    "feed_late_readings": feed.feed_late_readings_job,
    "clean_merged_observations": feed.clean_merged_observations_job,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_feed_query_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same_rows(BATCH[name](spark, data), duck_for(data).execute(sql_text(name)).fetchall())


def test_streamed_ingest_and_arrival_counts_match_sql(spark, small, scratch):
    counts = feed_stream.feed_arrivals_per_day_job(spark, small, scratch)
    con = duck_for(small)
    assert_same_rows(counts, con.execute(sql_text("feed_arrivals_per_day")).fetchall())
    assert_same_rows(read_feed_table(spark, f"{scratch}/feed"), con.execute(sql_text("ingest_reading_feed")).fetchall())


def _feed_rows(spark, rows):
    # Made-up readings for the test: station, day, element, value, arrival.
    schema = "msg_id long, station_id string, obs_date date, element string, value int, qflag string, received_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_element_codes_are_normalised(spark):
    df = _feed_rows(spark, [(1, "S", None, " tmax", 1, None, None), (2, "S", None, "Prcp\t", 2, None, None)])
    assert [r.element for r in normalize_elements(df).orderBy("msg_id").collect()] == ["TMAX", "PRCP"]


def test_latest_merge_is_order_free_and_idempotent(spark):
    d = dt.date(2020, 1, 1)
    t = dt.datetime(2020, 1, 2, 0, 0)
    a = _feed_rows(spark, [(1, "S", d, "TMAX", 10, None, t), (2, "S", d, "TMIN", 1, None, t)])
    b = _feed_rows(spark, [(3, "S", d, "TMAX", None, None, t + dt.timedelta(hours=1)), (4, "S", d, "TMIN", 5, None, t)])
    la, lb = latest_by_element(a), latest_by_element(b)
    one = wide_values(merge_latest(la, lb)).collect()
    two = wide_values(merge_latest(merge_latest(lb, la), la)).collect()
    assert one == two
    assert (one[0].TMAX, one[0].TMIN) == (None, 5)


def test_daily_wide_survives_restarts(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/reading_feed.parquet")
    pieces = rows.withColumn("p", F.pmod(F.col("msg_id"), F.lit(3)))
    for i in range(3):
        pieces.where(F.col("p") == i).drop("p").write.parquet(f"{scratch}/landing/p{i}")
        upsert_daily_wide(spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/wide", f"{scratch}/ckpt")
    upsert_daily_wide(spark, f"{scratch}/landing/*/*.parquet", f"{scratch}/wide", f"{scratch}/ckpt")
    expected = duck_for(small).execute(sql_text("feed_to_daily_wide")).fetchall()
    assert_same_rows(read_daily_wide(spark, f"{scratch}/wide"), expected)


def test_merge_into_stored_observations_is_idempotent(spark, small, scratch):
    table = f"{scratch}/obs"
    feed.store_observations(spark.read.parquet(f"{small}/observations.parquet"), table)
    source = feed.read_feed(spark, small)
    feed.merge_feed_into_stored_observations(spark, table, source)
    once = feed.read_stored_observations(spark, table).collect()
    feed.merge_feed_into_stored_observations(spark, table, source)
    expected = duck_for(small).execute(sql_text("feed_merge_into_observations")).fetchall()
    assert_same_rows(feed.read_stored_observations(spark, table), expected)
    assert len(once) == len(expected)


def test_ingest_resumes_without_loss_or_repeats(spark, small, scratch):
    rows = spark.read.parquet(f"{small}/reading_feed.parquet")
    # Redelivered copies of one piece land again in a later piece.
    first = rows.where(F.col("msg_id") % 2 == 0)
    second = rows.where(F.col("msg_id") % 2 == 1).unionByName(first.where(F.col("msg_id") % 10 == 0))
    source = f"{scratch}/landing/*/*.parquet"
    first.write.parquet(f"{scratch}/landing/a")
    feed_stream.ingest_feed(spark, source, f"{scratch}/feed", f"{scratch}/bad", f"{scratch}/ckpt")
    second.write.parquet(f"{scratch}/landing/b")
    feed_stream.ingest_feed(spark, source, f"{scratch}/feed", f"{scratch}/bad", f"{scratch}/ckpt")
    feed_stream.ingest_feed(spark, source, f"{scratch}/feed", f"{scratch}/bad", f"{scratch}/ckpt2")
    expected = duck_for(small).execute(sql_text("ingest_reading_feed")).fetchall()
    assert_same_rows(read_feed_table(spark, f"{scratch}/feed"), expected)
    if os.path.exists(f"{scratch}/bad"):
        bad = spark.read.parquet(f"{scratch}/bad")
        assert bad.count() == bad.select("msg_id").distinct().count()


def test_alerts_match_sql_and_survive_stops(spark, small, scratch):
    expected = duck_for(small).execute(sql_text("feed_unusual_readings")).fetchall()
    assert expected
    rows = spark.read.parquet(f"{small}/reading_feed.parquet")
    data, run = f"{scratch}/data", f"{scratch}/run"
    for table in ("observations", "station_lines"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{data}/{table}.parquet")
    landing = f"{data}/reading_feed.parquet"
    for piece in range(3):
        rows.where(F.pmod("msg_id", F.lit(3)) == piece).coalesce(2).write.mode("append").parquet(landing)
        alerts.feed_unusual_readings_job(spark, data, run)
    # A lost checkpoint reads everything again.
    alerts.watch_feed(spark, f"{landing}/*.parquet", f"{run}/climate", f"{run}/alerts", f"{run}/fresh", 1)
    assert_same_rows(alerts.read_alerts(spark, f"{run}/alerts"), expected)


def test_no_unusual_reading_gives_an_empty_table(spark, scratch):
    assert alerts.read_alerts(spark, f"{scratch}/none").columns == alerts.ALERT_COLUMNS


def test_a_fresh_table_outlives_what_a_stopped_merge_left(spark, scratch, monkeypatch):
    row = ("S", dt.date(2020, 1, 1), 1, 1, None, 1, None, None, 1.0, 1.0, 1.0)
    table, schema = f"{scratch}/obs", OBSERVATION_SCHEMA
    change = _feed_rows(spark, [(1, "S", dt.date(2020, 1, 2), "TMAX", 5, None, dt.datetime(2020, 1, 3))])
    feed.store_observations(spark.createDataFrame([row], schema), table)
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "overwrite_partitions", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            feed.merge_feed_into_stored_observations(spark, table, change)
    feed.store_observations(spark.createDataFrame([(*row[:2], 777, *row[3:])], schema), table)
    feed.merge_feed_into_stored_observations(spark, table, change)
    got = {r.DATE.day: r.TMAX for r in feed.read_stored_observations(spark, table).collect()}
    assert got == {1: 777, 2: 5}


def test_a_long_feed_comes_in_several_batches(spark, small, scratch, monkeypatch):
    rows = spark.read.parquet(f"{small}/reading_feed.parquet")
    rows.repartition(5).write.parquet(f"{scratch}/landing")
    batches = []
    append = feed_stream.append_new_keys
    monkeypatch.setattr(feed_stream, "append_new_keys", lambda *a: batches.append(a[1]) or append(*a))
    paths = [f"{scratch}/{p}" for p in ("feed", "bad", "ckpt")]
    feed_stream.ingest_feed(spark, f"{scratch}/landing/*.parquet", *paths, max_files_per_trigger=2)
    assert batches.count(paths[0]) == 3
    expected = duck_for(small).execute(sql_text("ingest_reading_feed")).fetchall()
    assert_same_rows(read_feed_table(spark, paths[0]), expected)


def test_a_merge_moves_each_table_once(spark):
    """Made-up rows: a repeated station day, one that the feed doesn't have and one that only it has."""
    d = dt.date(2020, 1, 1)
    place = (1.0, 2.0, 3.0)
    rows = [("S", d, 1, 1, None, 1, None, None, *place)] * 2 + [("T", d, 2, 2, None, 2, None, None, *place)]
    t = dt.datetime(2020, 1, 2)
    source = _feed_rows(spark, [(1, "S", d, "TMAX", 7, None, t), (2, "U", d, "TMIN", 8, None, t)])
    daily = wide_values(latest_by_element(source)).localCheckpoint()
    merged = merge_daily_into_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA), daily)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted((r.ID, r.TMAX, r.TMIN, r.Latitude) for r in merged.collect()) == [
        ("S", 7, 1, 1.0), ("S", 7, 1, 1.0), ("T", 2, 2, 1.0), ("U", None, 8, None)]


def test_merging_tasks_hold_few_rows(spark, scratch, monkeypatch):
    """Made-up rows: one station day in each of 60 months, all of them corrected by the feed."""
    days = [dt.date(2000 + i // 12, 1 + i % 12, 5) for i in range(60)]
    rows = [("S", d, 1, 1, None, 1, None, None, 1.0, 2.0, 3.0) for d in days]
    source = _feed_rows(spark, [(i, "S", d, "TMAX", 7, None, dt.datetime(2010, 1, 1)) for i, d in enumerate(days)])
    table, held = f"{scratch}/obs", []
    feed.store_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA), table)
    replace = partitioned.overwrite_partitions

    def watched(df, *where):
        held.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        replace(df, *where)

    monkeypatch.setattr(partitioned, "overwrite_partitions", watched)
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 5, raising=False)
    feed.merge_feed_into_stored_observations(spark, table, source)
    assert sum(held) == 60 and max(held) <= 15
    assert [r.TMAX for r in feed.read_stored_observations(spark, table).collect()] == [7] * 60


def test_merge_keeps_rows_without_a_station_and_repeats(spark, scratch):
    """Made-up rows: a NULL station key matches itself, and a repeated station day stays repeated."""
    d, place = dt.date(2020, 1, 1), (1.0, 2.0, 3.0)
    rows = [(None, d, 1, 1, None, 1, None, None, *place)] + [("S", d, 2, 2, None, 2, None, None, *place)] * 2
    t = dt.datetime(2020, 1, 2)
    source = _feed_rows(spark, [(1, None, d, "TMAX", 7, None, t), (2, "S", d, "TMIN", 8, None, t)])
    feed.store_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA), f"{scratch}/obs")
    feed.merge_feed_into_stored_observations(spark, f"{scratch}/obs", source)
    got = [(r.ID, r.TMAX, r.TMIN) for r in feed.read_stored_observations(spark, f"{scratch}/obs").collect()]
    assert sorted(got, key=str) == [("S", 2, 8), ("S", 2, 8), (None, 7, 1)]


def test_arrival_counts_read_the_stored_feed_once(spark, small, scratch, monkeypatch):
    plans, upsert = [], feed_stream.upsert_partitions

    def watched(session, path, changes, *rest):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        upsert(session, path, changes, *rest)

    monkeypatch.setattr(feed_stream, "upsert_partitions", watched)
    feed_stream.feed_arrivals_per_day_job(spark, small, scratch)
    assert plans and not any("FileScan" in p for p in plans)


def test_copies_are_appended_once(spark, scratch):
    """Made-up rows: copies within a batch and of an earlier batch, and a row without a month."""
    rows = [(1, "2020-01"), (1, "2020-01"), (2, "2020-02"), (3, None), (3, None)]
    batch = spark.createDataFrame(rows, "msg_id long, arrival_month string")
    for _ in range(2):
        partitioned.append_new_keys(spark, f"{scratch}/t", batch.where("msg_id < 3"), "msg_id", "arrival_month")
    assert sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/t").collect()) == [1, 2]
    partitioned.append_new_keys(spark, f"{scratch}/u", batch, "msg_id", "arrival_month")
    assert sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/u").collect()) == [1, 2, 3]
