"""Reduce the single-element reading feed to daily observations.

Redelivered copies share every value, and a correction is a new message for the
same station, day and element that arrives later. The latest message per key wins
(by arrival time, then message key). "Latest" is a maximum over
``(received_at, msg_id, ...)`` structs: it combines on the map side, so one busy
station is reduced before the shuffle, copies change nothing, and merging results
in any order or more than once gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.schemas import ELEMENTS, FEED_COLUMNS, OBSERVATION_COLUMNS
from stationwx.sources.fixed_width import strip_whitespace

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000
WIDE_COLUMNS = ["ID", "DATE", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "EVAP"]


def normalize_elements(feed: DataFrame) -> DataFrame:
    """Element codes trimmed of surrounding whitespace and upper-cased (' tmax' is TMAX)."""
    return feed.withColumn("element", F.upper(strip_whitespace(F.col("element"))))


def is_known_element() -> Column:
    return F.col("element").isin(*ELEMENTS)


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def accepted_messages(feed: DataFrame) -> DataFrame:
    """Normalised messages with a known element, one row per message key."""
    return (
        normalize_elements(feed).where(is_known_element()).dropDuplicates(["msg_id"]).select(*FEED_COLUMNS)
    )


def latest_readings(feed: DataFrame) -> DataFrame:
    """The latest message per (station_id, obs_date, element); NULL values win too."""
    msgs = normalize_elements(feed).where(is_known_element())
    best = msgs.groupBy("station_id", "obs_date", "element").agg(
        F.max(F.struct("received_at", "msg_id", "value", "qflag")).alias("m")
    )
    return best.select(
        "station_id",
        "obs_date",
        "element",
        F.col("m.value").alias("value"),
        F.col("m.qflag").alias("qflag"),
        F.col("m.msg_id").alias("msg_id"),
        F.col("m.received_at").alias("received_at"),
    )


def latest_by_element(msgs: DataFrame) -> DataFrame:
    """Per (station_id, obs_date): for each element the latest (received_at, msg_id, value)."""
    return msgs.groupBy("station_id", "obs_date").agg(
        *[
            F.max(F.when(F.col("element") == e, F.struct("received_at", "msg_id", "value"))).alias(e)
            for e in ELEMENTS
        ]
    )


def merge_latest(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two per-element latest tables; commutative and idempotent."""
    return latest_by_element_union(a.unionByName(b))


def latest_by_element_union(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station_id", "obs_date").agg(*[F.max(e).alias(e) for e in ELEMENTS])


def wide_values(latest: DataFrame) -> DataFrame:
    """Per-element latest structs as one row per station and day in the observation layout."""
    return latest.select(
        F.col("station_id").alias("ID"),
        F.col("obs_date").alias("DATE"),
        *[F.col(f"{e}.value").alias(e) for e in WIDE_COLUMNS[2:]],
    )


def daily_wide(feed: DataFrame) -> DataFrame:
    """One wide row per station and day holding each element's latest value."""
    msgs = normalize_elements(feed).where(is_known_element())
    return wide_values(latest_by_element(msgs))


def late_messages(messages: DataFrame, max_days: int = 7) -> DataFrame:
    """Messages received more than ``max_days`` after the end of the day they report.

    ``lateness_hours`` is the whole hours from the next UTC midnight after
    ``obs_date`` to ``received_at``, rounded down; exactly at the limit is on time.
    """
    end_of_day = (F.unix_date(F.col("obs_date")).cast("long") + 1) * F.lit(DAY_MICROS)
    late_micros = F.unix_micros(F.col("received_at")) - end_of_day
    return messages.where(late_micros > F.lit(max_days * DAY_MICROS)).select(
        "msg_id",
        "station_id",
        "obs_date",
        "element",
        "received_at",
        F.floor(late_micros / F.lit(HOUR_MICROS)).cast("long").alias("lateness_hours"),
    )


def redelivered_messages(feed: DataFrame) -> DataFrame:
    """Message keys delivered on two or more rows, with the number of copies."""
    return feed.groupBy("msg_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def merge_daily_into_observations(
    obs: DataFrame, daily: DataFrame, dealt_by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Upsert wide daily readings into observations keyed by (ID, DATE).

    Every target row of a key present in ``daily`` takes the non-NULL source values
    and keeps its own elsewhere, coordinates included; a key only in ``daily`` adds
    one row without coordinates; other rows are unchanged. Repeating the merge with
    the same source changes nothing.

    ``daily`` has one row per key. Both tables move once, and the rows of a key meet in
    one task. ``dealt_by`` names columns of both tables that follow from the key and are kept:
    rows with equal values there stay together, ready to be written in partitions. Each task sorts
    its rows, so ``tasks`` sets how many it holds; without it Spark chooses by their stored size.
    """
    key = ["ID", "DATE", *dealt_by]
    source = daily.select(
        *key,
        *ELEMENTS,
        *[F.lit(None).cast("double").alias(c) for c in ("Latitude", "Longitude", "Elevation")],
        F.lit(True).alias("_fed"),
    )
    rows = obs.select(*dealt_by, *OBSERVATION_COLUMNS, F.lit(False).alias("_fed")).unionByName(source)
    if dealt_by:
        rows = rows.repartition(tasks, *dealt_by) if tasks else rows.repartition(*dealt_by)
    day = Window.partitionBy(*key)
    merged = rows.withColumns(
        {e: F.coalesce(F.max(F.when(F.col("_fed"), F.col(e))).over(day), F.col(e)) for e in ELEMENTS}
        | {"_known": F.min("_fed").over(day) == F.lit(False)}
    )
    return merged.where("NOT (_fed AND _known)").select(*dealt_by, *OBSERVATION_COLUMNS)
