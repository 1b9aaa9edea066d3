"""Not-modified records of a web archive resolved to the page they stand for.

A crawler that asks again for a page and hears that it has not changed stores a revisit
record without a body. Its page is the latest earlier full response under the same address.
The as-of join works in periods: within a period the last response before each revisit comes
from a running window, and the last response of every earlier period is carried over. One
address with a third of all captures is thus split by time, and only the few columns that
the search needs take part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 86_400

#: Header fields that describe the stored body or one connection; a revisit never replaces them.
HELD_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
]


def canonical_url(url: Column) -> Column:
    """An address without what does not select a page.

    Scheme, ``www.``, default ports, fragments, ``utm_`` parameters and trailing slashes go, and
    the host is lower-cased. Path and other parameters keep their case and order.
    """
    bare = F.regexp_replace(F.trim(url), r"^(?i:https?)://(?i:www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(rest, r"[/?&]+$", ""))


def _matches(revisit: Column, response: Column) -> Column:
    """Whether the validators agree: entity tags if both have one, else modification dates."""

    def tag(headers: Column) -> Column:
        return F.regexp_replace(headers["etag"], "^W/", "")

    by_tag = tag(revisit) == tag(response)
    by_date = revisit["last-modified"] == response["last-modified"]
    return F.coalesce(by_tag, by_date, F.lit(True))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then agree, the last value stays."""
    entries = F.transform(
        F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]),
    )
    return F.map_from_entries(last)


def merge_headers(stored: Column, fresh: Column) -> Column:
    """A stored response's headers updated with those a not-modified answer may replace."""
    allowed = F.map_filter(fresh, lambda k, _: ~k.isin(HELD_HEADERS))
    kept = F.map_filter(stored, lambda k, _: ~F.coalesce(F.map_contains_key(allowed, k), F.lit(False)))
    return F.map_concat(kept, allowed)


def resolve_revisits(records: DataFrame, period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Give every revisit record the headers and body of the response it confirms.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``headers`` (a map) and ``body``. Returns one row per revisit: ``record_id``,
    ``url``, ``captured_at``, ``response_id``, ``status``, ``headers`` and ``body``. The status is
    ``resolved``, ``changed`` (the validators disagree) or ``missing`` (no earlier response, or no
    address or time); in the last two cases there is no body and the headers are the revisit's
    own. Of captures at the same moment, smaller ids come first. Records of other kinds and other
    columns are ignored. Repeated revisit rows each come back once. Where rows share an id though
    they differ, revisits take the latest response found for any of them, and the response
    captured first counts.
    """
    records = records.select(
        "record_id", "url", "captured_at", "kind", _lower_keys(F.col("headers")).alias("headers"), "body"
    )
    place = F.struct(F.col("captured_at").alias("t"), F.col("record_id").alias("id"))
    slim = records.where(
        F.col("kind").isin("response", "revisit") & F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    ).select(
        canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_timestamp("captured_at") / period_seconds).alias("period"),
        "record_id",
        "kind",
        place.alias("place"),
        F.when(F.col("kind") == "response", place).alias("response"),
    )
    earlier = (
        Window.partitionBy("page", "period").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    )
    here = slim.withColumn("found", F.last("response", ignorenulls=True).over(earlier)).where(
        "kind = 'revisit'"
    )
    before = Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slim.groupBy("page", "period")
        .agg(F.max("response").alias("newest"))
        .select("page", "period", F.last("newest", ignorenulls=True).over(before).alias("carried"))
    )
    matches = (
        here.join(carried, ["page", "period"])
        .groupBy("record_id")
        .agg(F.max(F.coalesce("found", "carried"))["id"].alias("response_id"))
    )
    responses = (
        records.where("kind = 'response'")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(F.min_by(F.struct("headers", "body"), F.struct("captured_at", "body")).alias("stored"))
        .select("response_id", F.col("stored.headers").alias("stored_headers"), F.col("stored.body").alias("stored_body"))
    )
    revisits = records.where("kind = 'revisit'").drop("body", "kind").join(matches, "record_id", "left")
    resolved = _matches(F.col("headers"), F.col("stored_headers"))
    status = F.when(F.col("stored_headers").isNull(), "missing").when(resolved, "resolved").otherwise("changed")
    return (
        revisits.join(responses, "response_id", "left")
        .withColumn("status", status)
        .select(
            "record_id",
            "url",
            "captured_at",
            "response_id",
            "status",
            F.when(
                F.col("status") == "resolved", merge_headers(F.col("stored_headers"), F.col("headers"))
            ).otherwise(F.col("headers")).alias("headers"),
            F.when(F.col("status") == "resolved", F.col("stored_body")).alias("body"),
        )
    )
