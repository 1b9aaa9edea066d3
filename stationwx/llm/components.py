"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach.

    Returns ``node`` and ``component``. Every pass re-hangs all neighbours of a node
    on its smallest neighbour, first the larger ones, then the smaller ones, until no
    edge changes; the number of passes grows with the logarithm of the longest path.
    Stars of any size stay one row per member, and a pass never holds the neighbours
    of a node together: smallest neighbours come from map-side minima. Edges with a
    null end and loops are ignored.
    """
    links = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "component-edges",
    )
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (
            both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        roots = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(roots, "u")
        links = stored(
            smaller.select("u", F.col("m").alias("v"))
            .union(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
            .distinct(),
            "component-edges",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
