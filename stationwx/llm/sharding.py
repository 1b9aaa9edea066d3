"""Shards of nearly equal bytes by sampled splitters and range partitioning.

Every record gets a sort key that puts equal texts side by side and spreads the copies of
one text by their ids. Boundaries between ranges are quantiles of a key sample in which a
record's chance grows with its size. Ranges that turn out too large for one task are
divided evenly by key; since keys are hashes, this splits a text that fills much of the
table as well as any other. Records are shuffled once, to their range, and running byte
totals place the shard boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationwx.llm.common import stored

SAMPLE_ROWS = 20_000
RANGES = 64
RANGE_BYTES = 32 << 20

_KEY_BITS = 52
_ID_BITS = 22


def _range_number(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, by a balanced tree of tests."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], _range_number(key, bounds[:middle], first)).otherwise(
        _range_number(key, bounds[middle + 1 :], first + middle + 1)
    )


def _pick(values: list[int], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)).cast("bigint") for v in values]), number + 1)


def shard_by_bytes(
    records: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard).

    A record weighs its text's UTF-8 bytes plus one; a null text has none. Shards differ by
    about one record's weight. Equal texts are neighbours, so they share a shard unless a
    boundary falls among them. All columns are returned; existing ones named ``shard`` or
    ``slot`` are replaced. An empty table gives an empty result. Records that agree in id and
    text may swap slots between runs.
    """
    text_part = F.shiftright(F.xxhash64(text_col), 64 - (_KEY_BITS - _ID_BITS)) + F.lit(
        1 << (_KEY_BITS - _ID_BITS - 1)
    )
    id_part = F.xxhash64(id_col).bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    key = F.shiftleft(text_part, _ID_BITS) + id_part
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1
    whole = F.struct(*[records[c] for c in records.drop("shard", "slot").columns])
    records = records.select(whole.alias("record"), key.alias("_key"), size.alias("_size"))

    sizes = stored(records.select("_key", "_size"), "shard-sizes")
    total = sizes.agg(F.sum("_size")).first()[0] or 1
    unit = max(1, total // SAMPLE_ROWS)
    draw = F.pmod(F.xxhash64("_key", "_size"), F.lit(unit))
    sample = sizes.where(draw < F.col("_size")).select(
        "_key", F.greatest(F.lit(1), F.col("_size") / unit).cast("bigint").alias("weight")
    )
    steps = [i / RANGES for i in range(1, RANGES)]
    bounds = sample.agg(F.percentile("_key", steps, F.col("weight"))).first()[0] or []
    bounds = sorted({int(b) for b in bounds})

    number = _range_number(F.col("_key"), bounds)
    held = dict(sizes.groupBy(number.alias("r")).agg(F.sum("_size")).collect())
    parts = [-(-held.get(r, 0) // RANGE_BYTES) or 1 for r in range(len(bounds) + 1)]
    lows, highs = [0, *bounds], [*bounds, 1 << _KEY_BITS]
    firsts = [sum(parts[:r]) for r in range(len(parts))]
    width = [max(1, -(-(h - l) // p)) for l, h, p in zip(lows, highs, parts)]
    piece = _pick(firsts, F.col("_range")) + F.floor(
        (F.col("_key") - _pick(lows, F.col("_range"))) / _pick(width, F.col("_range"))
    )

    def pieces(df: DataFrame) -> DataFrame:
        return df.withColumn("_range", number).withColumn("_piece", piece).drop("_range")

    in_order = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        pieces(sizes)
        .groupBy("_piece")
        .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
        .select(
            "_piece",
            F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("_rows_before"),
        ),
        "shard-ranges",
    )

    def placed(df: DataFrame) -> DataFrame:
        within = Window.partitionBy("_piece").orderBy("_key", "_size")
        running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        at = F.col("_bytes_before") + F.sum("_size").over(running) - F.col("_size")
        return (
            pieces(df)
            .join(F.broadcast(starts), "_piece")
            .withColumns(
                {
                    "shard": F.floor(at.cast("decimal(38,0)") * shards / total).cast("int"),
                    "_row": F.col("_rows_before") + F.row_number().over(within) - 1,
                }
            )
        )

    first_rows = dict(placed(sizes).groupBy("shard").agg(F.min("_row")).collect())
    starts_of_shards = [first_rows.get(s, 0) for s in range(shards)]
    return (
        placed(records)
        .withColumn("slot", F.col("_row") - _pick(starts_of_shards, F.col("shard")))
        .select("record.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded records as Parquet, one folder ``shard=K`` per shard."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
