"""Helpers shared by the operators: stored intermediates, checked broadcasts, prefix sums, runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import stationwx
from stationwx.session import new_run_dir
from stationwx.sources.tables import read_table

BROADCAST_ROWS = 2_000_000
#: Every writing task holds a row group in memory, and tables of texts fill it whatever its size.
ROW_GROUP_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage at files that every executor can read again, so a lost
    executor costs only its own tasks, and a frame used several times is computed once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame of a few narrow columns for broadcast if it has at most ``max_rows``.

    A larger frame is returned as it is and joins by shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


#: Makes Python workers give memory back. They live through many stages, and by default each
#: keeps what its largest arrays took.
WORKER_MEMORY = {
    "MALLOC_ARENA_MAX": "2",
    "MALLOC_MMAP_THRESHOLD_": str(4 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(16 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver loaded it, and free memory.

    The path matters for local sessions and shared file systems; elsewhere the package comes
    with ``--py-files`` and the extra search path is idle.
    """
    root = str(Path(stationwx.__file__).resolve().parent.parent)
    for name, value in {"PYTHONPATH": root, **WORKER_MEMORY}.items():
        spark.sparkContext.environment.setdefault(name, value)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, data_dir, "documents")


def without_documents(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column frame ``ids``, columns unchanged.

    Rows without an id cannot be named by a decision and stay.
    """
    gone = small_side(stored(ids.toDF("_gone").where("_gone IS NOT NULL").distinct(), "dropped"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted batches into one table per run of rows with equal ``keys``.

    Only the current run is held, so a partition of any size streams through.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        start = 0
        for i, key in enumerate(zip(*columns)):
            if key != last:
                if i > start:
                    held.append(pa.Table.from_batches([batch.slice(start, i - start)]))
                if held:
                    yield pa.concat_tables(held)
                held, start, last = [], i, key
        held.append(pa.Table.from_batches([batch.slice(start)]))
    if held:
        yield pa.concat_tables(held)


def running_totals(
    df: DataFrame,
    groups: list[str],
    order: str,
    weight: Column,
    name: str,
    rows_per_part: int = 1_000_000,
) -> DataFrame:
    """``df`` with column ``name``: the sum of ``weight`` over earlier rows of the same group.

    Rows are ordered by a hash of ``order``, then by ``order``, which must be unique and not
    null. A group is summed in parts that fit one task each and shifted by the totals of the
    parts before, so a group may hold any share of the rows. ``df`` must be stored.
    """
    parts = max(8, df.count() // rows_per_part)
    df = df.withColumns({"_part": F.pmod(F.xxhash64(order), F.lit(parts)), "_weight": weight})
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(*groups, "_part")
        .agg(F.sum("_weight").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .drop("_total")
    )
    within = (
        Window.partitionBy(*groups, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn(name, F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .join(offsets, [*groups, "_part"])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_part", "_weight", "_offset")
    )
