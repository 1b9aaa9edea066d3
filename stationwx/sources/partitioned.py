"""Partitioned Parquet tables updated a few partitions at a time.

A batch of changes usually touches a handful of partitions (recent days or
months). Only those are read, merged with the changes, written in full to a pending
folder beside the table and put in place from there with dynamic partition
overwrite; the rest of the table is never read or rewritten. A run that stops while
partitions are being replaced leaves the complete pending copy, and the next run
puts it in place before it reads anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such folder or it has no files yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct partition values of a batch; as many as partitions it touches."""
    return [r[0] for r in df.select(column).distinct().collect()]


def existing_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    table = read_if_exists(spark, path)
    if table is None:
        return None
    return table.where(F.col(column).isin(values))


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    Each task then writes few partition folders (few files), and adaptive execution
    still splits a partition value that holds too many rows for one task.
    """
    return df.hint("rebalance", column)


def overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions that ``df`` has rows of, writing the rows where they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


FILE_TASKS_CONF = "spark.sql.files.minPartitionNum"


@contextmanager
def a_task_per_file(df: DataFrame):
    """Let Spark read each small file of ``df`` in a task of its own, where it would pack many into one.

    A task that writes partitions sorts all its rows first, so it then holds those of one file.
    """
    spark = df.sparkSession
    before = spark.conf.get(FILE_TASKS_CONF, None)
    spark.conf.set(FILE_TASKS_CONF, max(1, len(df.inputFiles()), int(before or 0)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FILE_TASKS_CONF)
        else:
            spark.conf.set(FILE_TASKS_CONF, before)


def _file(spark: SparkSession, path: str):
    """A Hadoop path and its file system, which may be a store that only Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def pending_folder(path: str) -> str:
    return f"{path.rstrip('/')}-pending"


def finish_pending(spark: SparkSession, path: str, column: str) -> None:
    """Put merged partitions in place that a stopped run has left complete but perhaps unused."""
    folder, files = _file(spark, pending_folder(path))
    if not files.exists(folder):
        return
    for entry in files.listStatus(folder):
        copy = entry.getPath().toString()
        used = _file(spark, f"{copy}/_USED")[0]
        if files.exists(_file(spark, f"{copy}/_SUCCESS")[0]) and not files.exists(used):
            overwrite_partitions(rebalanced(spark.read.parquet(copy), column), path, column)
            files.create(used).close()


def retire_pending(spark: SparkSession, path: str) -> None:
    """Mark what stopped runs left for ``path`` as used, so that no later run applies it.

    To be called before the table is replaced: a pending copy belongs to the table it was made from.
    """
    folder, files = _file(spark, pending_folder(path))
    if files.exists(folder):
        for entry in files.listStatus(folder):
            used = _file(spark, f"{entry.getPath().toString()}/_USED")[0]
            if not files.exists(used):
                files.create(used).close()


def upsert_partitions(
    spark: SparkSession,
    path: str,
    changes: DataFrame,
    column: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    grouped: bool = False,
) -> None:
    """Rewrite the partitions of ``path`` that ``changes`` touches with ``merge(old, changes)``.

    ``grouped`` says that ``merge`` returns each partition's rows in few tasks, so that they needn't
    be moved again before they are written. One writer at a time. Stopped at any point, the next
    call ends in the same table.
    """
    finish_pending(spark, path, column)
    values = partition_values(changes, column)
    if not values:
        return
    old = existing_partitions(spark, path, column, values)
    copy = f"{pending_folder(path)}/{uuid.uuid4().hex}"

    rows = merge(old, changes)
    (rows if grouped else rebalanced(rows, column)).write.parquet(copy)
    merged = spark.read.parquet(copy)
    if grouped:
        with a_task_per_file(merged):
            overwrite_partitions(merged, path, column)
    else:
        overwrite_partitions(rebalanced(merged, column), path, column)
    written, files = _file(spark, copy)
    files.delete(_file(spark, f"{copy}/_SUCCESS")[0], False)  # a half-deleted copy is never used
    files.delete(written, True)


def append_new_keys(
    spark: SparkSession, path: str, batch: DataFrame, key: str, column: str
) -> None:
    """Append one row for each key of ``batch`` that is not yet stored in the same partition.

    Stored copies of a row always land in the partition of the original (the
    partition value is part of the row), so checking the touched partitions is
    exact, and appending the same batch twice adds nothing the second time. When
    keys grow with arrival, the key-range filter lets Parquet skip all row groups
    written long before the batch.
    """
    span = batch.groupBy(column).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    if not span:
        return
    old = existing_partitions(spark, path, column, [r[column] for r in span])
    batch = batch.dropDuplicates([key])
    if old is None:
        new = batch
    else:
        lo, hi = min(r["lo"] for r in span), max(r["hi"] for r in span)
        stored = old.where(F.col(key).between(lo, hi)).select(column, key)
        new = batch.join(stored, [column, key], "left_anti")
    rebalanced(new, column).write.mode("append").partitionBy(column).parquet(path)
