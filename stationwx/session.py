"""Where jobs keep intermediate and output data.

Lineage is cut with reliable ``DataFrame.checkpoint()`` calls and outputs are
written below a shared folder. Both come from the session: the cluster names the
shared folder in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own; a cluster session without it is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "stationwx.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationwx-checkpoints-"))
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()``, with the session's checkpoint folder set up first if needed."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``stationwx.output.dir``, else below the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/stationwx-output"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job; nothing is created yet."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    A small input file can arrive as one split; work that passes over the rows many
    times (model training) or writes them (CSV encoding) then runs in one task.
    Inputs that already have enough splits are returned unchanged, with no shuffle.
    Meant for narrow plans (scans, broadcast joins, filters): counting the
    partitions of a plan with shuffles would run its shuffle stages first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
