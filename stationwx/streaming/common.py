"""Stream sources and running a stream over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def table_stream_path(data_dir: str, name: str) -> str:
    """A path pattern matching table ``name`` of ``data_dir`` as a file or a folder of files.

    File stream sources watch a folder or a pattern; a pattern lets a single
    Parquet file be streamed as well.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving Parquet files below ``path`` with the columns of ``schema``.

    Folders named after a partition value are entered but add no column: rows can then be told
    apart by their position, which Spark can't give for a stream with partition columns.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived, in as many batches as needed, then stop.

    Progress is committed to ``checkpoint``; the next run resumes after it.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
