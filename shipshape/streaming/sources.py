"""Stream sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``pattern``, read as a
    stream: files already there and files added later, each exactly once.

    The schema is taken from the files present now, so a stream never infers
    types batch by batch.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def manifest_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` (one file or a folder of
    files) as a stream. A batch takes every file that waits, so a cluster
    works through a backlog at once, unless ``max_files_per_trigger`` is set."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return table_stream(spark, path, "*.parquet", max_files_per_trigger)
    return table_stream(spark, data_dir.rstrip("/"), f"{name}.parquet", max_files_per_trigger)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the file system that Spark reads ``path`` from holds a folder there."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
