"""Continuous ingest of raw manifest CSV lines into a typed table.

Lines arrive in any order and batching. Each micro-batch, in one
``foreachBatch`` call:

- records the header status of files whose line 1 arrived in the batch,
- takes the batch's record lines together with the lines still waiting for
  their file's header,
- parses the lines of files with a known header into typed records and
  quarantined lines, exactly as the batch reader does,
- keeps the lines of files whose header has not arrived as the new waiting
  set.

Every output is written to the partition ``batch_id=<id>`` of its table with
dynamic partition overwrite, and a batch reads only the partitions of
earlier batches, so a batch replayed after a failure rewrites exactly what it
wrote before. Progress lives in the checkpoint folder; a stop and restart at
any point leaves every record exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.plans.ingest import MANIFEST_FIELDS, MANIFEST_HEADER
from shipshape.sources import csv
from shipshape.sources.tables import new_work_path
from shipshape.streaming.sources import manifest_table_stream, run_until_caught_up

_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_STATUS_SCHEMA = "__file string, __file_problem string"


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int, only_last: bool = False) -> DataFrame:
    """Rows that batches before ``batch_id`` wrote to ``path``."""
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    except AnalysisException:
        # No earlier batch has written this table yet.
        return spark.createDataFrame([], schema)
    if only_last:
        df = df.where(F.col("batch_id") == batch_id - 1)
    else:
        df = df.where(F.col("batch_id") < batch_id)
    return df.drop("batch_id")


def ingest_batch(work_dir: str):
    """The foreachBatch function writing below ``work_dir``."""

    def process(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.select("file_name", "line_no", "line").persist()
        try:
            new_status = csv.header_status(lines.where(F.col("line_no") == 1), MANIFEST_HEADER)
            _write_partition(new_status, f"{work_dir}/headers", batch_id)
            status = _earlier(spark, f"{work_dir}/headers", _STATUS_SCHEMA, batch_id + 1)
            waiting = _earlier(spark, f"{work_dir}/waiting", _LINES_SCHEMA, batch_id, only_last=True)
            body = lines.where(F.col("line_no") > 1).unionByName(waiting)
            records, quarantine, pending = csv.parse_with_headers(
                body, status, len(MANIFEST_HEADER), MANIFEST_FIELDS, keep_unknown=True
            )
            _write_partition(records, f"{work_dir}/records", batch_id)
            _write_partition(quarantine, f"{work_dir}/quarantine", batch_id)
            _write_partition(pending, f"{work_dir}/waiting", batch_id)
        finally:
            lines.unpersist()

    return process


def run_ingest(lines: DataFrame, work_dir: str) -> None:
    query = (
        lines.writeStream.foreachBatch(ingest_batch(work_dir))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


_RECORDS_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in MANIFEST_FIELDS)


def ingested_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every typed record ingested so far."""
    return _earlier(spark, f"{work_dir}/records", _RECORDS_SCHEMA, 2**62)


def stream_load_manifest_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest manifest_lines as a stream and return the typed records."""
    work_dir = work_dir or new_work_path(spark, "stream_manifest_lines")
    run_ingest(manifest_table_stream(spark, data_dir, "manifest_lines"), work_dir)
    return ingested_records(spark, work_dir)
