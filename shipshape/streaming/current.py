"""Tables that a stream keeps current: latest records and value counts.

Both keep one state row per key in the checkpoint folder, without a watermark,
so no record is dropped for lateness. A batch writes only the keys that it
changed, into a partition of its own; reading takes each key from the latest
batch that changed it. A replayed batch overwrites its own partition, so a
restart neither loses nor doubles anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions import col
from shipshape.operators.value_totals import VALUE, VALUE_TYPES, describe_counts, present_values
from shipshape.sources.tables import new_work_path
from shipshape.streaming.sources import manifest_table_stream, run_until_caught_up


def _keep_changes(changes: DataFrame, work_dir: str) -> None:
    """Write what each batch changes below ``work_dir``, until the stream has caught up."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/changes/batch={batch_id}")

    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def _latest(spark: SparkSession, work_dir: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Each key as the latest batch that changed it left it."""
    try:
        changes = spark.read.schema(f"{schema}, batch bigint").parquet(f"{work_dir}/changes")
    except AnalysisException:
        # No batch has run yet.
        return spark.createDataFrame([], schema)
    names = [c for c in changes.columns if c not in ("batch", *keys)]
    latest = F.max_by(F.struct(*[col(c) for c in names]), "batch").alias("latest")
    return changes.groupBy(*[col(k) for k in keys]).agg(latest).select(*[col(k) for k in keys], "latest.*")


def run_latest_records(records: DataFrame, key: str, latest_by: str, work_dir: str) -> None:
    """Keep the latest record of every ``key`` of the stream ``records``.

    Records of one key and time are expected to be copies; of others the
    greatest counts, so the order of arrival never matters.
    """
    rest = [c for c in records.columns if c not in (key, latest_by)]
    newest = F.max(F.struct(col(latest_by), *[col(c) for c in rest])).alias("record")
    _keep_changes(records.groupBy(col(key)).agg(newest), work_dir)


def latest_records(spark: SparkSession, schema: T.StructType, key: str, work_dir: str) -> DataFrame:
    """The latest record of every key so far, in the columns of the stream."""
    fields = {f.name: f.dataType.simpleString() for f in schema.fields}
    by_name = ", ".join(f"`{n}`: {t}" for n, t in fields.items() if n != key)
    found = _latest(spark, work_dir, f"`{key}` {fields[key]}, record struct<{by_name}>", [key])
    return found.select(*[col(n) if n == key else F.col("record")[n].alias(n) for n in fields])


def stream_current_manifest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One current record per passenger, kept up to date as manifest records arrive."""
    work_dir = work_dir or new_work_path(spark, "stream_current_manifest")
    records = manifest_table_stream(spark, data_dir, "manifest")
    run_latest_records(records, "passenger_id", "recorded_at", work_dir)
    return latest_records(spark, records.schema, "passenger_id", work_dir)


def run_value_counts(records: DataFrame, work_dir: str) -> None:
    """Keep the number of occurrences of every value of every column."""
    _keep_changes(present_values(records).groupBy(*VALUE).agg(F.count("*").alias("c")), work_dir)


def current_profile(spark: SparkSession, schema: T.StructType, work_dir: str) -> DataFrame:
    """The summary of every column of the records so far."""
    return describe_counts(_latest(spark, work_dir, f"{VALUE_TYPES}, c bigint", VALUE), schema)


def stream_profile_holdout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The summary of every holdout column, kept current as records arrive."""
    work_dir = work_dir or new_work_path(spark, "stream_profile_holdout")
    records = manifest_table_stream(spark, data_dir, "manifest_holdout")
    run_value_counts(records, work_dir)
    return current_profile(spark, records.schema, work_dir)
