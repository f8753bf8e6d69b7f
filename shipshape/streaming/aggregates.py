"""Running profiles of passenger records as they arrive.

Both jobs are streaming aggregations without a watermark: no record is ever
dropped for arriving late, and every repeat counts, as in the batch jobs.
Partial counts are combined within each task before the state store is
updated. The state and the progress live in the checkpoint folder, so a
restart resumes where the last committed batch ended, and each batch
overwrites the current result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.functions import col, is_missing, round_half_even
from shipshape.streaming.sources import manifest_table_stream, run_until_caught_up
from shipshape.sources.tables import new_work_path


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_missing_counts(records: DataFrame, work_dir: str) -> None:
    """Keep per-column missing counts of the stream ``records`` current in
    ``<work_dir>/result``, with state in ``<work_dir>/checkpoint``."""
    fields = records.schema.fields
    counts = records.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_to(f"{work_dir}/result"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_result(spark: SparkSession, path: str, empty_schema: str, empty_row: tuple | None = None) -> DataFrame:
    """The current result table, or the answer for no records yet when no
    batch has run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # No record has arrived yet, so no batch has written a result.
        return spark.createDataFrame([empty_row] if empty_row is not None else [], empty_schema)


def current_missing_values(spark: SparkSession, work_dir: str, columns: list[str]) -> DataFrame:
    """column_name, missing_count and missing_rate from the current counts."""
    schema = "n bigint, " + ", ".join(f"m{i} bigint" for i in range(len(columns)))
    counts = read_result(spark, f"{work_dir}/result", schema, tuple([0] * (len(columns) + 1)))
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(name).alias("column_name"),
            F.col(f"m{i}").alias("missing_count"),
            round_half_even(F.try_divide(F.col(f"m{i}"), F.col("n")), 4).alias("missing_rate"),
        )
        for i, name in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows))).orderBy("position").drop("position")


def stream_missing_values(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Missing counts of manifest records kept current as they arrive."""
    work_dir = work_dir or new_work_path(spark, "stream_missing_values")
    records = manifest_table_stream(spark, data_dir, "manifest")
    run_missing_counts(records, work_dir)
    return current_missing_values(spark, work_dir, records.columns)


def run_rate_counts(records: DataFrame, keys: list[str], outcome: str, work_dir: str) -> None:
    """Keep per-group outcome counts of the stream ``records`` current."""
    present = F.lit(True)
    for k in keys:
        present = present & col(k).isNotNull()
    counts = (
        records.where(present)
        .groupBy(*[col(k) for k in keys])
        .agg(F.count(col(outcome)).alias("total"), F.sum(col(outcome)).alias("positives"))
    )
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_to(f"{work_dir}/result"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def current_rates(spark: SparkSession, work_dir: str, keys: list[str], key_schema: str | None = None) -> DataFrame:
    """keys, total, positives and rate from the current per-group counts."""
    key_schema = key_schema or ", ".join(f"{k} string" for k in keys)
    counts = read_result(spark, f"{work_dir}/result", f"{key_schema}, total bigint, positives bigint")
    return counts.select(
        *[col(k) for k in keys],
        F.col("total"),
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        round_half_even(F.try_divide(F.col("positives").cast("double"), F.col("total")), 4).alias("rate"),
    ).orderBy(*[col(k) for k in keys])


def stream_rate_by_group(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Survival counts and rates by sex and class kept current as records arrive."""
    work_dir = work_dir or new_work_path(spark, "stream_rate_by_group")
    records = manifest_table_stream(spark, data_dir, "manifest")
    run_rate_counts(records, ["sex", "pclass"], "survived", work_dir)
    return current_rates(spark, work_dir, ["sex", "pclass"], "sex string, pclass bigint")
