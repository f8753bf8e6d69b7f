"""Scoring and outcome tracking with a tree trained before the stream starts.

The model, the age fill and the sex levels are learned once on the labelled
manifest. Scoring is a stateless projection of each arriving holdout record
(the model is one nested expression, the levels a static broadcast table),
written by the file sink, whose commit log makes every row appear exactly
once across stops and restarts. Outcome tracking drops repeated outcomes
with streaming deduplication state keyed by passenger, so a repeat counts
once even when it arrives in a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import tree
from shipshape.plans import training
from shipshape.sources.tables import new_work_path, read_table
from shipshape.streaming.aggregates import read_result
from shipshape.streaming.sources import manifest_table_stream, run_until_caught_up


def trained_limited_tree(spark: SparkSession, data_dir: str):
    """(model, encoding) of the limited tree on the labelled manifest."""
    m_df = read_table(spark, data_dir, "manifest")
    enc = training.learn_encoding(m_df)
    model = training.fit_on(training.training_matrix(m_df, enc), **training.LIMITED)
    return model, enc


def score_stream(records: DataFrame, model: tree.TreeModel, enc: training.Encoding) -> DataFrame:
    """passenger_id, recorded_at, leaf and prediction of each arriving record."""
    coded = enc.features(records)
    scored = tree.predict(model, coded, [F.col("age"), F.col("sex_code").cast("double")])
    return scored.select("passenger_id", "recorded_at", "leaf", "prediction")


def run_scoring(records: DataFrame, model, enc, work_dir: str) -> None:
    query = (
        score_stream(records, model, enc)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{work_dir}/predictions")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def stream_score_holdout(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Predictions for holdout records as they arrive, each written once."""
    work_dir = work_dir or new_work_path(spark, "stream_score_holdout")
    model, enc = trained_limited_tree(spark, data_dir)
    run_scoring(manifest_table_stream(spark, data_dir, "manifest_holdout"), model, enc, work_dir)
    return read_result(
        spark, f"{work_dir}/predictions", "passenger_id bigint, recorded_at timestamp, leaf string, prediction bigint"
    )


def prediction_summary(holdout: DataFrame, model, enc) -> DataFrame:
    """Per holdout passenger: rows scored and rows predicted as each class.

    Two-phase, so a passenger with many repeated records costs one partial
    row per task.
    """
    scored = score_stream(holdout, model, enc)
    return scored.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == 1).alias("n_pred_1"),
    )


def run_outcome_accuracy(outcomes: DataFrame, summary: DataFrame, work_dir: str) -> None:
    """Keep n_rows and n_correct over deduplicated arriving outcomes."""
    once = outcomes.dropDuplicates(["passenger_id"])
    joined = once.join(summary, "passenger_id")
    correct = F.when(F.col("survived") == 1, F.col("n_pred_1")).otherwise(F.col("n_rows") - F.col("n_pred_1"))
    counts = joined.agg(F.sum("n_rows").alias("n_rows"), F.sum(correct).alias("n_correct"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/result")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def current_accuracy(spark: SparkSession, work_dir: str) -> DataFrame:
    """n_rows, n_correct and accuracy from the current counts."""
    counts = read_result(spark, f"{work_dir}/result", "n_rows bigint, n_correct bigint", (0, 0))
    return counts.select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("accuracy"),
    )


def stream_outcome_accuracy(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Holdout accuracy of the limited tree kept current as outcomes arrive."""
    work_dir = work_dir or new_work_path(spark, "stream_outcome_accuracy")
    model, enc = trained_limited_tree(spark, data_dir)
    summary = prediction_summary(read_table(spark, data_dir, "manifest_holdout"), model, enc)
    summary.write.mode("overwrite").parquet(f"{work_dir}/predictions")
    fixed = spark.read.parquet(f"{work_dir}/predictions")
    outcomes = manifest_table_stream(spark, data_dir, "holdout_outcomes")
    run_outcome_accuracy(outcomes, fixed, work_dir)
    return current_accuracy(spark, work_dir)
