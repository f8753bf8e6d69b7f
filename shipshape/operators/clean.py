"""Cleaning and encoding: fill gaps by mode or mean, number category levels,
and encode a column with learned levels.

Fill values are one-row global aggregates used as scalar subqueries, so the
plan stays lazy, the rows are never shuffled to fill them, and an all-missing
column keeps its rows (the aggregate is NULL and the fill leaves NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import col, is_missing, nan_to_null
from shipshape.operators.profile import column_mean, column_mode
from shipshape.sources.tables import checkpoint_or_persist

# A level table at most this long is broadcast to the rows it encodes.
BROADCAST_LEVELS = 1_000_000


def fill_value_mode(df: DataFrame, column: str):
    """The commonest present value of ``column`` as a scalar subquery."""
    return column_mode(df, column).scalar()


def fill_value_mean(df: DataFrame, column: str):
    """The mean of the present values of ``column`` as a scalar subquery."""
    return column_mean(df, column).scalar()


def impute_mode(df: DataFrame, column: str, fill=None) -> DataFrame:
    """Replace missing values of ``column`` with its commonest value.

    ``fill`` may give the value (a literal or Column) learned elsewhere.
    """
    dtype = df.schema[column].dataType
    value = fill_value_mode(df, column) if fill is None else fill
    filled = F.when(is_missing(col(column), dtype), value).otherwise(col(column))
    return df.withColumn(column, filled.cast(dtype))


def impute_mean(df: DataFrame, column: str, fill=None) -> DataFrame:
    """Replace missing values of ``column`` with its mean; the result is a double.

    ``fill`` may give the value (a literal or Column) learned elsewhere.
    """
    dtype = df.schema[column].dataType
    value = fill_value_mean(df, column) if fill is None else fill
    filled = F.when(is_missing(col(column), dtype), value).otherwise(col(column).cast("double"))
    return df.withColumn(column, filled.cast("double"))


def category_levels(df: DataFrame, column: str) -> DataFrame:
    """(code, level): the distinct present values sorted ascending in their own
    type, numbered from 0 without gaps.

    The levels are range-partitioned and numbered within each partition, and
    each partition's first code is the running total of the partitions before
    it, so no single task ever holds all the levels.
    """
    dtype = df.schema[column].dataType
    levels = df.select(nan_to_null(col(column), dtype).alias("level")).where(F.col("level").isNotNull()).distinct()
    ranged = checkpoint_or_persist(
        levels.repartitionByRange("level").withColumn("__part", F.spark_partition_id())
    )
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition of the level table.
    offsets = sizes.select(
        "__part",
        (
            F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__offset"),
    )
    numbered = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__part").orderBy("level"))
    )
    return (
        numbered.join(F.broadcast(offsets), "__part")
        .select(
            (F.coalesce("__offset", F.lit(0)) + F.col("__rn") - F.lit(1)).cast("int").alias("code"),
            "level",
        )
        .orderBy("code")
    )


def encode_category(
    df: DataFrame, column: str, levels: DataFrame | None = None, code_name: str | None = None
) -> DataFrame:
    """Add (or replace ``column`` with) the code of each row's value.

    A missing value, or one absent from ``levels``, gets -1. ``levels`` is a
    (code, level) table such as category_levels returns (by default the
    levels of ``df`` itself); it is broadcast when it holds at most
    BROADCAST_LEVELS rows and joined by a shuffle otherwise.
    """
    if levels is None:
        levels = checkpoint_or_persist(category_levels(df, column))
    code_name = code_name or column
    n_levels = levels.count()
    lv = levels.select(F.col("level").alias("__level"), F.col("code").alias("__code"))
    if n_levels <= BROADCAST_LEVELS:
        lv = F.broadcast(lv)
    dtype = df.schema[column].dataType
    joined = df.join(lv, nan_to_null(col(column), dtype) == F.col("__level"), "left")
    code = F.coalesce(F.col("__code"), F.lit(-1)).cast("int")
    if code_name == column:
        out = joined.select(*[code.alias(c) if c == column else col(c) for c in df.columns])
    else:
        out = joined.select(*[col(c) for c in df.columns], code.alias(code_name))
    return out
