"""Whole-table and single-column profiles.

Every whole-table profile is one aggregation over all columns at once, never
one job per column, and is reshaped into a long table keyed by
``column_name``. Only exact distinct counts aggregate each column by itself,
within one job, to bound a task's memory. Missing means NULL, and also NaN in
a floating column; an empty string is a value.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions import (
    col,
    is_missing,
    is_numeric_type,
    nan_to_null,
    round_half_even,
    utc_text,
)
from shipshape.operators.quantiles import exact_quantiles, group_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _check_flat(df: DataFrame) -> None:
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            raise TypeError(f"column {f.name!r} is nested; profiles take flat tables")


def _long(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_columns")
    )


def column_info(df: DataFrame) -> DataFrame:
    """position, column_name, dtype and non_null count of every column."""
    _check_flat(df)
    fields = df.schema.fields
    agg = df.agg(
        *[F.count_if(~is_missing(col(f.name), f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)]
    )
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(_long(rows))


def missing_values(df: DataFrame) -> DataFrame:
    """column_name, missing_count and missing_rate (4 places) of every column."""
    _check_flat(df)
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_missing(col(f.name), f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{i}").alias("missing_count"),
            round_half_even(F.try_divide(F.col(f"m{i}"), F.col("n")), 4).alias("missing_rate"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(_long(rows)).orderBy("position").drop("position")


def _counts_by_column(df: DataFrame) -> DataFrame:
    """position, column_name, dtype, missing_count and n_unique of every column.

    Each column is aggregated by itself, and a columnar source reads no other
    for it. Exact distinct counts of several columns at once would copy every
    row for every column, and a task would hold all their values together.
    """
    _check_flat(df)
    return reduce(
        DataFrame.unionAll,
        [
            df.agg(
                F.count_if(is_missing(col(f.name), f.dataType)).alias("missing_count"),
                F.count_distinct(nan_to_null(col(f.name), f.dataType)).alias("n_unique"),
            ).select(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                "missing_count",
                "n_unique",
            )
            for i, f in enumerate(df.schema.fields)
        ],
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """column_name and n_unique, the exact number of distinct present values."""
    return _counts_by_column(df).orderBy("position").select("column_name", "n_unique")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """column_name and n_unique_approx, a HyperLogLog++ estimate of the distinct
    present values with relative standard deviation ``rsd``.

    Each value is hashed in its own type (so numbers equal in value hash
    alike), the hashes of all columns are unpivoted into one column, and one
    sketch per column is built by a grouped aggregation, which keeps a single
    sketch buffer per group however many columns the table has.
    """
    _check_flat(df)
    spark = df.sparkSession
    fields = df.schema.fields
    pairs = []
    for i, f in enumerate(fields):
        v = nan_to_null(col(f.name), f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            v = v + F.lit(0.0)
        pairs.append(F.struct(F.lit(i).alias("position"), F.when(v.isNotNull(), F.xxhash64(v)).alias("h")))
    sketches = df.select(_long(pairs)).groupBy("position").agg(
        F.approx_count_distinct("h", rsd).alias("n_unique_approx")
    )
    names = spark.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields)], "position int, column_name string"
    )
    # One row per column of the input schema.
    return (
        names.join(F.broadcast(sketches), "position", "left")
        .select("position", "column_name", F.coalesce("n_unique_approx", F.lit(0)).alias("n_unique_approx"))
        .orderBy("position")
        .drop("position")
    )


def incomplete_columns(df: DataFrame) -> DataFrame:
    """dtype, missing_count and n_unique of the columns with a missing value."""
    return _counts_by_column(df).where("missing_count > 0").orderBy("position").drop("position")


def _numeric_fields(df: DataFrame, cols: Sequence[str] | None) -> list[T.StructField]:
    fields = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
    if cols is not None:
        by_name = {f.name: f for f in df.schema.fields}
        unknown = [c for c in cols if c not in by_name]
        if unknown:
            raise KeyError(f"unknown columns: {unknown}")
        fields = [by_name[c] for c in cols]
        bad = [f.name for f in fields if not is_numeric_type(f.dataType)]
        if bad:
            raise TypeError(f"not numeric: {bad}")
    return fields


_NUMERIC_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "p25 double, p50 double, p75 double, max double"
)


def _moment_aggregates(fields: list[T.StructField]) -> list[Column]:
    aggs = []
    for i, f in enumerate(fields):
        x = nan_to_null(col(f.name).cast("double"))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    return aggs


def _clean(v):
    if v is None:
        return None
    v = float(v)
    return None if v != v else v


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of
    every numeric column (or of ``cols``), over the present values."""
    spark = df.sparkSession
    fields = _numeric_fields(df, cols)
    if not fields:
        return spark.createDataFrame([], _NUMERIC_SCHEMA)
    stats = df.agg(*_moment_aggregates(fields)).collect()[0]
    counts = {i: stats[f"n{i}"] for i in range(len(fields))}
    quart = exact_quantiles(df, [f.name for f in fields], QUARTILES)
    rows = []
    for i, f in enumerate(fields):
        n = counts[i]
        rows.append(
            (
                f.name,
                n,
                _clean(stats[f"mean{i}"]),
                _clean(stats[f"std{i}"]) if n >= 2 else None,
                _clean(stats[f"min{i}"]),
                *[quart.get((i, qi)) for qi in range(len(QUARTILES))],
                _clean(stats[f"max{i}"]),
            )
        )
    return spark.createDataFrame(rows, _NUMERIC_SCHEMA)


def describe_by_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """describe_numeric's cells of one numeric column for each distinct ``keys``.

    A group without present values has count 0 and NULL cells.
    """
    values = df.select(F.struct(*[col(k).alias(k) for k in keys]).alias("g"), nan_to_null(col(column).cast("double")).alias("x"))
    x = F.col("x")
    moments = values.groupBy("g").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")
    )
    quartiles = group_quantiles(values, QUARTILES).groupBy("g").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("value"))).alias(f"p{round(100 * q)}") for i, q in enumerate(QUARTILES)]
    )
    return moments.join(quartiles, "g", "left").select("g.*", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe_numeric(
    df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """As describe_numeric, in one pass, with quartiles from a quantile sketch
    whose rank error is about 1/accuracy of the count."""
    fields = _numeric_fields(df, cols)
    if not fields:
        return df.sparkSession.createDataFrame([], _NUMERIC_SCHEMA)
    aggs = _moment_aggregates(fields)
    for i, f in enumerate(fields):
        x = nan_to_null(col(f.name).cast("double"))
        aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q{i}"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(_long(rows))


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampType):
        return utc_text(c)
    return c.cast("string")


def text_summary(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """count, n_unique, top and freq of non-numeric columns.

    Values are compared as text (timestamps as UTC text, which sorts in time
    order); ``top`` is the commonest value, ties going to the smallest. The
    per-value counts are combined inside each partition before the shuffle.
    """
    spark = df.sparkSession
    schema = "position int, column_name string, count bigint, n_unique bigint, top string, freq bigint"
    if not fields:
        return spark.createDataFrame([], schema)
    positions = {f.name: i for i, f in enumerate(df.schema.fields)}
    pairs = [
        F.struct(F.lit(positions[f.name]).alias("position"), _as_text(col(f.name), f.dataType).alias("value"))
        for f in fields
    ]
    per_value = (
        df.select(_long(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("position", "value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    per_col = per_value.groupBy("position").agg(
        F.sum("c").alias("count"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by("value", F.struct((-F.col("c")).alias("nc"), F.col("value"))).alias("top"),
        F.max("c").alias("freq"),
    )
    names = spark.createDataFrame(
        [(positions[f.name], f.name) for f in fields], "position int, column_name string"
    )
    # The name table has one row per column of the input schema.
    return (
        names.join(F.broadcast(per_col), "position", "left")
        .select(
            "position",
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def describe_all(df: DataFrame) -> DataFrame:
    """One row per column of any type: describe_numeric's cells for numbers,
    count, n_unique, top and freq for text, booleans and times."""
    _check_flat(df)
    spark = df.sparkSession
    fields = df.schema.fields
    positions = {f.name: i for i, f in enumerate(fields)}
    numeric = [f for f in fields if is_numeric_type(f.dataType)]
    other = [f for f in fields if not is_numeric_type(f.dataType)]
    # The numeric and the text summaries are independent passes; the text
    # one (one row per column) is computed while the numeric one runs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        text_rows = pool.submit(lambda: text_summary(df, other).collect())
        num = describe_numeric(df, [f.name for f in numeric]) if numeric else None
        txt = spark.createDataFrame(
            text_rows.result(),
            "position int, column_name string, count bigint, n_unique bigint, top string, freq bigint",
        )
    pos_of = spark.createDataFrame(list(positions.items()), "column_name string, position int")
    parts = []
    if num is not None:
        parts.append(
            num.join(F.broadcast(pos_of), "column_name").select(
                "position",
                "column_name",
                "count",
                F.lit(None).cast("bigint").alias("n_unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
                "mean",
                "std",
                "min",
                "p25",
                "p50",
                "p75",
                "max",
            )
        )
    parts.append(
        txt.select(
            "position",
            "column_name",
            "count",
            "n_unique",
            "top",
            "freq",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("position").drop("position")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """value and count of every present value, commonest first, ties by value."""
    dtype = df.schema[column].dataType
    v = nan_to_null(col(column), dtype)
    return (
        df.select(v.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("value"))
    )


def distinct_values(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """Distinct values, missing included, in order of first appearance.

    ``order_by`` names the columns that order the rows; the result carries the
    ordering values of each value's first row as ``first_<name>``.
    """
    key = F.struct(*[col(k).alias(k) for k in order_by])
    first = (
        df.groupBy(col(column).alias("value"))
        .agg(F.min(key).alias("first"))
        .select("value", *[F.col("first")[k].alias(f"first_{k}") for k in order_by])
    )
    return first.orderBy(*[F.col(f"first_{k}") for k in order_by])


def column_mode(df: DataFrame, column: str) -> DataFrame:
    """One row: the commonest present value (the smallest on a tie), or NULL."""
    dtype = df.schema[column].dataType
    v = nan_to_null(col(column), dtype)
    counts = (
        df.select(v.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.agg(
        F.min_by("value", F.struct((-F.col("c")).alias("nc"), F.col("value"))).alias("mode")
    )


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """One row: the mean of the present values, or NULL."""
    dtype = df.schema[column].dataType
    return df.agg(F.avg(nan_to_null(col(column), dtype).cast("double")).alias("mean"))


def top_values(df: DataFrame, column: str, k: int = 10, count_name: str = "count") -> DataFrame:
    """The k values holding the most rows, with their counts, largest first.

    Counting is two-phase, so even a value holding a third of all rows costs
    one partial count per partition; only the k largest reach the driver.
    """
    return (
        df.groupBy(col(column).alias(column))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column))
        .limit(k)
    )
