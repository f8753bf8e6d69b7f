"""Profiles and comparisons read from how often each value occurs.

Counts per value can be added up, whether they come from other tasks, other
tables or later batches of a stream. Everything here starts from such counts.
Running totals are kept over ranges of values, so no task holds a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions import col, is_numeric_type, nan_to_null, round_half_even, utc_text
from shipshape.sources.tables import checkpoint_or_persist

#: A value is held as a whole number (also times, in microseconds), another number or text.
VALUE = ["position", "whole", "number", "text"]
VALUE_TYPES = "position int, whole bigint, number double, text string"


def present_values(df: DataFrame) -> DataFrame:
    """One row for every value that is neither NULL nor NaN, with its column's position."""
    cells = []
    for i, f in enumerate(df.schema.fields):
        v, kind = nan_to_null(col(f.name), f.dataType), f.dataType
        if isinstance(kind, T.TimestampType):
            v, place = F.unix_micros(v), "whole"
        elif isinstance(kind, T.IntegralType):
            place = "whole"
        else:
            place = "number" if is_numeric_type(kind) else "text"
        held = {"whole": "bigint", "number": "double", "text": "string"}
        values = [(v if name == place else F.lit(None)).cast(t).alias(name) for name, t in held.items()]
        cells.append(F.struct(F.lit(i).alias("position"), *values))
    return df.select(F.inline(F.array(*cells))).where("whole IS NOT NULL OR number IS NOT NULL OR text IS NOT NULL")


def with_running_totals(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Numeric values with ``<name>_upto``: each count summed over the column's values up to this one."""
    order = ["whole", "number"]
    ranged = counts.where("text IS NULL").repartitionByRange("position", *order).withColumn("part", F.spark_partition_id())
    ranged = checkpoint_or_persist(ranged)
    earlier = Window.partitionBy("position").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("position", "part").agg(*[F.sum(n).alias(n) for n in names])
    parts = parts.select("position", "part", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in names])
    within = Window.partitionBy("position", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = {f"{n}_upto": F.col(f"{n}_before") + F.sum(n).over(within) for n in names}
    return ranged.join(parts, ["position", "part"]).withColumns(running).drop("part", *[f"{n}_before" for n in names])


def compare_tables(base: DataFrame, other: DataFrame) -> DataFrame:
    """How far each column of ``other`` resembles the column of the same name in ``base``.

    Returns ``column_name``, both missing rates (4 places), ``unseen_rate``
    (rows of ``other`` whose value never occurs in ``base``, of those with a
    value) and ``distance`` between the distributions, from 0 to 1: the
    greatest difference between the shares of values up to any point for
    numbers and times, half the summed difference of the shares for text. NULL
    where there is no value to compare.
    """
    base = base.select(*[col(f.name).cast(f.dataType).alias(f.name) for f in other.schema.fields])
    marked = [present_values(df).withColumns({"a": F.lit(a), "b": F.lit(1 - a)}) for df, a in ((base, 1), (other, 0))]
    counts = checkpoint_or_persist(marked[0].unionByName(marked[1]).groupBy(*VALUE).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    # One row per column from here on.
    totals = counts.groupBy("position").agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)).alias("unseen")
    )

    def gap(a: str, b: str) -> Column:
        return F.abs(F.try_divide(a, "all_a") - F.try_divide(b, "all_b"))

    ordered = with_running_totals(counts, ["a", "b"]).join(F.broadcast(totals), "position").groupBy("position").agg(F.max(gap(F.col("a_upto"), F.col("b_upto"))).alias("distance"))
    texts = counts.where("text IS NOT NULL").join(F.broadcast(totals), "position").groupBy("position").agg((F.sum(gap(F.col("a"), F.col("b"))) / 2).alias("distance"))
    rows = [(i, name, n_base, n_other) for n_base, n_other in [(base.count(), other.count())] for i, name in enumerate(other.columns)]
    columns = base.sparkSession.createDataFrame(rows, "position int, column_name string, n_a bigint, n_b bigint")
    found = columns.join(F.broadcast(totals), "position", "left").join(F.broadcast(ordered.unionByName(texts)), "position", "left")

    def missing(rows: str, present: str) -> Column:
        return round_half_even(F.try_divide(F.col(rows) - F.coalesce(present, F.lit(0)), F.col(rows)), 4)

    return found.orderBy("position").select(
        "column_name",
        missing("n_a", "all_a").alias("train_missing_rate"),
        missing("n_b", "all_b").alias("holdout_missing_rate"),
        F.try_divide(F.col("unseen"), F.col("all_b")).alias("unseen_rate"),
        "distance",
    )


def describe_counts(counts: DataFrame, schema: T.StructType, quartiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """The summary of every column of a table with this schema, from its counts ``c`` per value.

    Has the cells of ``describe_all``.
    """
    numeric = [i for i, f in enumerate(schema.fields) if is_numeric_type(f.dataType)]
    x, c = F.coalesce("number", F.col("whole").cast("double")), F.col("c")
    numbers = with_running_totals(counts.where(F.col("position").isin(numeric)), ["c"]).withColumn("x", x)
    means = numbers.groupBy("position").agg(F.sum("c").alias("n"), (F.sum(c * F.col("x")) / F.sum("c")).alias("mean"))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("c_upto") > rank, F.col("x")))

    cells = [F.sqrt(F.try_divide(F.sum(c * F.pow(F.col("x") - F.col("mean"), 2)), F.max("n") - 1)).alias("std"), F.min("x").alias("min"), F.max("x").alias("max")]
    for q in quartiles:
        place = (F.col("n") - 1) * F.lit(float(q))
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        cells.append((low + (high - low) * F.max(place - F.floor(place))).alias(f"p{round(100 * q)}"))
    # One row per column on the broadcast side of every join.
    moments = numbers.join(F.broadcast(means), "position").groupBy("position", F.col("n").alias("count"), "mean").agg(*cells)
    times = [i for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.TimestampType)]
    shown = F.when(F.col("position").isin(times), utc_text(F.timestamp_micros("whole"))).otherwise(F.col("text"))
    others = counts.where(~F.col("position").isin(numeric)).groupBy("position").agg(
        F.sum("c").alias("count"), F.count("*").alias("n_unique"), F.min_by(shown, F.struct(-c, "whole", "text")).alias("top"), F.max("c").alias("freq")
    )
    names = counts.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(schema.fields)], "position int, column_name string")
    found = names.join(F.broadcast(moments.unionByName(others, allowMissingColumns=True)), "position", "left").orderBy("position")
    return found.select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"),
        F.when(~F.col("position").isin(numeric), F.coalesce("n_unique", F.lit(0))).alias("n_unique"),
        "top", "freq", "mean", "std", "min", *[f"p{round(100 * q)}" for q in quartiles], "max",
    )
