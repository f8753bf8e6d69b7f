"""Outcome rates by group and by numeric bin.

A rate table holds, per group, ``total`` (rows whose outcome is present),
``positives`` (the sum of a 0/1 outcome, 0 when every outcome is missing) and
``rate`` (their ratio rounded half to even at 4 places, NULL for an empty
group). Aggregation is two-phase: partial sums are combined inside each
partition before the shuffle, so a key holding a large share of the rows never
sends more than one row per partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions import bin_index_expr, bin_labels, col, nan_to_null, round_half_even


def _rate_aggregates(outcome: Column) -> list[Column]:
    return [
        F.count(outcome).alias("total"),
        F.coalesce(F.sum(outcome), F.lit(0)).alias("positives"),
        round_half_even(F.avg(outcome), 4).alias("rate"),
    ]


def rate_by_group(df: DataFrame, keys: Sequence[str], outcome: str) -> DataFrame:
    """Count, sum and rounded mean of a 0/1 outcome per combination of keys.

    Rows with a missing key are left out; only observed combinations appear,
    ordered by the keys.
    """
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    present = F.lit(True)
    for k in keys:
        present = present & col(k).isNotNull()
        if k in dtypes:
            present = present & nan_to_null(col(k), dtypes[k]).isNotNull()
    y = nan_to_null(col(outcome), dtypes.get(outcome))
    return (
        df.where(present)
        .groupBy(*[col(k) for k in keys])
        .agg(*_rate_aggregates(y))
        .orderBy(*[col(k) for k in keys])
    )


def bin_column(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    index_name: str = "bin_index",
    label_name: str = "bin_label",
) -> DataFrame:
    """Add the index and label of each row's left-closed, right-open bin.

    Missing values and values outside [edges[0], edges[-1]) get NULL.
    """
    labels = list(labels) if labels is not None else bin_labels(edges)
    if len(labels) != len(edges) - 1:
        raise ValueError("there must be one label per bin")
    index = bin_index_expr(col(column), edges)
    label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    return df.withColumn(index_name, index).withColumn(
        label_name, F.when(F.col(index_name).isNotNull(), F.element_at(label_map, F.col(index_name)))
    )


def bin_table(spark, edges: Sequence[float], labels: Sequence[str] | None = None) -> DataFrame:
    """Every bin as a row (bin_index, bin_label), in bin order."""
    labels = list(labels) if labels is not None else bin_labels(edges)
    return spark.createDataFrame(
        [(i, lab) for i, lab in enumerate(labels)], "bin_index int, bin_label string"
    )


def rate_by_bin(
    df: DataFrame,
    column: str,
    edges: Sequence[float],
    outcome: str,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Outcome rates per bin of a numeric column, every bin kept.

    Empty bins report 0, 0 and NULL. Rows that fall in no bin are left out.
    """
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    y = nan_to_null(col(outcome), dtypes.get(outcome))
    per_bin = (
        df.select(bin_index_expr(col(column), edges).alias("bin_index"), y.alias("y"))
        .where(F.col("bin_index").isNotNull())
        .groupBy("bin_index")
        .agg(*_rate_aggregates(F.col("y")))
    )
    bins = bin_table(df.sparkSession, edges, labels)
    # Both sides hold at most one row per bin, a number fixed by the caller.
    return (
        bins.join(F.broadcast(per_bin), "bin_index", "left")
        .select(
            "bin_index",
            "bin_label",
            F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
            F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
            F.col("rate"),
        )
        .orderBy("bin_index")
    )
