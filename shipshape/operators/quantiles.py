"""Exact quantiles of many groups without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a column with billions of distinct values.
Here the same three steps serve every size:

1. A quantile sketch of each group brackets every wanted rank.
2. One pass counts the values inside the brackets, value by value, and folds
   all others into one count for each gap between brackets. No row is copied.
3. These counts are spread over value ranges; running totals of the ranges
   name the range that holds a rank, and only that one is walked.

Quantile q of n values is the value at position (n - 1)q of the ascending
values counted from 0, interpolated linearly between its two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import col, nan_to_null
from shipshape.sources.tables import checkpoint_or_persist

# The sketches are off by at most one in so many ranks.
SKETCH_ACCURACY = 10_000
# Up to this many brackets are broadcast to the values.
BROADCAST_BRACKETS = 1_000_000


def group_quantiles(values: DataFrame, qs: Sequence[float], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact quantiles of ``x`` for each ``g``: one row (g, qi, value) per group and quantile.

    ``values`` has a group column ``g`` (not null) and a double column ``x``;
    missing values of ``x`` are left out, and so are groups without any other.
    """
    values = values.select("g", nan_to_null(F.col("x")).alias("x")).where(F.col("x").isNotNull())
    margin, found, todo = 2.0 / accuracy, None, None
    while True:
        brackets = _brackets(values, qs, margin, accuracy)
        if todo is not None:
            brackets = brackets.join(todo, ["g", "qi"], "left_semi")
        ranked = checkpoint_or_persist(_values_at_ranks(values, checkpoint_or_persist(brackets), len(qs)))
        hits = ranked.where("v_lo IS NOT NULL AND v_hi IS NOT NULL")
        found = hits if found is None else found.unionByName(hits)
        # A sketch keeps its promise, so this is a second look at nothing; a
        # rank outside its bracket would be searched in a wider one.
        todo = ranked.where("v_lo IS NULL OR v_hi IS NULL").select("g", "qi")
        if todo.isEmpty():
            break
        margin *= 100
    between = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return found.select(
        "g", "qi", F.when((F.col("frac") == 0) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")).otherwise(between).alias("value")
    )


def _brackets(values: DataFrame, qs: Sequence[float], margin: float, accuracy: int) -> DataFrame:
    """(g, qi, lo, hi, k_lo, k_hi, frac): a value range around the two ranks of each quantile."""
    edges = [p for q in qs for p in (max(0.0, q - margin), min(1.0, q + margin))]
    sketched = values.groupBy("g").agg(F.count("*").alias("n"), F.percentile_approx("x", edges, accuracy).alias("edges"))

    def bracket(i: int, q: float) -> Column:
        position = (F.col("n") - 1) * F.lit(float(q))
        low = F.floor(position)
        return F.struct(
            F.lit(i).alias("qi"),
            F.col("edges")[2 * i].alias("lo"),
            F.col("edges")[2 * i + 1].alias("hi"),
            low.alias("k_lo"),
            F.least(F.ceil(position), F.col("n") - 1).alias("k_hi"),
            (position - low).alias("frac"),
        )

    return sketched.select("g", F.inline(F.array(*[bracket(i, q) for i, q in enumerate(qs)])))


def _count_by_zone(values: DataFrame, brackets: DataFrame, n_brackets: int, small: bool) -> DataFrame:
    """(g, sides, value, c, least, most): how often each value inside a bracket occurs.

    ``sides`` says for each bracket whether the values lie below (-1), inside (0)
    or above it (1). Values outside all brackets share one row for each ``sides``.
    """
    edges = [F.max(F.when(F.col("qi") == i, F.col(edge))).alias(f"{edge}{i}") for i in range(n_brackets) for edge in ("lo", "hi")]
    wide, x = brackets.groupBy("g").agg(*edges), F.col("x")
    sides = [
        F.when(x < F.col(f"lo{i}"), -1).when(x > F.col(f"hi{i}"), 1).when(F.col(f"lo{i}").isNotNull(), 0)
        for i in range(n_brackets)
    ]
    return (
        values.join(F.broadcast(wide) if small else wide, "g")
        .withColumn("sides", F.array(*sides))
        .groupBy("g", "sides", F.when(F.array_contains("sides", 0), x).alias("value"))
        .agg(F.count("*").alias("c"), F.min("x").alias("least"), F.max("x").alias("most"))
    )


def _values_at_ranks(values: DataFrame, brackets: DataFrame, n_brackets: int) -> DataFrame:
    """``brackets`` with the values v_lo and v_hi at their ranks; NULL for a rank too far outside."""
    small = brackets.count() <= BROADCAST_BRACKETS
    counted = (
        _count_by_zone(values, brackets, n_brackets, small)
        .select("g", F.posexplode("sides").alias("qi", "side"), "value", "c", "least", "most")
        .where("side IS NOT NULL")
        .groupBy("g", "qi", "side", F.when(F.col("side") == 0, F.col("value")).alias("inside"))
        .agg(F.sum("c").alias("c"), F.min("least").alias("least"), F.max("most").alias("most"))
    )
    order = ["g", "qi", "side", "inside"]
    ranged = checkpoint_or_persist(counted.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("g", "qi").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per quantile and range that holds some of its counts.
    parts = (
        ranged.groupBy("g", "qi", "part")
        .agg(F.sum("c").alias("n_part"))
        .withColumn("before", F.coalesce(F.sum("n_part").over(earlier), F.lit(0)))
        .join(brackets, ["g", "qi"])
        .where("k_hi >= before AND k_lo < before + n_part")
        .select("g", "qi", "part", "before", "k_lo", "k_hi")
    )
    walked = Window.partitionBy("g", "qi", "part").orderBy("side", "inside").rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.join(F.broadcast(parts) if small else parts, ["g", "qi", "part"]).withColumn(
        "upto", F.col("before") + F.sum("c").over(walked)
    )

    def value_at(rank: str) -> Column:
        k, upto = F.col(rank), F.col("upto")
        return F.max(
            F.when((k == upto - F.col("c")) | ((F.col("side") == 0) & (k < upto) & (k >= upto - F.col("c"))), F.col("least"))
            .when(k == upto - 1, F.col("most"))
        )

    at = rows.groupBy("g", "qi").agg(value_at("k_lo").alias("v_lo"), value_at("k_hi").alias("v_hi"))
    return brackets.select("g", "qi", "frac").join(at, ["g", "qi"], "left")


def exact_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float]) -> dict[tuple[int, int], float]:
    """Exact quantiles of numeric columns: {(column index, quantile index): value}."""
    pairs = [F.struct(F.lit(i).alias("g"), col(c).cast("double").alias("x")) for i, c in enumerate(columns)]
    return {(r["g"], r["qi"]): r["value"] for r in group_quantiles(df.select(F.inline(F.array(*pairs))), qs).collect()}
