"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight;
documents are taken in the order of their keys until the source's word budget
is full (Efraimidis and Spirakis). A source whose target exceeds its size is
first taken whole as often as it fits. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.work import written

#: About as many documents are ordered in one task.
BUCKET_ROWS = 4096
_SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marks, _SPACES, "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target``: the share of all sizes that each source gets.

    Sources in code point order, null last, take the weights in turn. No
    target exceeds ``most`` times the source's size; the excess goes to the
    other sources by weight. ``sources`` holds one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("place", F.row_number().over(order)).withColumn(
        "weight",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int")),
    )
    # With sources in the order in which they reach their limit, the common
    # level (words per unit of weight) rises while sources are limited and
    # falls afterwards, so its maximum is the level that balances.
    limit = F.col("source_size") * float(most)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(limit / F.col("weight"), "place")
    rest = F.sum("source_size").over(everything) - F.sum(limit).over(by_limit) + limit
    rest_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", rest / rest_weight)
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit, F.col("level") * F.col("weight")))
        .drop("place", "weight", "level")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality: Column | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Say how many words of each document the mix takes.

    ``size_col`` holds each document's size in words (see ``word_count``; null: 0).
    ``quality`` is a positive weight per document; twice the weight makes a
    document twice as likely to be next (null or not positive: 1). Returns the
    id under its own name, ``size``, ``source_size``, ``target`` (of the
    source), ``taken`` (words, repeats counted) and ``copies`` (how often the
    document occurs in the mix, the partly taken one rounded). The document at
    the edge of a budget gives part of its words, so each source's sum is its
    target rounded down. Documents of size 0 are never taken; null is a source
    of its own. Draws depend on id and seed alone, so reruns agree.
    """
    weight = F.lit(1.0) if quality is None else F.when(quality > 0, quality.cast("double")).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(2**53)
    sized = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
            weight.alias("quality"),
            (-F.log(uniform) / weight).alias("key"),
        ),
        "mix-sizes",
    )
    sources = source_targets(
        sized.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs"), F.avg("quality").alias("mean_quality")
        ),
        weights,
        most,
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (
        sources.withColumn("epochs", epochs)
        .withColumn("budget", F.floor(F.col("target") - F.col("epochs") * F.col("source_size")))
        .withColumn("buckets", F.ceil(F.col("n_docs") / BUCKET_ROWS))
        .withColumnRenamed("source", "of_source")
    )
    # A source is ordered in buckets of rising keys, and each bucket starts
    # where the sizes of those before it end, so no task orders a whole source.
    place = F.floor((1 - F.exp(-F.col("key") * F.col("mean_quality"))) * F.col("buckets"))
    keyed = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("bucket", place)
    starts = (
        keyed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("start", F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size"))
        .select(F.col("source").alias("start_source"), F.col("bucket").alias("start_bucket"), "start")
    )
    placed = keyed.join(
        starts, F.col("source").eqNullSafe(F.col("start_source")) & (F.col("bucket") == F.col("start_bucket"))
    )
    within = Window.partitionBy("source", "bucket").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(within) - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - before))
    return (
        placed.withColumn("part", part)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
        .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.col("epochs") + (2 * F.col("part") >= F.col("size")).cast("int")))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", F.col("copies").cast("int").alias("copies"))
    )
