"""Row access: first and last rows, a repeatable uniform sample, a lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions import col
from shipshape.sources.tables import checkpoint_or_persist

_UNIT = float(2**53)


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in the order of ``order_by``.

    Planned as a per-partition top-n and a merge of the partial tops, never a
    global sort.
    """
    return df.orderBy(*[col(k).asc() for k in order_by]).limit(n)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The last n rows in the order of ``order_by``, still in ascending order."""
    last = df.orderBy(*[col(k).desc() for k in order_by]).limit(n)
    return last.orderBy(*[col(k).asc() for k in order_by])


def value_at(df: DataFrame, column: str, order_by: Sequence[str]) -> DataFrame:
    """One column's value in the first row of the order, as ``value``."""
    return head(df, order_by, 1).select(col(column).alias("value"))


def value_by_key(df: DataFrame, column: str, key_col: str, key: object, latest_by: str) -> DataFrame:
    """One column's value in the row labelled ``key``, as ``value``.

    Of several such rows the latest by ``latest_by`` counts (still tied: the
    largest value); without any there is no row.
    """
    found = F.max_by(col(column), F.struct(col(latest_by), col(column)))
    return df.where(col(key_col) == F.lit(key)).groupBy(col(key_col)).agg(found.alias("value")).select("value")


def _uniform(seed: int, parts: Sequence[Column]) -> Column:
    """A repeatable uniform draw in [0, 1) from a hash of seed and parts."""
    h = F.xxhash64(F.lit(int(seed)), *parts)
    return (F.abs(h % F.lit(2**53)).cast("double")) / F.lit(_UNIT)


def sample_rows(
    df: DataFrame, n: int, seed: int = 0, row_id: Sequence[str] | None = None
) -> DataFrame:
    """Exactly n rows drawn uniformly without replacement, the same for the
    same seed and table on any partitioning.

    With ``row_id`` (columns that identify each physical row, such as a file
    name and row index) every row gets a hashed key and the n smallest keys
    win: one scan and a per-partition top-n. Without it, identical rows are
    counted by their hashes, and each group of m draws the smallest
    min(n, m) of m uniform keys as order statistics, so a repeated row is as
    likely as any other to be drawn once, twice or more. Asking for more rows
    than the table holds is an error.
    """
    total = df.count()
    if n > total:
        raise ValueError(f"cannot draw {n} rows from a table of {total}")
    if n <= 0:
        return df.limit(0)
    if row_id:
        key = _uniform(seed, [col(c) for c in row_id])
        return df.withColumn("__key", key).orderBy("__key", *[col(c) for c in row_id]).limit(n).drop("__key")

    # Rows are drawn by two hashes of their content; only those drawn are fetched.
    parts = [x for c in df.columns for x in (col(c).isNull(), col(c))]
    hashed = df.withColumns({"__a": F.xxhash64(*parts), "__b": F.xxhash64(F.lit(1), *parts)})
    content = [F.col("__a"), F.col("__b")]
    groups = hashed.select(*content).groupBy(*content).agg(F.count(F.lit(1)).alias("__m"))
    k = F.least(F.col("__m"), F.lit(n))

    def step(acc: Column, j: Column) -> Column:
        # Next order statistic of the m uniforms given the previous one.
        v = _uniform(seed, [j, *content])
        remaining = (F.col("__m") - j + F.lit(1)).cast("double")
        u = acc["u"] + (F.lit(1.0) - acc["u"]) * (F.lit(1.0) - F.pow(F.lit(1.0) - v, F.lit(1.0) / remaining))
        return F.struct(u.alias("u"), F.concat(acc["keys"], F.array(u)).alias("keys"))

    init = F.struct(F.lit(0.0).alias("u"), F.array().cast("array<double>").alias("keys"))
    keyed = groups.select(
        *content,
        F.explode(F.aggregate(F.sequence(F.lit(1).cast("bigint"), k), init, step)["keys"]).alias("__key"),
    )
    drawn = checkpoint_or_persist(keyed.orderBy("__key", *content).limit(n))
    found = hashed.join(drawn.select(*content).distinct(), ["__a", "__b"], "left_semi").dropDuplicates(["__a", "__b"])
    return found.join(drawn, ["__a", "__b"]).orderBy("__key", *content).drop("__a", "__b", "__key")
