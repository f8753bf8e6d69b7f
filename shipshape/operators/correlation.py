"""Pairwise Pearson correlation matrix.

Each pair uses the rows where both values are present. All pairs of the
upper triangle are one aggregation per pass of co-moment sums (``regr_sxx``,
``regr_syy``, ``regr_sxy`` skip rows where either side is NULL); each pair is
computed once and mirrored, so the matrix is exactly symmetric. A pair with
fewer than two rows or a constant side gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions import col, nan_to_null, quote_name, round_half_even

# Pairs per aggregation; wider inputs are split into several aggregations.
PAIRS_PER_PASS = 500


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = 4) -> DataFrame:
    """column_name plus one column per input: the correlation of each pair."""
    cols = list(cols)
    values = df.select(
        *[nan_to_null(col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]
    )
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    cell = {}
    for start in range(0, len(pairs), PAIRS_PER_PASS):
        chunk = pairs[start : start + PAIRS_PER_PASS]
        aggs = []
        for i, j in chunk:
            y, x = F.col(f"v{i}"), F.col(f"v{j}")
            aggs += [
                F.regr_count(y, x).alias(f"n_{i}_{j}"),
                F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
                F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
            ]
        cells = []
        for i, j in chunk:
            n, sxx, syy, sxy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxx", "syy", "sxy"))
            r = F.when((n >= 2) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))
            if digits is not None:
                r = round_half_even(r, digits)
            cells.append(r.alias(f"r_{i}_{j}"))
        # One row of k(k + 1)/2 cells per pass.
        row = values.agg(*aggs).select(*cells).collect()[0]
        for i, j in chunk:
            cell[(i, j)] = row[f"r_{i}_{j}"]
    rows = [
        (name, *[cell[(min(i, j), max(i, j))] for j in range(len(cols))]) for i, name in enumerate(cols)
    ]
    schema = "column_name string, " + ", ".join(f"{quote_name(c)} double" for c in cols)
    return df.sparkSession.createDataFrame(rows, schema)
