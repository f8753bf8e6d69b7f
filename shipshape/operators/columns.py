"""Projections: keep, rename, drop and round columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shipshape.functions import col, round_half_even


def select_columns(
    df: DataFrame, cols: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Keep the listed columns in the given order, optionally renaming them."""
    rename = dict(rename or {})
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.select(*[col(c).alias(rename.get(c, c)) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; naming a column the table lacks is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.select(*[col(c) for c in df.columns if c not in set(cols)])


def round_columns(df: DataFrame, cols: Sequence[str], digits: int = 4) -> DataFrame:
    """Round the listed columns half to even at ``digits`` decimal places."""
    targets = set(cols)
    return df.select(
        *[
            round_half_even(col(c), digits).alias(c) if c in targets else col(c)
            for c in df.columns
        ]
    )
