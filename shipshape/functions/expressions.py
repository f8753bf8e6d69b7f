"""Scalar column expressions: missing values, rounding, bins and time text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that a CSV reader treats as a missing value: the empty field and
# the standard NA spellings of the common dataframe CSV readers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MICROS_PER_DAY = 86_400_000_000


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote_name(name))


def is_floating_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric_type(dtype: T.DataType) -> bool:
    """Numbers are profiled as numbers; booleans, text and times are not."""
    return isinstance(dtype, T.NumericType)


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, and NaN in a floating column, count as missing."""
    if is_floating_type(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column, dtype: T.DataType | None = None) -> Column:
    """Turn NaN into NULL so that aggregates skip it, as they skip NULL."""
    if dtype is not None and not is_floating_type(dtype):
        return c
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column, digits: int = 4) -> Column:
    """Scale by 10^digits, round half to even, scale back; -0.0 becomes 0.0."""
    scale = float(10**digits)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def utc_text(ts: Column) -> Column:
    """Timestamp as UTC text 'YYYY-MM-DD HH:MM:SS', plus '.ffffff' when the
    microseconds are not zero, whatever the session time zone is."""
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    days = ((micros - tod) / F.lit(_MICROS_PER_DAY)).cast("int")
    date_text = F.date_from_unix_date(days).cast("string")

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = F.floor(tod / F.lit(3_600_000_000))
    minutes = F.pmod(F.floor(tod / F.lit(60_000_000)), F.lit(60))
    seconds = F.pmod(F.floor(tod / F.lit(1_000_000)), F.lit(60))
    fraction = F.pmod(tod, F.lit(1_000_000))
    text = F.concat(
        date_text,
        F.lit(" "),
        two(hours),
        F.lit(":"),
        two(minutes),
        F.lit(":"),
        two(seconds),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
    )
    return F.when(ts.isNotNull(), text)


def _edge_text(edge: float) -> str:
    value = float(edge)
    if value.is_integer():
        return str(int(value))
    return repr(value)


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Default 'lo-hi' labels of the bins between consecutive edges."""
    return [f"{_edge_text(lo)}-{_edge_text(hi)}" for lo, hi in zip(edges[:-1], edges[1:])]


def bin_index_expr(c: Column, edges: Sequence[float]) -> Column:
    """Index of the left-closed, right-open bin holding c, or NULL.

    Missing values and values outside [first edge, last edge), the last edge
    included, fall in no bin.
    """
    if len(edges) < 2:
        raise ValueError("bins need at least two edges")
    if any(b <= a for a, b in zip(edges[:-1], edges[1:])):
        raise ValueError("bin edges must increase strictly")
    value = nan_to_null(c.cast("double"))
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (value >= F.lit(float(lo))) & (value < F.lit(float(hi)))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr
