"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from shipshape.functions.expressions import (
    MISSING_TOKENS,
    bin_index_expr,
    bin_labels,
    col,
    is_floating_type,
    is_missing,
    is_numeric_type,
    nan_to_null,
    quote_name,
    round_half_even,
    utc_text,
)

__all__ = [
    "MISSING_TOKENS",
    "bin_index_expr",
    "bin_labels",
    "col",
    "is_floating_type",
    "is_missing",
    "is_numeric_type",
    "nan_to_null",
    "quote_name",
    "round_half_even",
    "utc_text",
]
