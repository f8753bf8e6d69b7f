"""DataFrame operators: each takes DataFrames and returns a DataFrame (or a
small model), so they compose with ``DataFrame.transform``."""
