"""Survival rates and correlations of the labelled passenger manifest.

Each job is a function of (spark, data_dir) over ``manifest.parquet``. The
SQL constants state the same results in DuckDB over a view named
``manifest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import correlation, rates
from shipshape.plans.manifest_profiles import manifest

# Ten-year age bands from 0 to 80, as the age-distribution report uses.
AGE_EDGES = (0, 10, 20, 30, 40, 50, 60, 70, 80)
# Fare bands of unequal width.
FARE_EDGES = (0, 10, 25, 50, 100, 250, 1000)
# The columns of the correlation report, in report order.
CORRELATION_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")


def survival_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and rate per (sex, pclass), sex compared exactly."""
    return rates.rate_by_group(manifest(spark, data_dir), ["sex", "pclass"], "survived")


def survival_by_port_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and rate per (embarked, pclass)."""
    return rates.rate_by_group(manifest(spark, data_dir), ["embarked", "pclass"], "survived")


def survival_by_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, survival count and rate per voyage.

    One voyage may hold a large share of the rows; the two-phase aggregation
    combines each partition's rows of it into one partial row before the
    shuffle, so the hot key costs no more than any other.
    """
    from pyspark.sql import functions as F

    from shipshape.functions import round_half_even

    return (
        manifest(spark, data_dir)
        .groupBy("voyage_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count("survived").alias("total"),
            F.coalesce(F.sum("survived"), F.lit(0)).alias("positives"),
            round_half_even(F.avg("survived"), 4).alias("rate"),
        )
        .orderBy("voyage_id")
    )


def survival_by_voyage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and rate per (voyage, class): the per-sailing breakdown
    of the class rates, over a key where one voyage holds a large share."""
    return rates.rate_by_group(manifest(spark, data_dir), ["voyage_id", "pclass"], "survived")


def survival_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and rate per ten-year age band, empty bands kept."""
    return rates.rate_by_bin(manifest(spark, data_dir), "age", AGE_EDGES, "survived")


def survival_by_fare_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival count and rate per fare band, empty bands kept."""
    return rates.rate_by_bin(manifest(spark, data_dir), "fare", FARE_EDGES, "survived")


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's age band index and label."""
    df = manifest(spark, data_dir).select("passenger_id", "recorded_at", "age")
    return rates.bin_column(df, "age", AGE_EDGES)


def manifest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of survival, class, age, siblings, parents, fare."""
    return correlation.correlation_matrix(manifest(spark, data_dir), CORRELATION_COLUMNS)


# --- The same results in DuckDB SQL over a view named manifest. ---

_RATE = (
    "CASE WHEN count(survived) = 0 THEN NULL ELSE round_even(avg(survived) * CAST(1e4 AS DOUBLE), 0)"
    " / CAST(1e4 AS DOUBLE) + 0.0 END"
)

SURVIVAL_BY_SEX_CLASS_SQL = f"""
SELECT sex, pclass, count(survived) AS total,
  CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
FROM manifest WHERE sex IS NOT NULL AND pclass IS NOT NULL
GROUP BY sex, pclass ORDER BY sex, pclass
"""

SURVIVAL_BY_PORT_CLASS_SQL = f"""
SELECT embarked, pclass, count(survived) AS total,
  CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
FROM manifest WHERE embarked IS NOT NULL AND pclass IS NOT NULL
GROUP BY embarked, pclass ORDER BY embarked, pclass
"""

SURVIVAL_BY_VOYAGE_SQL = f"""
SELECT voyage_id, count(*) AS n_records, count(survived) AS total,
  CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
FROM manifest GROUP BY voyage_id ORDER BY voyage_id
"""

SURVIVAL_BY_VOYAGE_CLASS_SQL = f"""
SELECT voyage_id, pclass, count(survived) AS total,
  CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
FROM manifest WHERE voyage_id IS NOT NULL AND pclass IS NOT NULL
GROUP BY voyage_id, pclass ORDER BY voyage_id, pclass
"""

SURVIVAL_BY_AGE_BAND_SQL = f"""
WITH bands AS (
  SELECT CAST(i AS INTEGER) AS bin_index, CAST(i * 10 AS VARCHAR) || '-' || CAST(i * 10 + 10 AS VARCHAR) AS bin_label
  FROM range(8) t(i)),
binned AS (
  SELECT CAST(floor(age / 10) AS INTEGER) AS bin_index, survived FROM manifest
  WHERE age >= 0 AND age < 80 AND NOT isnan(age)),
agg AS (
  SELECT bin_index, count(survived) AS total,
    CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
  FROM binned GROUP BY bin_index)
SELECT b.bin_index, b.bin_label, CAST(coalesce(a.total, 0) AS BIGINT) AS total,
  CAST(coalesce(a.positives, 0) AS BIGINT) AS positives, a.rate
FROM bands b LEFT JOIN agg a USING (bin_index) ORDER BY b.bin_index
"""

SURVIVAL_BY_FARE_BAND_SQL = f"""
WITH bands(bin_index, lo, hi) AS (VALUES
  (0, 0, 10), (1, 10, 25), (2, 25, 50), (3, 50, 100), (4, 100, 250), (5, 250, 1000)),
binned AS (
  SELECT b.bin_index, m.survived FROM manifest m
  JOIN bands b ON m.fare >= b.lo AND m.fare < b.hi WHERE NOT isnan(m.fare)),
agg AS (
  SELECT bin_index, count(survived) AS total,
    CAST(coalesce(sum(survived), 0) AS BIGINT) AS positives, {_RATE} AS rate
  FROM binned GROUP BY bin_index)
SELECT CAST(b.bin_index AS INTEGER) AS bin_index,
  CAST(b.lo AS VARCHAR) || '-' || CAST(b.hi AS VARCHAR) AS bin_label,
  CAST(coalesce(a.total, 0) AS BIGINT) AS total,
  CAST(coalesce(a.positives, 0) AS BIGINT) AS positives, a.rate
FROM bands b LEFT JOIN agg a USING (bin_index) ORDER BY b.bin_index
"""

AGE_BANDS_SQL = """
SELECT passenger_id, recorded_at, age,
  CASE WHEN age >= 0 AND age < 80 AND NOT isnan(age) THEN CAST(floor(age / 10) AS INTEGER) END AS bin_index,
  CASE WHEN age >= 0 AND age < 80 AND NOT isnan(age)
       THEN CAST(CAST(floor(age / 10) AS INTEGER) * 10 AS VARCHAR) || '-'
            || CAST(CAST(floor(age / 10) AS INTEGER) * 10 + 10 AS VARCHAR) END AS bin_label
FROM manifest
"""


def _corr_cell(a: str, b: str) -> str:
    xa = f"CASE WHEN NOT isnan(CAST({a} AS DOUBLE)) THEN CAST({a} AS DOUBLE) END"
    xb = f"CASE WHEN NOT isnan(CAST({b} AS DOUBLE)) THEN CAST({b} AS DOUBLE) END"
    r = (
        f"CASE WHEN regr_count({xa}, {xb}) >= 2 AND regr_sxx({xa}, {xb}) > 0 AND regr_syy({xa}, {xb}) > 0 "
        f"THEN regr_sxy({xa}, {xb}) / sqrt(regr_sxx({xa}, {xb}) * regr_syy({xa}, {xb})) END"
    )
    return f"round_even(({r}) * CAST(1e4 AS DOUBLE), 0) / CAST(1e4 AS DOUBLE) + 0.0"


def _correlation_sql(columns: tuple[str, ...]) -> str:
    parts = []
    for a in columns:
        cells = ", ".join(
            f"{_corr_cell(*sorted((a, b), key=columns.index))} AS {b}" for b in columns
        )
        parts.append(f"SELECT '{a}' AS column_name, {cells} FROM manifest")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATION_COLUMNS)
