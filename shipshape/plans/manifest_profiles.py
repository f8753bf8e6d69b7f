"""Profiles of the labelled passenger manifest.

Each job is a function of (spark, data_dir) that reads ``manifest.parquet``
from ``data_dir`` and returns the profile as a DataFrame. The SQL constants
state the same results in DuckDB's dialect over a view named ``manifest``;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipshape.operators import profile, rows
from shipshape.operators.value_totals import compare_tables
from shipshape.sources.tables import read_table

# Rows of the manifest are put in passenger order by these columns.
PASSENGER_ORDER = ("passenger_id", "recorded_at")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def manifest_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share of every manifest column."""
    return profile.missing_values(manifest(spark, data_dir))


def manifest_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values of every manifest column."""
    return profile.distinct_counts(manifest(spark, data_dir))


def manifest_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of the distinct values of every manifest column."""
    return profile.approx_distinct_counts(manifest(spark, data_dir), rsd=0.01)


def manifest_incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing count and distinct count of the incomplete columns."""
    return profile.incomplete_columns(manifest(spark, data_dir))


def port_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each port code, commonest first."""
    return profile.value_counts(manifest(spark, data_dir), "embarked")


def age_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each present age, commonest first."""
    return profile.value_counts(manifest(spark, data_dir), "age")


def port_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port codes, missing included, in order of first appearance."""
    return profile.distinct_values(manifest(spark, data_dir), "embarked", PASSENGER_ORDER)


def port_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest present port code."""
    return profile.column_mode(manifest(spark, data_dir), "embarked")


def age_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the present ages."""
    return profile.column_mean(manifest(spark, data_dir), "age")


def manifest_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the manifest."""
    return profile.shape(manifest(spark, data_dir))


def manifest_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-missing count of every manifest column."""
    return profile.column_info(manifest(spark, data_dir))


def manifest_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with exact interpolated quartiles."""
    return profile.describe_numeric(manifest(spark, data_dir))


def manifest_approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary in one pass, quartiles from a quantile sketch."""
    return profile.approx_describe_numeric(manifest(spark, data_dir))


def manifest_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every manifest column of any type."""
    return profile.describe_all(manifest(spark, data_dir))


def holdout_describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of the unlabelled holdout."""
    return profile.describe_all(read_table(spark, data_dir, "manifest_holdout"))


def compare_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each holdout column resembles the labelled manifest's, before a trained tree is applied to it."""
    return compare_tables(manifest(spark, data_dir), read_table(spark, data_dir, "manifest_holdout"))


def top_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten voyages holding the most manifest records.

    The counts are exact: a two-phase count ships one partial count per voyage
    and partition, as cheap as a sketch, so the estimate has no error at all.
    """
    return profile.top_values(
        manifest(spark, data_dir).select("voyage_id"), "voyage_id", 10, count_name="est_count"
    )


def manifest_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five records in passenger order."""
    return rows.head(manifest(spark, data_dir), PASSENGER_ORDER, 5)


def manifest_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last ten records in passenger order, ascending."""
    return rows.tail(manifest(spark, data_dir), PASSENGER_ORDER, 10)


def manifest_sample(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Five records drawn uniformly without replacement with seed 42.

    Rows are drawn by their content, so the draw does not depend on the files
    that hold the table or on how the scan is split.
    """
    return rows.sample_rows(manifest(spark, data_dir), n, seed)


def first_passenger_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sex, as stored, of the first record in passenger order."""
    return rows.value_at(manifest(spark, data_dir), "sex", PASSENGER_ORDER)


def sex_of_passenger(spark: SparkSession, data_dir: str, passenger_id: int = 8) -> DataFrame:
    """The sex, as stored, in a passenger's latest record."""
    return rows.value_by_key(manifest(spark, data_dir), "sex", "passenger_id", passenger_id, "recorded_at")


def fares_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of the fares of each ticket class, with exact quartiles."""
    return profile.describe_by_group(manifest(spark, data_dir), ["pclass"], "fare")


# --- The same results in DuckDB SQL over a view named manifest. ---

MISSING_VALUES_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE passenger_id IS NULL) AS passenger_id,
    count(*) FILTER (WHERE voyage_id IS NULL) AS voyage_id,
    count(*) FILTER (WHERE survived IS NULL) AS survived,
    count(*) FILTER (WHERE pclass IS NULL) AS pclass,
    count(*) FILTER (WHERE name IS NULL) AS name,
    count(*) FILTER (WHERE sex IS NULL) AS sex,
    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
    count(*) FILTER (WHERE sibsp IS NULL) AS sibsp,
    count(*) FILTER (WHERE parch IS NULL) AS parch,
    count(*) FILTER (WHERE ticket IS NULL) AS ticket,
    count(*) FILTER (WHERE fare IS NULL OR isnan(fare)) AS fare,
    count(*) FILTER (WHERE cabin IS NULL) AS cabin,
    count(*) FILTER (WHERE embarked IS NULL) AS embarked,
    count(*) FILTER (WHERE boarded_at IS NULL) AS boarded_at,
    count(*) FILTER (WHERE recorded_at IS NULL) AS recorded_at
  FROM manifest)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
  CASE WHEN n = 0 THEN NULL
       ELSE round_even(CAST(missing_count AS DOUBLE) / n * CAST(1e4 AS DOUBLE), 0) / CAST(1e4 AS DOUBLE) + 0.0
  END AS missing_rate
FROM c UNPIVOT (missing_count FOR column_name IN (
  passenger_id, voyage_id, survived, pclass, name, sex, age, sibsp, parch,
  ticket, fare, cabin, embarked, boarded_at, recorded_at))
"""

DISTINCT_COUNTS_SQL = """
WITH c AS (
  SELECT count(DISTINCT passenger_id) AS passenger_id,
    count(DISTINCT voyage_id) AS voyage_id,
    count(DISTINCT survived) AS survived,
    count(DISTINCT pclass) AS pclass,
    count(DISTINCT name) AS name,
    count(DISTINCT sex) AS sex,
    count(DISTINCT CASE WHEN NOT isnan(age) THEN age END) AS age,
    count(DISTINCT sibsp) AS sibsp,
    count(DISTINCT parch) AS parch,
    count(DISTINCT ticket) AS ticket,
    count(DISTINCT CASE WHEN NOT isnan(fare) THEN fare END) AS fare,
    count(DISTINCT cabin) AS cabin,
    count(DISTINCT embarked) AS embarked,
    count(DISTINCT boarded_at) AS boarded_at,
    count(DISTINCT recorded_at) AS recorded_at
  FROM manifest)
SELECT column_name, CAST(n_unique AS BIGINT) AS n_unique
FROM c UNPIVOT (n_unique FOR column_name IN (
  passenger_id, voyage_id, survived, pclass, name, sex, age, sibsp, parch,
  ticket, fare, cabin, embarked, boarded_at, recorded_at))
"""

INCOMPLETE_COLUMNS_SQL = """
WITH types(column_name, dtype) AS (VALUES
  ('passenger_id', 'bigint'), ('voyage_id', 'bigint'), ('survived', 'bigint'),
  ('pclass', 'bigint'), ('name', 'string'), ('sex', 'string'), ('age', 'double'),
  ('sibsp', 'bigint'), ('parch', 'bigint'), ('ticket', 'string'), ('fare', 'double'),
  ('cabin', 'string'), ('embarked', 'string'), ('boarded_at', 'timestamp'),
  ('recorded_at', 'timestamp')),
m AS (""" + MISSING_VALUES_SQL + """),
d AS (""" + DISTINCT_COUNTS_SQL + """)
SELECT m.column_name, t.dtype, m.missing_count, d.n_unique
FROM m JOIN d USING (column_name) JOIN types t USING (column_name)
WHERE m.missing_count > 0
"""

PORT_VALUE_COUNTS_SQL = """
SELECT embarked AS value, count(*) AS count
FROM manifest WHERE embarked IS NOT NULL
GROUP BY embarked ORDER BY count DESC, value
"""

AGE_VALUE_COUNTS_SQL = """
SELECT age AS value, count(*) AS count
FROM manifest WHERE age IS NOT NULL AND NOT isnan(age)
GROUP BY age ORDER BY count DESC, value
"""

PORT_DISTINCT_VALUES_SQL = """
SELECT embarked AS value,
  arg_min(passenger_id, (passenger_id, recorded_at)) AS first_passenger_id,
  arg_min(recorded_at, (passenger_id, recorded_at)) AS first_recorded_at
FROM manifest GROUP BY embarked
ORDER BY first_passenger_id, first_recorded_at
"""

PORT_MODE_SQL = """
SELECT (SELECT embarked FROM manifest WHERE embarked IS NOT NULL
        GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS mode
"""

AGE_MEAN_SQL = """
SELECT avg(CASE WHEN NOT isnan(age) THEN age END) AS mean FROM manifest
"""

SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(15 AS BIGINT) AS n_columns FROM manifest
"""

COLUMN_INFO_SQL = """
WITH c AS (
  SELECT count(passenger_id) AS passenger_id, count(voyage_id) AS voyage_id,
    count(survived) AS survived, count(pclass) AS pclass, count(name) AS name,
    count(sex) AS sex, count(CASE WHEN NOT isnan(age) THEN age END) AS age,
    count(sibsp) AS sibsp, count(parch) AS parch, count(ticket) AS ticket,
    count(CASE WHEN NOT isnan(fare) THEN fare END) AS fare, count(cabin) AS cabin,
    count(embarked) AS embarked, count(boarded_at) AS boarded_at,
    count(recorded_at) AS recorded_at
  FROM manifest),
types(position, column_name, dtype) AS (VALUES
  (0, 'passenger_id', 'bigint'), (1, 'voyage_id', 'bigint'), (2, 'survived', 'bigint'),
  (3, 'pclass', 'bigint'), (4, 'name', 'string'), (5, 'sex', 'string'), (6, 'age', 'double'),
  (7, 'sibsp', 'bigint'), (8, 'parch', 'bigint'), (9, 'ticket', 'string'), (10, 'fare', 'double'),
  (11, 'cabin', 'string'), (12, 'embarked', 'string'), (13, 'boarded_at', 'timestamp'),
  (14, 'recorded_at', 'timestamp'))
SELECT CAST(t.position AS INTEGER) AS position, t.column_name, t.dtype,
  CAST(u.non_null AS BIGINT) AS non_null
FROM c UNPIVOT (non_null FOR column_name IN (
  passenger_id, voyage_id, survived, pclass, name, sex, age, sibsp, parch,
  ticket, fare, cabin, embarked, boarded_at, recorded_at)) u
JOIN types t USING (column_name)
ORDER BY t.position
"""

_NUMERIC_SUMMARY = """
  SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean,
    CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max
  FROM (SELECT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS x FROM {t})
"""


def _numeric_summary_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(_NUMERIC_SUMMARY.format(c=c, t=table) for c in columns)


DESCRIBE_NUMERIC_SQL = _numeric_summary_sql(
    "manifest", ["passenger_id", "voyage_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]
)

HEAD_SQL = """
SELECT * FROM manifest ORDER BY passenger_id, recorded_at LIMIT 5
"""

TAIL_SQL = """
SELECT * FROM (SELECT * FROM manifest ORDER BY passenger_id DESC, recorded_at DESC LIMIT 10)
ORDER BY passenger_id, recorded_at
"""

FIRST_PASSENGER_SEX_SQL = """
SELECT sex AS value FROM manifest ORDER BY passenger_id, recorded_at LIMIT 1
"""

TOP_VOYAGES_SQL = """
SELECT voyage_id, count(*) AS est_count FROM manifest
GROUP BY voyage_id ORDER BY est_count DESC, voyage_id LIMIT 10
"""

_TEXT_SUMMARY = """
  SELECT '{c}' AS column_name, count(v) AS count, count(DISTINCT v) AS n_unique,
    (SELECT v2 FROM (SELECT {v} AS v2 FROM {t}) WHERE v2 IS NOT NULL
     GROUP BY v2 ORDER BY count(*) DESC, v2 LIMIT 1) AS top,
    (SELECT max(c) FROM (SELECT count(*) AS c FROM (SELECT {v} AS v3 FROM {t}) WHERE v3 IS NOT NULL GROUP BY v3)) AS freq
  FROM (SELECT {v} AS v FROM {t})
"""

_TS_TEXT = (
    "CASE WHEN {c} IS NOT NULL THEN strftime({c}, '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN epoch_us({c}) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END END"
)


def _describe_all_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for pos, (c, kind) in enumerate(columns):
        if kind == "number":
            num = _NUMERIC_SUMMARY.format(c=c, t=table)
            parts.append(
                f"SELECT {pos} AS position, column_name, count, CAST(NULL AS BIGINT) AS n_unique, "
                f"CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, mean, std, min, p25, p50, p75, max FROM ({num})"
            )
        else:
            v = _TS_TEXT.format(c=c) if kind == "time" else c
            txt = _TEXT_SUMMARY.format(c=c, t=table, v=v)
            parts.append(
                f"SELECT {pos} AS position, column_name, count, n_unique, top, freq, "
                "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
                "CAST(NULL AS DOUBLE) AS p25, CAST(NULL AS DOUBLE) AS p50, CAST(NULL AS DOUBLE) AS p75, "
                f"CAST(NULL AS DOUBLE) AS max FROM ({txt})"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT column_name, CAST(count AS BIGINT) AS count, CAST(n_unique AS BIGINT) AS n_unique, top, "
        f"CAST(freq AS BIGINT) AS freq, mean, std, min, p25, p50, p75, max FROM ({body}) ORDER BY position"
    )


_MANIFEST_KINDS = [
    ("passenger_id", "number"), ("voyage_id", "number"), ("survived", "number"), ("pclass", "number"),
    ("name", "text"), ("sex", "text"), ("age", "number"), ("sibsp", "number"), ("parch", "number"),
    ("ticket", "text"), ("fare", "number"), ("cabin", "text"), ("embarked", "text"),
    ("boarded_at", "time"), ("recorded_at", "time"),
]

DESCRIBE_ALL_SQL = _describe_all_sql("manifest", _MANIFEST_KINDS)
HOLDOUT_DESCRIBE_ALL_SQL = _describe_all_sql(
    "manifest_holdout", [k for k in _MANIFEST_KINDS if k[0] != "survived"]
)

SEX_OF_PASSENGER_SQL = """
SELECT sex AS value FROM manifest WHERE passenger_id = 8
ORDER BY recorded_at DESC NULLS LAST, sex DESC NULLS LAST LIMIT 1
"""

FARES_BY_CLASS_SQL = """
SELECT pclass, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT pclass, CASE WHEN NOT isnan(fare) THEN fare END AS x FROM manifest)
GROUP BY pclass
"""
