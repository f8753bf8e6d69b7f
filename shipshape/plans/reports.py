"""The profile job: five CSV reports over one table, read once.

basic_statistics (every column's summary), missing_values, the outcome rate
by two keys, the outcome rate by band of a numeric column (empty bands kept)
and the correlation matrix. The input is persisted once and every report is
computed from it; profiles cover only the input's own columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators import correlation, profile, rates
from shipshape.sources.csv import read_written_csv, write_csv
from shipshape.sources.tables import new_work_path, read_table


def _written_rows(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).count()


def profile_report(
    df: DataFrame,
    out_dir: str,
    outcome: str,
    group_keys: Sequence[str],
    bin_col: str,
    edges: Sequence[float],
    corr_cols: Sequence[str],
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the five reports into ``out_dir`` and return (report, n_rows).

    ``names`` may rename headers and files: ``outcome`` (the positives
    column, by default the outcome's name), ``rate`` (default
    ``<outcome>_rate``), ``bin`` (the band column, default ``<Bin_col>Bin``),
    each group key or correlation column by its own name, and the files
    ``group_report`` and ``bin_report``.
    """
    spark = df.sparkSession
    names = dict(names or {})
    positives_name = names.get("outcome", outcome)
    rate_name = names.get("rate", f"{outcome}_rate")
    bin_name = names.get("bin", f"{bin_col[:1].upper()}{bin_col[1:]}Bin")
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Fill the cache with one scan before the reports read it.
        data.count()
        stats = profile.describe_all(data).select(
            F.col("column_name").alias("column"),
            F.col("count"),
            F.col("n_unique").alias("unique"),
            "top",
            "freq",
            "mean",
            "std",
            "min",
            F.col("p25").alias("25%"),
            F.col("p50").alias("50%"),
            F.col("p75").alias("75%"),
            "max",
        )
        missing = profile.missing_values(data).select(
            F.col("column_name").alias("column"), "missing_count", "missing_rate"
        )
        grouped = rates.rate_by_group(data, list(group_keys), outcome).select(
            *[F.col(k).alias(names.get(k, k)) for k in group_keys],
            "total",
            F.col("positives").alias(positives_name),
            F.col("rate").alias(rate_name),
        )
        banded = rates.rate_by_bin(data, bin_col, edges, outcome).select(
            F.col("bin_label").alias(bin_name),
            "total",
            F.col("positives").alias(positives_name),
            F.col("rate").alias(rate_name),
        )
        corr = correlation.correlation_matrix(data, list(corr_cols))
        corr = corr.select(
            F.col("column_name").alias("column"),
            *[F.col(c).alias(names.get(c, c)) for c in corr_cols],
        )
        group_report = names.get("group_report", f"{outcome}_by_{'_'.join(k.lower() for k in group_keys)}")
        bin_report = names.get("bin_report", f"{outcome}_by_{bin_col.lower()}_band")
        reports = [
            ("basic_statistics", stats),
            ("missing_values", missing),
            (group_report, grouped),
            (bin_report, banded),
            ("correlation_matrix", corr),
        ]
        def write(item):
            name, report = item
            path = f"{out_dir.rstrip('/')}/{name}.csv"
            write_csv(report, path, single_file=True)
            return name, _written_rows(spark, path)

        # The five reports are independent jobs over the same persisted
        # input; submitting them together lets the scheduler overlap them.
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            out = list(pool.map(write, reports))
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "report string, n_rows bigint")


# The age bands of the age-distribution report.
AGE_EDGES = (0, 10, 20, 30, 40, 50, 60, 70, 80)


def manifest_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five reports over the labelled manifest."""
    out_dir = out_dir or new_work_path(spark, "profile_report")
    return profile_report(
        read_table(spark, data_dir, "manifest"),
        out_dir,
        outcome="survived",
        group_keys=["sex", "pclass"],
        bin_col="age",
        edges=AGE_EDGES,
        corr_cols=["survived", "pclass", "age", "sibsp", "parch", "fare"],
        names={
            "rate": "survival_rate",
            "bin": "AgeBin",
            "group_report": "survival_by_sex_class",
            "bin_report": "age_distribution",
        },
    )


def csv_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five reports over the parsed fields of the raw CSV uploads, under
    their header names."""
    from shipshape.plans.ingest import manifest_csv_typed

    out_dir = out_dir or new_work_path(spark, "profile_report_csv")
    return profile_report(
        manifest_csv_typed(spark, data_dir),
        out_dir,
        outcome="Survived",
        group_keys=["Sex", "Pclass"],
        bin_col="Age",
        edges=AGE_EDGES,
        corr_cols=["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"],
        names={
            "outcome": "survived",
            "rate": "survival_rate",
            "bin": "AgeBin",
            "group_report": "survival_by_sex_class",
            "bin_report": "age_distribution",
        },
    )


# The manifest's passenger columns, in table order, as the CSV round trip
# writes them.
PASSENGER_COLUMNS = (
    "passenger_id survived pclass name sex age sibsp parch ticket fare cabin embarked".split()
)


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the passenger columns as a headed CSV folder and read them back."""
    df = read_table(spark, data_dir, "manifest").select(*PASSENGER_COLUMNS)
    out_dir = out_dir or new_work_path(spark, "manifest_csv")
    write_csv(df, out_dir)
    return read_written_csv(spark, out_dir, df.schema)
