"""Ingest of raw CSV manifest uploads, kept one row per physical line.

``manifest_lines`` holds (file_name, line_no, line). Line 1 of every file is
the header below; the other lines are passenger records with the same twelve
fields.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.sources import csv
from shipshape.sources.tables import new_work_path, read_table

# The header of a manifest upload, field by field.
MANIFEST_HEADER = (
    "PassengerId",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
)
# The typed column each header field becomes, in header order.
MANIFEST_FIELDS = (
    ("passenger_id", "bigint"),
    ("survived", "bigint"),
    ("pclass", "bigint"),
    ("name", "string"),
    ("sex", "string"),
    ("age", "double"),
    ("sibsp", "bigint"),
    ("parch", "bigint"),
    ("ticket", "string"),
    ("fare", "double"),
    ("cabin", "string"),
    ("embarked", "string"),
)

FILES_SCHEMA = "file_name string, n_records bigint, n_loaded bigint, n_quarantined bigint"


def parse_manifest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of a table of raw manifest lines."""
    return csv.parse_lines(lines, MANIFEST_HEADER, MANIFEST_FIELDS)


def read_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passenger records of every well-formed record line."""
    records, _ = parse_manifest_lines(read_table(spark, data_dir, "manifest_lines"))
    return records


def manifest_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed record lines' fields under their header names, as text
    with missing-value tokens nulled: what a schema-less CSV read sees."""
    lines = read_table(spark, data_dir, "manifest_lines")
    text_fields = [(h, "string") for h in MANIFEST_HEADER]
    records, _ = csv.parse_lines(lines, MANIFEST_HEADER, text_fields)
    return records.drop("file_name", "line_no")


def infer_manifest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """position, column_name and inferred dtype of each header field."""
    return csv.infer_schema_frame(spark, manifest_csv_fields(spark, data_dir))


def manifest_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed record fields under their header names, without file and line."""
    records = read_manifest_csv(spark, data_dir)
    return records.select(*[F.col(name).alias(h) for h, (name, _) in zip(MANIFEST_HEADER, MANIFEST_FIELDS)])


def parse_agent_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) of uploads in the agents' own forms; the outcome may be missing."""
    return csv.parse_by_header(lines, MANIFEST_HEADER, MANIFEST_FIELDS, optional=("Survived",))


def load_lines(
    lines: DataFrame, out_dir: str, parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]] = parse_manifest_lines
) -> DataFrame:
    """Load uploads into the tables below ``out_dir`` and report per file.

    Every load writes one partition of ``records`` (good records),
    ``quarantine`` (malformed lines with a reason) and, last, ``files`` (the
    files it held). ``loaded_table`` reads each file's latest load, so loading
    a file again replaces its rows; a load that broke off is never seen.
    """
    spark = lines.sparkSession
    load = f"load={time.time_ns():020d}-{uuid.uuid4().hex}"
    counts = []
    for table, part, count in zip(("records", "quarantine"), parse(lines), ("n_loaded", "n_quarantined"), strict=True):
        part.write.parquet(f"{out_dir}/{table}/{load}")
        written = spark.read.schema(part.schema).parquet(f"{out_dir}/{table}/{load}")
        counts.append(written.groupBy("file_name").agg(F.count(F.lit(1)).alias(count)))
    files = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n_records"))
    for count in counts:
        files = files.join(count, "file_name", "left")
    files.na.fill(0).write.parquet(f"{out_dir}/files/{load}")
    return spark.read.schema(FILES_SCHEMA).parquet(f"{out_dir}/files/{load}").orderBy("file_name")


def loaded_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """``records`` or ``quarantine`` as the latest load of each file left it."""
    schemas = {
        "records": "file_name string, line_no bigint, " + ", ".join(f"{name} {dtype}" for name, dtype in MANIFEST_FIELDS),
        "quarantine": "file_name string, line_no bigint, line string, reason string",
    }
    loads = spark.read.schema(f"{FILES_SCHEMA}, load string").parquet(f"{out_dir}/files")
    latest = loads.groupBy("file_name").agg(F.max("load").alias("load"))
    rows = spark.read.schema(f"{schemas[table]}, load string").parquet(f"{out_dir}/{table}")
    return rows.join(latest, ["file_name", "load"], "left_semi").drop("load")


def load_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every upload of ``manifest_lines`` into a typed table and a
    quarantine below ``out_dir`` (a fresh shared folder by default)."""
    out_dir = out_dir or new_work_path(spark, "manifest_load")
    return load_lines(read_table(spark, data_dir, "manifest_lines"), out_dir)


def load_agent_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every upload of ``agent_lines`` by its own header and return the typed records.

    Records and quarantined lines are kept below ``out_dir`` (a fresh shared
    folder by default); loading a file again replaces its earlier rows.
    """
    out_dir = out_dir or new_work_path(spark, "agent_uploads")
    load_lines(read_table(spark, data_dir, "agent_lines"), out_dir, parse_agent_lines)
    return loaded_table(spark, out_dir, "records")
