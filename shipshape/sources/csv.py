"""CSV: parse raw lines, infer field types, read files and write reports.

Parsing is built from Spark string expressions, so it runs in the scan's
tasks. Fields split at commas outside double quotes; a quoted field loses its
outer quotes and each doubled quote inside becomes one; nothing is trimmed.
A field whose whole text is a missing-value token is NULL. A field is an
integer if every present value is an optional minus sign and digits; else a
double if every present value is a decimal number (optional sign, at most one
point, optional exponent); else a boolean if every present value is a
spelling of true or false; else text. A field with no present value is a
double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions import MISSING_TOKENS, col, is_floating_type

# A comma and the field after it, in which quoted parts may hold commas. Parts
# are never given back, so each line is scanned once, without recursion.
FIELD = r',((?:[^",]++|"[^"]*+")*+)'
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_TEXTS = ("True", "False", "TRUE", "FALSE", "true", "false")

# A table of file headers at most this long is broadcast to the lines.
BROADCAST_FILES = 1_000_000


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def split_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Strip a quoted field's outer quotes and undouble its inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def null_tokens(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.when(~field.isin(*tokens), field)


def to_bigint(text: Column) -> Column:
    """Integer text, or a decimal text holding a whole number, as bigint."""
    as_double = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    whole = F.when(
        (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(9.2e18)), as_double.cast("bigint")
    )
    return F.coalesce(F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")), whole)


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    return F.when(text.isin(*BOOLEAN_TEXTS), F.lower(text) == F.lit("true"))


def convert(text: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return to_bigint(text)
    if dtype == "double":
        return to_double(text)
    if dtype == "boolean":
        return to_boolean(text)
    return text


def field_values(line: Column, n_fields: int, parts: Column | None = None) -> list[Column]:
    """The n unquoted, token-nulled fields of a line (``parts``: the line
    already split, when the caller has it)."""
    parts = split_fields(line) if parts is None else parts
    return [null_tokens(unquote(F.element_at(parts, i + 1))) for i in range(n_fields)]


def line_problem(line: Column, n_fields: int, parts: Column | None = None) -> Column:
    """Why a record line is malformed, or NULL when it is well formed."""
    n = F.size(split_fields(line) if parts is None else parts)
    return (
        F.when(quote_count(line) % 2 == 1, F.lit("odd number of double quotes"))
        .when(n != n_fields, F.concat(F.lit("expected "), F.lit(str(n_fields)), F.lit(" fields, found "), n.cast("string")))
    )


def parse_lines(
    lines: DataFrame,
    header: Sequence[str],
    fields: Sequence[tuple[str, str]],
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Split a table of raw CSV lines into typed records and quarantined lines.

    Line 1 of each file is its header. A file whose header differs from
    ``header`` (or that has none) has every line quarantined; a record line is
    malformed when it holds an odd number of double quotes or does not give
    exactly one field per header name. ``fields`` gives the output name and
    type (bigint, double, boolean or string) of each header field, in order.

    Returns (records, quarantine). Records carry the file and line number and
    the typed fields; the quarantine carries the raw line and a reason.
    """
    n = len(header)
    f_no = col(line_no_col)
    # One status row per file that has a header line; files without one are
    # missing from it and their lines are quarantined.
    status = header_status(lines.where(f_no == 1), header, file_col, line_col)
    return parse_with_headers(lines.where(f_no > 1), status, n, fields, file_col, line_no_col, line_col)


def header_status(lines: DataFrame, header: Sequence[str], file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """(__file, __file_problem) of header lines: NULL problem for a header
    equal to ``header``."""
    expected = ",".join(header)
    return lines.select(
        col(file_col).alias("__file"),
        F.when(col(line_col) != F.lit(expected), F.lit("file header differs from the expected header")).alias(
            "__file_problem"
        ),
    )


def parse_with_headers(
    body: DataFrame,
    status: DataFrame,
    n: int,
    fields: Sequence[tuple[str, str]],
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
    keep_unknown: bool = False,
):
    """Parse record lines given a (__file, __file_problem) table of files.

    Lines of files missing from ``status`` are quarantined, or returned as a
    third table of pending lines with ``keep_unknown``.
    """
    f_name, f_no, f_line = col(file_col), col(line_no_col), col(line_col)
    from shipshape.sources.tables import checkpoint_or_persist

    status = checkpoint_or_persist(status.select("__file", "__file_problem", F.lit(True).alias("__known")))
    if status.count() <= BROADCAST_FILES:
        status = F.broadcast(status)
    tagged = body.join(status, f_name == F.col("__file"), "left")
    if keep_unknown:
        pending = tagged.where(F.col("__known").isNull()).select(
            f_name.alias(file_col), f_no.alias(line_no_col), f_line.alias(line_col)
        )
        tagged = tagged.where(F.col("__known").isNotNull())
    # Split each line once; the check and the fields both read the parts.
    tagged = tagged.withColumn("__parts", split_fields(f_line))
    parts = F.col("__parts")
    problem = F.coalesce(F.col("__file_problem"), line_problem(f_line, n, parts))
    if not keep_unknown:
        problem = F.when(F.col("__known").isNull(), F.lit("file has no header line")).otherwise(problem)
    tagged = tagged.withColumn("__problem", problem)
    values = field_values(f_line, n, parts)
    records = tagged.where(F.col("__problem").isNull()).select(
        f_name.alias(file_col),
        f_no.alias(line_no_col),
        *[convert(v, t).alias(name) for v, (name, t) in zip(values, fields)],
    )
    quarantine = tagged.where(F.col("__problem").isNotNull()).select(
        f_name.alias(file_col), f_no.alias(line_no_col), f_line.alias(line_col), F.col("__problem").alias("reason")
    )
    if keep_unknown:
        return records, quarantine, pending
    return records, quarantine


def header_map(
    headers: DataFrame, names: Sequence[str], optional: Sequence[str], file_col: str = "file_name", line_col: str = "line"
) -> DataFrame:
    """Where each file's header line holds the fields ``names``.

    Returns ``__file``, ``__size`` (fields of the header), ``__places`` (position
    of each name, from 1; 0 for an optional one that is missing) and
    ``__file_problem``, which is NULL if every name stands there once.
    """
    found = F.transform(split_fields(col(line_col)), unquote)
    times = [F.size(F.filter(F.col("__names"), lambda f: f == F.lit(n))) for n in names]
    wrong = [F.when((t > 1) | ((t == 0) & F.lit(n not in optional)), F.lit(n)) for n, t in zip(names, times, strict=True)]
    wrong = F.concat_ws(", ", *wrong)
    return headers.select(col(file_col).alias("__file"), found.alias("__names")).select(
        "__file",
        F.size("__names").alias("__size"),
        F.array(*[F.array_position("__names", F.lit(n)).cast("int") for n in names]).alias("__places"),
        F.when(wrong != "", F.concat(F.lit("header lacks or repeats "), wrong)).alias("__file_problem"),
    )


def parse_by_header(
    lines: DataFrame,
    header: Sequence[str],
    fields: Sequence[tuple[str, str]],
    optional: Sequence[str] = (),
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV lines of files with different headers into typed records and quarantined lines.

    Line 1 of each file names its fields, in any order. A file is accepted if
    it names every field of ``header`` once; those in ``optional`` may be
    missing and are then NULL. Other fields are ignored. All lines of other
    files are quarantined, and so is a line with an odd number of double
    quotes, with another number of fields than its header, or with a value
    that its type can't hold. ``fields`` gives the output name and type of each
    field of ``header``.
    """
    f_name, f_no, f_line = col(file_col), col(line_no_col), col(line_col)
    from shipshape.sources.tables import checkpoint_or_persist

    files = checkpoint_or_persist(header_map(lines.where(f_no == 1), header, optional, file_col, line_col))
    if files.count() <= BROADCAST_FILES:
        files = F.broadcast(files)
    split = lines.join(files, f_name == F.col("__file"), "left").withColumn("__parts", split_fields(f_line))
    parts, places = F.col("__parts"), F.col("__places")
    texts = [null_tokens(unquote(F.get(parts, places[i] - 1))) for i in range(len(header))]
    values = [convert(F.col(f"__text{i}"), kind) for i, (_, kind) in enumerate(fields)]
    # Unfolding a list of one row keeps the filters below from repeating all of this work.
    for name, cells in (("__text", texts), ("__value", values)):
        split = split.select("*", F.inline(F.array(F.struct(*[c.alias(f"{name}{i}") for i, c in enumerate(cells)]))))
    held = [F.when(F.col(f"__text{i}").isNotNull() & F.col(f"__value{i}").isNull(), F.lit(name)) for i, name in enumerate(header)]
    misfit = F.concat_ws(", ", *held)
    problem = (
        F.when(F.col("__file").isNull(), F.lit("file has no header line"))
        .when(F.col("__file_problem").isNotNull(), F.col("__file_problem"))
        .when(f_no == 1, F.lit(None))
        .when(quote_count(f_line) % 2 == 1, F.lit("odd number of double quotes"))
        .when(F.size(parts) != F.col("__size"), F.concat(F.lit("expected "), F.col("__size"), F.lit(" fields, found "), F.size(parts)))
        .when(misfit != "", F.concat(F.lit("unfit value for "), misfit))
    )
    split = split.withColumn("__problem", problem)
    where = [f_name.alias(file_col), f_no.alias(line_no_col)]
    records = split.where(F.col("__problem").isNull() & (f_no > 1))
    records = records.select(*where, *[F.col(f"__value{i}").alias(name) for i, (name, _) in enumerate(fields)])
    quarantine = split.where(F.col("__problem").isNotNull()).select(*where, f_line.alias(line_col), F.col("__problem").alias("reason"))
    return records, quarantine


def infer_types(df: DataFrame) -> list[tuple[str, str]]:
    """(column, type) for text columns by the rule of this module, in one
    aggregation."""
    aggs = []
    for i, name in enumerate(df.columns):
        v = col(name)
        aggs += [
            F.bool_and(v.isNull() | v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.bool_and(v.isNull() | v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.bool_and(v.isNull() | v.isin(*BOOLEAN_TEXTS)).alias(f"b{i}"),
            F.count(v).alias(f"n{i}"),
        ]
    r = df.agg(*aggs).collect()[0]
    out = []
    for i, name in enumerate(df.columns):
        if not r[f"n{i}"]:
            out.append((name, "double"))
        elif r[f"i{i}"]:
            out.append((name, "bigint"))
        elif r[f"d{i}"]:
            out.append((name, "double"))
        elif r[f"b{i}"]:
            out.append((name, "boolean"))
        else:
            out.append((name, "string"))
    return out


def infer_schema_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position, column_name and dtype of each text column of df."""
    rows = [(i, name, t) for i, (name, t) in enumerate(infer_types(df))]
    return spark.createDataFrame(rows, "position int, column_name string, dtype string")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    row_id: str | None = None,
) -> DataFrame:
    """Read headed, comma-separated UTF-8 files.

    Values are read as text without trimming and missing-value tokens become
    NULL. Without ``schema`` each column's type is inferred by one
    aggregation; with it the text is converted to the given types.
    ``multiline`` allows quoted line breaks, at the cost of reading each file
    in one task. ``row_id`` adds a column numbering the rows from 0 in file
    order (files by path, then position within the file).
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names = raw.columns
    if row_id:
        raw = _with_file_order(raw, row_id)
    texts = raw.select(*[null_tokens(col(c)).alias(c) for c in names], *([col(row_id)] if row_id else []))
    if schema is None:
        types = infer_types(texts.select(*[col(c) for c in names]))
    else:
        struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
        types = [(f.name, f.dataType.simpleString()) for f in struct.fields]
        if [n for n, _ in types] != names:
            raise ValueError(f"schema names {[n for n, _ in types]} differ from the header {names}")
    typed = [convert(col(c), t).alias(c) if t in ("bigint", "double", "boolean", "string") else col(c).cast(t).alias(c) for c, t in types]
    return texts.select(*([col(row_id)] if row_id else []), *typed)


def _with_file_order(df: DataFrame, name: str) -> DataFrame:
    """Number rows from 0 in file order.

    Rows of one file split are read in order and get consecutive ids within
    their partition, so a row's number is its offset inside the split plus
    the row counts of all splits before it (by file path, then split start).
    The split sizes form a table with one row per split; the scan is cut from
    its lineage first so that both passes see the same ids.
    """
    from shipshape.sources.tables import checkpoint_or_persist

    tagged = checkpoint_or_persist(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__start"),
            F.monotonically_increasing_id().alias("__mono"),
        )
    )
    blocks = tagged.groupBy("__path", "__start").agg(
        F.min("__mono").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    from pyspark.sql import Window

    ordered = Window.orderBy("__path", "__start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split.
    offsets = blocks.select(
        "__path", "__start", "__first", F.coalesce(F.sum("__rows").over(ordered), F.lit(0)).alias("__offset")
    )
    return (
        tagged.join(F.broadcast(offsets), ["__path", "__start"])
        .withColumn(name, F.col("__offset") + F.col("__mono") - F.col("__first"))
        .drop("__path", "__start", "__mono", "__first", "__offset")
    )


def _csv_ready(df: DataFrame) -> DataFrame:
    """NaN becomes NULL, so every missing value is written as an empty field."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if is_floating_type(f.dataType):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c != F.lit(""), c)
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write a headed CSV folder, replacing earlier output.

    Missing values are empty fields; text keeps its spaces, and quotes inside
    a field are doubled. ``single_file`` writes one part file, for small
    reports only; with ``order_by`` the rows are sorted first.
    """
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*[col(c) for c in order_by])
    elif order_by:
        out = out.orderBy(*[col(c) for c in order_by])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a folder written by write_csv with a known schema.

    Text may hold line breaks, so each part file is read by one task.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
