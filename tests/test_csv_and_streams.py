"""CSV line parsing, CSV round trips, and streams that stop and restart."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shipshape.plans import ingest, reports
from shipshape.plans import manifest_profiles as mp
from shipshape.plans import manifest_rates as mr
from shipshape.plans import training
from shipshape.sources.csv import read_written_csv, split_fields, write_csv
from shipshape.streaming import aggregates, scoring
from shipshape.streaming import ingest as stream_ingest
from shipshape.streaming.sources import manifest_table_stream, run_until_caught_up, table_stream

HEADER = ",".join(ingest.MANIFEST_HEADER)

# Made-up upload lines for the test, malformed ones included.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '1,1,3,"Doe, Mr. ""Jo"" J",male,22,1,0,A 5,7.25,,S'),
    ("a.csv", 3, '2,NA,1,"Roe, Mrs. Ann",female,22.0,1,0,PC 1,71.2833,C85,C'),
    ("a.csv", 4, '3,0,3,"Cut, Mr. X",male,30'),
    ("a.csv", 5, '4,0,3,"Odd, Mr. "Q",male,,0,0,X,8,,S'),
    ("a.csv", 6, '5,1,2,"Extra, Ms. Y",female,,0,0,X,8,,S,extra'),
    ("a.csv", 7, "zzzz junk zzzz"),
    ("a.csv", 8, '6,None,2,"Gap, Mr. Z", male ,N/A,0,0,X,nan,null,'),
    ("b.csv", 1, "Id,Name"),
    ("b.csv", 2, '7,1,1,"Bad, Mr. Header",male,40,0,0,X,8,,S'),
    ("c.csv", 2, '8,1,1,"No, Mr. Header",male,40,0,0,X,8,,S'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string").repartition(3)


def test_parse_lines(lines):
    records, quarantine = ingest.parse_manifest_lines(lines)
    got = {r["line_no"]: r for r in records.collect()}
    assert sorted(got) == [2, 3, 8]
    assert got[2]["name"] == 'Doe, Mr. "Jo" J' and got[2]["age"] == 22.0 and got[2]["fare"] == 7.25
    assert got[3]["survived"] is None and got[3]["age"] == 22.0
    assert got[8]["sex"] == " male " and got[8]["age"] is None and got[8]["fare"] is None
    assert got[8]["cabin"] is None and got[8]["embarked"] is None
    held = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert set(held) == {("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2), ("c.csv", 2)}
    assert "quotes" in held[("a.csv", 5)]
    assert "header" in held[("b.csv", 2)] and "header" in held[("c.csv", 2)]


def test_load_is_idempotent(spark, lines, tmp_path):
    out = str(tmp_path / "load")
    first = {r["file_name"]: r.asDict() for r in ingest.load_lines(lines, out).collect()}
    again = {r["file_name"]: r.asDict() for r in ingest.load_lines(lines, out).collect()}
    assert first == again
    assert first["a.csv"] == {"file_name": "a.csv", "n_records": 7, "n_loaded": 3, "n_quarantined": 4}
    assert ingest.loaded_table(spark, out, "records").count() == 3


def test_a_file_loaded_again_is_replaced(spark, tmp_path):
    """Uploads made up for the test: all good, all malformed, corrected later, and named like a number."""
    header, good = ",".join(ingest.MANIFEST_HEADER), '1,0,3,"Doe, J",male,22,1,0,A5,7.25,,S'
    schema, out = "file_name string, line_no bigint, line string", str(tmp_path / "load")

    def load(*files):
        rows = [(name, i, line) for name, *lines in files for i, line in enumerate([header, *lines], 1)]
        return [tuple(r) for r in ingest.load_lines(spark.createDataFrame(rows, schema), out).collect()]

    assert load(("007", good, good)) == [("007", 2, 2, 0)]
    assert load(("b", "junk"), ("c",)) == [("b", 1, 0, 1), ("c", 0, 0, 0)]
    assert load(("b", good, good)) == [("b", 2, 2, 0)]
    assert ingest.loaded_table(spark, out, "quarantine").count() == 0
    assert sorted(r["file_name"] for r in ingest.loaded_table(spark, out, "records").collect()) == ["007", "007", "b", "b"]


def test_infer_types(spark):
    from shipshape.sources.csv import infer_types

    df = spark.createDataFrame(
        [("1", "1.5", "true", " 5", None), ("-2", "2", "False", "6", None), (None, "1e3", "TRUE", "7", None)],
        "a string, b string, c string, d string, e string",
    )
    assert infer_types(df) == [("a", "bigint"), ("b", "double"), ("c", "boolean"), ("d", "string"), ("e", "double")]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    # Made-up text with spaces, commas, quotes and accents for the test.
    rows = [(1, " lead", 0.1 + 0.2, ""), (2, 'a, "b"', float("nan"), "é ü"), (3, None, None, "trail "), (4, 'a\nb,"\n', 1.0, "c\r\nd")]
    df = spark.createDataFrame(rows, "id bigint, s string, x double, t string")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = {r["id"]: r for r in read_written_csv(spark, path, df.schema).collect()}
    assert back[1]["s"] == " lead" and back[1]["x"] == 0.1 + 0.2 and back[1]["t"] is None
    assert back[2]["s"] == 'a, "b"' and back[2]["x"] is None and back[2]["t"] == "é ü"
    assert back[3]["s"] is None and back[3]["t"] == "trail "
    assert back[4]["s"] == 'a\nb,"\n' and back[4]["t"] == "c\r\nd" and len(back) == 4


def test_manifest_round_trip(spark, sf001):
    back = reports.csv_round_trip(spark, sf001).collect()
    src = spark.read.parquet(f"{sf001}/manifest.parquet").select(*reports.PASSENGER_COLUMNS).collect()

    def norm(r):
        return tuple(None if (v == "" or (isinstance(v, float) and v != v)) else v for v in r)

    assert sorted(map(norm, back), key=repr) == sorted(map(norm, src), key=repr)


def test_profile_report_writes_five_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    got = {r["report"]: r["n_rows"] for r in reports.manifest_profile_report(spark, sf001, out).collect()}
    assert got["basic_statistics"] == 15 and got["missing_values"] == 15
    assert got["age_distribution"] == 8 and got["correlation_matrix"] == 6
    assert got["survival_by_sex_class"] == mr.survival_by_sex_class(spark, sf001).count()
    header = open(next(p for p in (tmp_path / "reports" / "basic_statistics.csv").iterdir() if p.name.startswith("part"))).readline()
    assert header.strip() == "column,count,unique,top,freq,mean,std,min,25%,50%,75%,max"


# --- streams -----------------------------------------------------------------


def split_table(spark, src: str, folder: str, parts: int) -> list[str]:
    """Write a table as ``parts`` Parquet files in a staging folder."""
    df = spark.read.parquet(src)
    staged = os.path.join(folder, "staged")
    df.repartition(parts).write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def test_missing_counts_survive_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-")
    files = split_table(spark, f"{sf001}/manifest.parquet", folder, 3)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    work = os.path.join(folder, "work")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(incoming, f"part-{i}.parquet"))
        stream = table_stream(spark, incoming, max_files_per_trigger=1)
        aggregates.run_missing_counts(stream, work)
    got = aggregates.current_missing_values(spark, work, stream.columns).collect()
    want = mp.manifest_missing_values(spark, sf001).collect()
    assert got == want


def test_rates_survive_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="stream-")
    files = split_table(spark, f"{sf001}/manifest.parquet", folder, 2)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    work = os.path.join(folder, "work")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(incoming, f"part-{i}.parquet"))
        stream = table_stream(spark, incoming)
        aggregates.run_rate_counts(stream, ["sex", "pclass"], "survived", work)
    got = aggregates.current_rates(spark, work, ["sex", "pclass"]).collect()
    assert got == mr.survival_by_sex_class(spark, sf001).collect()


def test_outcomes_repeated_across_batches_count_once(spark, sf001):
    model, enc = scoring.trained_limited_tree(spark, sf001)
    summary = scoring.prediction_summary(spark.read.parquet(f"{sf001}/manifest_holdout.parquet"), model, enc)
    folder = tempfile.mkdtemp(prefix="stream-")
    outcomes = spark.read.parquet(f"{sf001}/holdout_outcomes.parquet")
    incoming = os.path.join(folder, "incoming")
    # The same outcomes arrive twice, in two separate batches.
    outcomes.write.parquet(os.path.join(incoming, "first"))
    work = os.path.join(folder, "work")
    scoring.run_outcome_accuracy(table_stream(spark, os.path.join(incoming, "first")), summary, work)
    outcomes.write.mode("append").parquet(os.path.join(incoming, "first"))
    scoring.run_outcome_accuracy(table_stream(spark, os.path.join(incoming, "first")), summary, work)
    got = scoring.current_accuracy(spark, work).collect()[0]
    want = training.holdout_accuracy(spark, sf001).collect()[0]
    assert (got["n_rows"], got["n_correct"]) == (want["n_rows"], want["n_correct"])


def test_scoring_stream_matches_batch(spark, sf001):
    got = scoring.stream_score_holdout(spark, sf001).collect()
    want = training.holdout_predictions(spark, sf001).collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_line_ingest_with_late_headers_and_restart(spark, lines, tmp_path):
    # Record lines arrive first, headers in a later batch, across a restart.
    incoming = str(tmp_path / "incoming")
    work = str(tmp_path / "work")
    bodies = lines.where(F.col("line_no") > 1)
    heads = lines.where(F.col("line_no") == 1)
    bodies.write.parquet(os.path.join(incoming, "b1"))
    stream_ingest.run_ingest(table_stream(spark, os.path.join(incoming, "b1")), work)
    assert stream_ingest.ingested_records(spark, work).count() == 0
    heads.write.mode("append").parquet(os.path.join(incoming, "b1"))
    stream_ingest.run_ingest(table_stream(spark, os.path.join(incoming, "b1")), work)
    got = sorted((r["file_name"], r["line_no"]) for r in stream_ingest.ingested_records(spark, work).collect())
    assert got == [("a.csv", 2), ("a.csv", 3), ("a.csv", 8)]


def test_scoring_stream_resumes_without_doubling(spark, sf001):
    model, enc = scoring.trained_limited_tree(spark, sf001)
    folder = tempfile.mkdtemp(prefix="stream-")
    files = split_table(spark, f"{sf001}/manifest_holdout.parquet", folder, 3)
    incoming = os.path.join(folder, "incoming")
    os.makedirs(incoming)
    work = os.path.join(folder, "work")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(incoming, f"part-{i}.parquet"))
        scoring.run_scoring(table_stream(spark, incoming, max_files_per_trigger=1), model, enc, work)
    # A restart with nothing new writes nothing more.
    scoring.run_scoring(table_stream(spark, incoming), model, enc, work)
    got = spark.read.parquet(f"{work}/predictions").collect()
    want = training.holdout_predictions(spark, sf001).collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_streams_before_any_record(spark, tmp_path):
    work = str(tmp_path / "never")
    got = aggregates.current_missing_values(spark, work, ["a", "b"]).collect()
    assert [(r["column_name"], r["missing_count"], r["missing_rate"]) for r in got] == [("a", 0, None), ("b", 0, None)]
    assert aggregates.current_rates(spark, work, ["sex"]).count() == 0
    acc = scoring.current_accuracy(spark, work).collect()[0]
    assert (acc["n_rows"], acc["n_correct"], acc["accuracy"]) == (0, 0, None)


def _first_line(folder):
    part = next(p for p in sorted(os.listdir(folder)) if p.startswith("part") and p.endswith(".csv"))
    with open(os.path.join(folder, part)) as f:
        return f.readline().strip()


def test_holdout_scores_written_once_per_passenger(spark, sf001, tmp_path):
    out = str(tmp_path / "scores")
    got = training.score_holdout(spark, sf001, out).collect()
    passengers = spark.read.parquet(f"{sf001}/manifest_holdout.parquet").select("passenger_id").distinct().count()
    assert len(got) == passengers == len({r["passenger_id"] for r in got})
    assert {r["survived"] for r in got} <= {0, 1}
    assert _first_line(out) == "passenger_id,survived"


def test_csv_profile_headers(spark, sf001, tmp_path):
    out = tmp_path / "csv_reports"
    got = {r["report"]: r["n_rows"] for r in reports.csv_profile_report(spark, sf001, str(out)).collect()}
    assert got["basic_statistics"] == 12 and got["age_distribution"] == 8 and got["correlation_matrix"] == 6
    assert _first_line(str(out / "survival_by_sex_class.csv")) == "Sex,Pclass,total,survived,survival_rate"
    assert _first_line(str(out / "correlation_matrix.csv")) == "column,Survived,Pclass,Age,SibSp,Parch,Fare"
    assert _first_line(str(out / "age_distribution.csv")) == "AgeBin,total,survived,survival_rate"


def test_a_line_of_many_quotes_is_split(spark):
    # Made-up line: two fields, the second with 50,000 quoted parts.
    line = "a," + '"b,"' * 50_000
    row = spark.createDataFrame([(line,), ("",), ("x,,",)], "line string").select(split_fields(F.col("line"))).collect()
    assert [len(r[0]) for r in row] == [2, 1, 3] and row[0][0][1] == line[2:]


def test_a_backlog_of_many_files_is_one_batch(spark, tmp_path):
    spark.range(60).repartition(12).write.parquet(str(tmp_path / "arrivals.parquet"))
    batches = []
    query = (
        manifest_table_stream(spark, str(tmp_path), "arrivals")
        .writeStream.foreachBatch(lambda df, _: batches.append(df.count()))
        .option("checkpointLocation", str(tmp_path / "state"))
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    assert batches == [60]
