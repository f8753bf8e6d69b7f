"""Streams that keep tables current, table comparison, uploads with headers of their own, and cross-validation.

All records and lines are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from shipshape.operators import pruning, tree
from shipshape.operators.profile import describe_all
from shipshape.operators.value_totals import compare_tables
from shipshape.plans import ingest, training
from shipshape.plans.validation import cross_validate_pruning, fold_accuracies, fold_tables
from shipshape.sources.tables import read_table
from shipshape.streaming import current
from shipshape.streaming.sources import table_stream

RECORDS = "key long, size long, weight double, name string, seen timestamp"
NAN = float("nan")


def records(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = {}
    for _ in range(n):
        key, minute = rng.randrange(n // 3), rng.randrange(50)
        row = (key, rng.choice([None, 1, 2, 2**40]), rng.choice([None, NAN, 0.5, -3.25, 7.0]), rng.choice([None, "", "a", "B", "é"]))
        rows.setdefault((key, minute), (*row, start + dt.timedelta(minutes=minute, microseconds=minute % 3)))
    return list(rows.values()) + list(rows.values())[::7]


def comparable(rows) -> list[str]:
    return sorted(str(tuple(v if not isinstance(v, float) else float(f"{v:.12g}") for v in r)) for r in rows)


def test_streams_equal_the_whole_table_after_any_batching_and_restarts(spark, tmp_path):
    rows = records(1, 300)
    random.Random(2).shuffle(rows)
    source, latest, counts = str(tmp_path / "in"), str(tmp_path / "latest"), str(tmp_path / "counts")
    for part in range(3):
        chunk = spark.createDataFrame(rows[part::3], RECORDS)
        chunk.repartition(2).write.mode("append").parquet(source)
        stream = table_stream(spark, source, max_files_per_trigger=1)
        current.run_latest_records(stream, "key", "seen", latest)
        current.run_value_counts(stream, counts)
    newest = {}
    for r in rows:
        if r[0] not in newest or newest[r[0]][-1] < r[-1]:
            newest[r[0]] = r
    schema = spark.createDataFrame([], RECORDS).schema
    assert comparable(current.latest_records(spark, schema, "key", latest).collect()) == comparable(newest.values())
    whole = describe_all(spark.createDataFrame(rows, RECORDS))
    profile = current.current_profile(spark, schema, counts)
    assert profile.columns == whole.columns
    assert comparable(profile.collect()) == comparable(whole.collect())


def test_streams_before_any_record(spark, tmp_path):
    schema = spark.createDataFrame([], RECORDS).schema
    assert current.latest_records(spark, schema, "key", str(tmp_path)).collect() == []
    assert [(r["count"], r["n_unique"], r["mean"]) for r in current.current_profile(spark, schema, str(tmp_path)).collect()] == [(0, None, None)] * 3 + [(0, 0, None)] * 2


def compared_by_hand(base, other, names):
    out = []
    for i, name in enumerate(names):
        a, b = ([r[i] for r in rows if r[i] is not None and r[i] == r[i]] for rows in (base, other))
        unseen = sum(v not in set(a) for v in b) / len(b) if b else None
        distance = None
        if a and b and isinstance(b[0], str):
            p, q = Counter(a), Counter(b)
            distance = sum(abs(p[v] / len(a) - q[v] / len(b)) for v in {*p, *q}) / 2
        elif a and b:
            distance = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
        rates = [round((len(rows) - len(v)) / len(rows), 4) for rows, v in ((base, a), (other, b))]
        out.append((name, *rates, unseen, distance))
    return out


def test_comparison_equals_brute_force(spark):
    base, other = records(3, 400), [(k, s and s + (k % 2), w, (n or "") + "x" if k % 3 else n, t) for k, s, w, n, t in records(4, 150)]
    names = ["key", "size", "weight", "name", "seen"]
    got = compare_tables(spark.createDataFrame(base, RECORDS), spark.createDataFrame(other, RECORDS)).collect()
    for row, want in zip(got, compared_by_hand(base, other, names), strict=True):
        assert row[:3] == want[:3]
        assert row[3:] == pytest.approx(want[3:], abs=1e-12)


def test_comparison_without_values(spark):
    empty = [(None, None, NAN, None, None)] * 3
    full = spark.createDataFrame(records(3, 20), RECORDS)
    for base, other in ((spark.createDataFrame(empty, RECORDS), full), (full, spark.createDataFrame(empty, RECORDS))):
        assert all(r.distance is None for r in compare_tables(base, other).collect())
    assert [r.unseen_rate for r in compare_tables(spark.createDataFrame(empty, RECORDS), full).collect()] == [1.0] * 5


HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
LINE = '7,1,3,"Doe, Ms. ""Jo"" A",female,22.0,0,1,A/5 1,7.25,NA,S'
VALUES = (7, 1, 3, 'Doe, Ms. "Jo" A', "female", 22.0, 0, 1, "A/5 1", 7.25, None, "S")


def test_uploads_are_read_by_their_own_headers(spark, tmp_path):
    names, fields = HEADER.split(","), LINE.replace("Doe, ", "Doe; ").split(",")
    shuffled = random.Random(1).sample(range(12), 12)

    def join(parts):
        return ",".join(parts[i].replace("Doe; ", "Doe, ") for i in shuffled)

    files = {
        "plain": [HEADER, LINE, LINE.replace("22.0", "22"), LINE + ",more", '8,1,3,"open', LINE.replace("7.25", "cheap"), LINE.replace("7,1", "7.5,1", 1)],
        "shuffled": [join(names), join(fields)],
        "unlabelled": [HEADER.replace("Survived,", ""), LINE.replace("7,1,", "7,", 1)],
        "remark": [HEADER + ',"Re""mark, own"', LINE + ',"a, b"'],
        "renamed": [HEADER.replace("Pclass", "class"), LINE],
        "twice": [HEADER + ",Survived", LINE + ",1"],
        "bare": [LINE, LINE],
    }
    lines = [(name, no, line) for name, some in files.items() for no, line in enumerate(some, 1)] + [("headless", 2, LINE)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    for _ in range(2):
        ingest.load_lines(table, str(tmp_path), ingest.parse_agent_lines)
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingest.loaded_table(spark, str(tmp_path), "records").collect()}
    assert got == {("plain", 2): VALUES, ("plain", 3): VALUES, ("shuffled", 2): VALUES, ("unlabelled", 2): (7, None, *VALUES[2:]), ("remark", 2): VALUES}
    bad = ingest.loaded_table(spark, str(tmp_path), "quarantine").collect()
    want = [("plain", n) for n in (4, 5, 6, 7)] + [(f, n) for f in ("renamed", "twice", "bare") for n in (1, 2)] + [("headless", 2)]
    assert sorted((r.file_name, r.line_no) for r in bad) == sorted(want)
    assert all(r.reason and r.line in files.get(r.file_name, [LINE]) for r in bad)


def test_trees_grown_together_equal_separate_ones(spark, monkeypatch):
    rng = random.Random(5)
    rows = [(t, rng.randrange(12) / 2, float(rng.randrange(4)), int(rng.random() < 0.2 + 0.15 * t), rng.randint(1, 3)) for t in (0, 1, 2, 40) for _ in range(150)]
    df = spark.createDataFrame([*rows, (3, 1.0, 1.0, 1, 2)], "tree int, a double, b double, y long, w long")
    plain = df.selectExpr("*", "explode(sequence(1L, w)) AS copy")
    for task_rows in (20_000, 10):
        monkeypatch.setattr(tree, "TASK_ROWS", task_rows)
        for limits in ({}, {"max_depth": 3, "min_samples_leaf": 4}):
            together = tree.fit_trees(df, ["a", "b"], "y", "tree", weight="w", classes=[0, 1], **limits)
            assert sorted(together) == [0, 1, 2, 3, 40]
            for t in (1, 3) if task_rows == 10 else together:
                alone = tree.fit_tree(plain.where(plain.tree == t), ["a", "b"], "y", classes=[0, 1], **limits)
                assert together[t].rows() == alone.rows()


def test_a_label_with_many_values(spark):
    df = spark.createDataFrame([(float(i), i) for i in range(1001)], "x double, y long")
    assert len(tree.fit_tree(df, ["x"], "y", max_depth=1).classes) == 1001


def test_cross_validation_equals_separate_fits(spark, sf001):
    manifest = read_table(spark, sf001, "manifest")
    got = cross_validate_pruning(spark, sf001).collect()
    alphas = [r.ccp_alpha for r in got]
    path = training.limited_pruning_path(spark, sf001).collect()
    assert alphas == [r.ccp_alpha for r in path]
    scores = fold_accuracies(*fold_tables(manifest, 5), alphas)
    for fold in range(5):
        known = training.learn_encoding(manifest.where(f"passenger_id % 5 != {fold}"))
        model = training.fit_on(training.training_matrix(manifest.where(f"passenger_id % 5 != {fold}"), known))
        test = training.training_matrix(manifest.where(f"passenger_id % 5 = {fold}"), known).withColumnRenamed("sex_code", "sex")
        sweep = pruning.alpha_sweep(model, alphas, test, "label").collect()
        assert [s[fold] for s in scores] == pytest.approx([r.test_accuracy for r in sweep], abs=1e-12)
    for row, found in zip(got, scores, strict=True):
        centre = sum(found) / 5
        assert row.mean_accuracy == pytest.approx(centre)
        assert row.std_accuracy == pytest.approx(math.sqrt(sum((x - centre) ** 2 for x in found) / 4))
