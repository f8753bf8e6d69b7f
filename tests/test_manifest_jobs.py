"""Manifest jobs whose result has no single SQL statement: approximate
profiles within their error bounds, sampling laws, and training jobs checked
against each other and against direct counts."""

import math
import os

import duckdb
import pytest
from frames import duckdb_result

from shipshape.operators import rows as row_ops
from shipshape.plans import ingest, training
from shipshape.plans import manifest_profiles as mp
from shipshape.streaming.ingest import stream_load_manifest_lines
from shipshape.streaming.scoring import stream_outcome_accuracy


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    got = {r["column_name"]: r["n_unique_approx"] for r in mp.manifest_approx_distinct_counts(spark, data_dir).collect()}
    exact = duckdb_result(data_dir, mp.DISTINCT_COUNTS_SQL)
    for name, n in zip(exact["column_name"], exact["n_unique"]):
        if n == 0:
            assert got[name] == 0
        else:
            assert abs(got[name] - n) <= 0.05 * n, name


def test_approx_quartiles_within_rank_error(spark, data_dir):
    got = {r["column_name"]: r for r in mp.manifest_approx_describe_numeric(spark, data_dir).collect()}
    con = duckdb.connect()
    for name, r in got.items():
        values = [
            v[0]
            for v in con.execute(
                f"SELECT CAST({name} AS DOUBLE) FROM read_parquet('{data_dir}/manifest.parquet') "
                f"WHERE {name} IS NOT NULL AND NOT isnan(CAST({name} AS DOUBLE)) ORDER BY 1"
            ).fetchall()
        ]
        n = len(values)
        assert r["count"] == n
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = min(max(math.floor((n - 1) * q - 0.01 * n), 0), n - 1)
            hi = min(max(math.ceil((n - 1) * q + 0.01 * n), 0), n - 1)
            assert values[lo] <= r[key] <= values[hi], (name, key)


def test_top_voyages_laws(spark, data_dir):
    got = mp.top_voyages(spark, data_dir).collect()
    truth = duckdb_result(data_dir, "SELECT voyage_id, count(*) AS c FROM manifest GROUP BY 1 ORDER BY c DESC")
    n = int(truth["c"].sum())
    true_count = dict(zip(truth["voyage_id"], truth["c"]))
    assert len(got) == min(10, len(truth))
    assert [r["est_count"] for r in got] == sorted((r["est_count"] for r in got), reverse=True)
    for r in got:
        assert abs(r["est_count"] - true_count[r["voyage_id"]]) <= 0.001 * n
    heavy = {v for v, c in true_count.items() if c >= 0.01 * n}
    assert heavy <= {r["voyage_id"] for r in got}


def test_sample_laws(spark, data_dir):
    from pyspark.sql import functions as F

    drawn = mp.manifest_sample(spark, data_dir).collect()
    assert len(drawn) == 5
    table = spark.read.parquet(f"{data_dir}/manifest.parquet")
    pool = [tuple(r) for r in table.collect()]
    for r in drawn:
        assert pool.count(tuple(r)) >= drawn.count(r)
    ided = table.select(
        "*", F.lit("manifest.parquet").alias("f"), F.col("_metadata.row_index").alias("i")
    )
    once = row_ops.sample_rows(ided, 5, 42, row_id=["f", "i"]).drop("f", "i").collect()
    again = row_ops.sample_rows(ided.repartition(7), 5, 42, row_id=["f", "i"]).drop("f", "i").collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, again), key=repr)
    by_content = row_ops.sample_rows(table.repartition(7), 5, 42).collect()
    assert sorted(map(tuple, by_content), key=repr) == sorted(map(tuple, drawn), key=repr)
    with pytest.raises(ValueError):
        row_ops.sample_rows(table, table.count() + 1, 42)


def test_sample_without_row_ids_draws_copies_fairly(spark):
    # Made-up table: one row repeated 90 times and ten single rows.
    df = spark.createDataFrame([(0,)] * 90 + [(i,) for i in range(1, 11)], "v int")
    hits = 0
    for seed in range(40):
        got = [r[0] for r in row_ops.sample_rows(df, 5, seed).collect()]
        assert len(got) == 5
        hits += got.count(0)
    # 90 of 100 rows are the repeated one: about 4.5 of every 5 draws.
    assert 150 <= hits <= 200


def test_prepare_and_train_is_consistent(spark, data_dir):
    r = training.prepare_and_train(spark, data_dir).collect()[0]
    model = training.fit_limited_tree(spark, data_dir).collect()
    leaves = [n for n in model if n["is_leaf"]]
    assert r["node_count"] == len(model) <= 15 and len(leaves) <= 8
    assert r["n_rows"] == sum(n["n_samples"] for n in leaves)
    assert r["n_correct"] == sum(max(n["count_0"], n["count_1"]) for n in leaves)
    assert r["accuracy"] == r["n_correct"] / r["n_rows"]
    want = duckdb_result(data_dir, "SELECT avg(CASE WHEN NOT isnan(age) THEN age END) AS a FROM manifest")["a"][0]
    assert r["age_fill"] == pytest.approx(want, rel=1e-12)
    assert r["embarked_fill"] == duckdb_result(data_dir, mp.PORT_MODE_SQL)["mode"][0]


def test_tree_report_matches_the_node_table(spark, data_dir):
    nodes = {n["node_path"]: n for n in training.fit_limited_tree(spark, data_dir).collect()}
    report = training.limited_tree_report(spark, data_dir).collect()
    assert len(report) == 2 * len(nodes)
    for r in report:
        n = nodes[r["node_path"]]
        assert r["n_samples"] == n["n_samples"] and r["gini"] == n["gini"]
        assert r["class_count"] == (n["count_0"] if r["class_name"] == "Not Survived" else n["count_1"])
        assert r["majority_class"] == ("Survived" if n["prediction"] == 1 else "Not Survived")


def test_holdout_accuracy_counts_directly(spark, data_dir):
    preds = training.holdout_predictions(spark, data_dir).toPandas()
    outcomes = duckdb_result(data_dir, "SELECT DISTINCT passenger_id, survived FROM holdout_outcomes")
    joined = preds.merge(outcomes, on="passenger_id")
    r = training.holdout_accuracy(spark, data_dir).collect()[0]
    assert r["n_rows"] == len(joined)
    assert r["n_correct"] == int((joined["prediction"] == joined["survived"]).sum())


def test_study_and_choice(spark, data_dir):
    study = training.holdout_evaluation(spark, data_dir).collect()
    path = training.limited_pruning_path(spark, data_dir).collect()
    assert [r["ccp_alpha"] for r in study] == [r["ccp_alpha"] for r in path]
    assert [r["node_count"] for r in study] == sorted((r["node_count"] for r in study), reverse=True)
    assert [r["impurity"] for r in path] == sorted(r["impurity"] for r in path)
    best = training.choose_alpha(spark, data_dir).collect()[0]
    top = max(r["test_accuracy"] for r in study)
    assert best["test_accuracy"] == top
    assert best["ccp_alpha"] == max(r["ccp_alpha"] for r in study if r["test_accuracy"] == top)


def test_load_counts_add_up(spark, data_dir, tmp_path):
    out = str(tmp_path / "load")
    first = ingest.load_lines(spark.read.parquet(f"{data_dir}/manifest_lines.parquet"), out).collect()
    again = ingest.load_lines(spark.read.parquet(f"{data_dir}/manifest_lines.parquet"), out).collect()
    assert first == again
    assert all(r["n_loaded"] + r["n_quarantined"] == r["n_records"] for r in first)
    assert ingest.loaded_table(spark, out, "records").count() == sum(r["n_loaded"] for r in first)
    types = {r["column_name"]: r["dtype"] for r in ingest.infer_manifest_schema(spark, data_dir).collect()}
    assert types["PassengerId"] == "bigint" and types["Age"] == "double" and types["Name"] == "string"


def test_sample_does_not_depend_on_the_files(spark, data_dir, tmp_path):
    table = spark.read.parquet(f"{data_dir}/manifest.parquet").limit(400).cache()
    draws = []
    for parts in (1, 4):
        table.repartition(parts).write.parquet(f"{tmp_path}/{parts}/manifest.parquet")
        draws.append(sorted(map(str, mp.manifest_sample(spark, f"{tmp_path}/{parts}").collect())))
    assert draws[0] == draws[1] and len(draws[0]) == 5


def test_streams_end_like_the_batch_jobs(spark, data_dir, tmp_path):
    batch = training.holdout_accuracy(spark, data_dir).first().asDict()
    stream = stream_outcome_accuracy(spark, data_dir).first().asDict()
    shared = batch.keys() & stream.keys()
    assert "accuracy" in shared and {k: batch[k] for k in shared} == {k: stream[k] for k in shared}
    ingest.load_manifest(spark, data_dir, str(tmp_path))
    loaded = ingest.loaded_table(spark, str(tmp_path), "records")
    streamed = stream_load_manifest_lines(spark, data_dir).select(loaded.columns)
    assert loaded.count() == streamed.count() > 0
    assert loaded.exceptAll(streamed).isEmpty()


def test_pruned_trees_are_parts_of_the_full_one(spark, data_dir):
    full = training.fit_full_tree(spark, data_dir)
    assert sorted(map(str, training.fit_pruned_tree(spark, data_dir, 0.0).collect())) == sorted(map(str, full.collect()))
    study = training.pruning_study(spark, data_dir).orderBy("step").collect()
    for r in (study[0], study[-1]):
        assert training.fit_pruned_tree(spark, data_dir, r["ccp_alpha"]).count() == r["node_count"] <= full.count()
    assert [r["node_count"] for r in study] == sorted((r["node_count"] for r in study), reverse=True)


def test_importance_is_shared_out_whole(spark, data_dir):
    shares = training.limited_tree_importance(spark, data_dir).collect()
    assert math.isclose(sum(r["importance"] for r in shares), 1.0)


def test_csv_reader_keeps_the_lines_that_the_loader_keeps(spark, data_dir):
    read = ingest.read_manifest_csv(spark, data_dir)
    assert read.count() == ingest.load_manifest(spark, data_dir).groupBy().sum("n_loaded").first()[0]
