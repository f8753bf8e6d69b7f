"""Table operators on ten hand-made rows with gaps, NA spellings, a quoted
cabin, an age on the last bin edge and a tie for the commonest port."""

import math

import pytest
from pyspark.sql import functions as F

from shipshape.operators import clean, correlation, profile, rates
from shipshape.sources.csv import read_csv

# Made-up passenger rows for the test.
EDGE_CSV = '''row_id,survived,pclass,sex,age,sibsp,parch,fare,cabin,embarked
0,0,3,male,20,1,0,8,,S
1,1,1,female,40,1,0,70,"A1, ""aft""",C
2,1,3,female,NA,0,0,8,,S
3,1,1,female,10,1,0,50,B2,C
4,0,3,male,,0,0,9,,Q
5,1,1,male,80,0,0,30,B2,
6,1,2,male,0,2,0,20,null,S
7,0,2,,29.5,0,0,13,,C
8,,3,male,20,0,0,7,,N/A
9,0,3,female,9.5,3,0,25,,Q
'''


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "edge.csv"
    path.write_text(EDGE_CSV)
    return read_csv(spark, str(path)).repartition(3)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_read_csv_types_and_tokens(edge):
    types = dict(edge.dtypes)
    assert types["age"] == "double"
    assert types["row_id"] == "bigint"
    assert types["sex"] == "string"
    rows = {r["row_id"]: r for r in edge.collect()}
    assert rows[1]["cabin"] == 'A1, "aft"'
    assert rows[2]["age"] is None
    assert rows[6]["cabin"] is None
    assert rows[8]["embarked"] is None


def test_describe_age(edge):
    d = as_dict(profile.describe_numeric(edge, ["age"]), "column_name")["age"]
    assert d["count"] == 8
    assert d["mean"] == pytest.approx(26.125)
    assert d["std"] == pytest.approx(25.072395, abs=1e-6)
    assert (d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == pytest.approx((0, 9.875, 20, 32.125, 80))


def test_missing_values(edge):
    m = as_dict(profile.missing_values(edge), "column_name")
    expected = {"survived": 1, "sex": 1, "age": 2, "cabin": 7, "embarked": 2}
    for c in edge.columns:
        assert m[c]["missing_count"] == expected.get(c, 0)
    assert m["cabin"]["missing_rate"] == 0.7


def test_distinct_counts_in_column_order(edge):
    got = [r["n_unique"] for r in profile.distinct_counts(edge).collect()]
    assert got == [10, 2, 3, 2, 7, 4, 1, 9, 2, 3]


@pytest.mark.parametrize("counts", [profile.distinct_counts, profile.incomplete_columns])
def test_distinct_counts_copy_no_row_for_each_column(edge, counts):
    assert "Expand" not in counts(edge)._jdf.queryExecution().toString()


def test_distinct_values_in_first_seen_order(edge):
    got = [r["value"] for r in profile.distinct_values(edge, "embarked", ["row_id"]).collect()]
    assert got == ["S", "C", "Q", None]


def test_mode_tie_goes_to_smallest(edge):
    assert profile.column_mode(edge, "embarked").collect()[0]["mode"] == "C"
    filled = clean.impute_mode(edge, "embarked")
    assert {r["row_id"]: r["embarked"] for r in filled.collect()}[5] == "C"


def test_rate_by_group(edge):
    got = {(r["sex"], r["pclass"]): (r["total"], r["positives"], r["rate"]) for r in rates.rate_by_group(edge, ["sex", "pclass"], "survived").collect()}
    assert got == {
        ("female", 1): (2, 2, 1.0),
        ("female", 3): (2, 1, 0.5),
        ("male", 1): (1, 1, 1.0),
        ("male", 2): (1, 1, 1.0),
        ("male", 3): (2, 0, 0.0),
    }


def test_rate_by_bin_keeps_empty_bins_and_drops_last_edge(edge):
    got = [(r["bin_label"], r["total"], r["positives"], r["rate"]) for r in rates.rate_by_bin(edge, "age", list(range(0, 90, 10)), "survived").collect()]
    assert got == [
        ("0-10", 2, 1, 0.5),
        ("10-20", 1, 1, 1.0),
        ("20-30", 2, 0, 0.0),
        ("30-40", 0, 0, None),
        ("40-50", 1, 1, 1.0),
        ("50-60", 0, 0, None),
        ("60-70", 0, 0, None),
        ("70-80", 0, 0, None),
    ]


def test_correlation_pairs_and_constants(edge):
    cols = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
    m = as_dict(correlation.correlation_matrix(edge, cols), "column_name")
    assert m["survived"]["age"] == 0.2545
    assert m["age"]["fare"] == 0.2058
    assert m["pclass"]["fare"] == -0.8095
    assert all(m[c]["parch"] is None for c in cols)
    assert all(m["parch"][c] is None for c in cols)
    assert m["age"]["survived"] == m["survived"]["age"]


def test_impute_mean_and_encode(edge):
    filled = {r["row_id"]: r["age"] for r in clean.impute_mean(edge, "age").collect()}
    assert filled[2] == pytest.approx(26.125) and filled[4] == pytest.approx(26.125)
    levels = clean.category_levels(edge, "sex")
    assert [(r["code"], r["level"]) for r in levels.collect()] == [(0, "female"), (1, "male")]
    coded = {r["row_id"]: r["sex"] for r in clean.encode_category(edge, "sex", levels).collect()}
    assert coded[0] == 1 and coded[1] == 0 and coded[7] == -1


def test_rounding_half_to_even(spark):
    from shipshape.functions import round_half_even

    df = spark.createDataFrame([(1 / 32,), (0.00015,), (0.00305,), (-1e-9,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert got == [0.0312, 0.0001, 0.0031, 0.0]
    assert math.copysign(1, got[3]) == 1


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    d = profile.describe_numeric(df).collect()[0]
    assert (d["p25"], d["p50"], d["p75"]) == (1.75, 2.5, 4.75)


def test_nan_and_null_are_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    d = profile.describe_numeric(df).collect()[0]
    assert d["count"] == 1 and d["mean"] == 1.0 and d["std"] is None


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 7.0), (4.0, 8.0)], "a double, b double")
    m = as_dict(correlation.correlation_matrix(df, ["a", "b"]), "column_name")
    assert m["a"]["b"] == 0.9843


def test_integer_mean_fill_is_double(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x bigint")
    assert [r[0] for r in clean.impute_mean(df, "x").collect()] == [1.0, 2.0, 1.5]


def test_integer_levels_sort_as_numbers(spark):
    df = spark.createDataFrame([(10,), (9,), (100,)], "x bigint")
    levels = clean.category_levels(df, "x")
    coded = [r[0] for r in clean.encode_category(df, "x", levels).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(zip([10, 9, 100], coded)) == [(9, 0), (10, 1), (100, 2)]


def test_all_missing_fill_keeps_rows(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    assert [r[0] for r in clean.impute_mode(df, "x").collect()] == [None, None]


def test_empty_table_profiles(spark):
    df = spark.createDataFrame([], "x double, s string")
    m = profile.missing_values(df).collect()
    assert [(r["missing_count"], r["missing_rate"]) for r in m] == [(0, None), (0, None)]
    d = profile.describe_all(df).collect()
    assert [r["count"] for r in d] == [0, 0]
    assert d[0]["mean"] is None and d[1]["top"] is None


def test_levels_span_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("string").alias("v")).repartition(7)
    levels = clean.category_levels(df, "v").collect()
    assert [r["code"] for r in levels] == list(range(997))
    assert [r["level"] for r in levels] == sorted(str(i) for i in range(997))


def test_describe_all_text_top_and_timestamps(spark):
    import datetime

    ts = datetime.datetime(2024, 5, 2, 10, 0, 0, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame(
        [("b", ts), ("a", ts), ("b", ts + datetime.timedelta(microseconds=5)), ("a", None)],
        "s string, t timestamp",
    )
    d = as_dict(profile.describe_all(df), "column_name")
    assert (d["s"]["count"], d["s"]["n_unique"], d["s"]["top"], d["s"]["freq"]) == (4, 2, "a", 2)
    assert (d["t"]["count"], d["t"]["n_unique"], d["t"]["top"], d["t"]["freq"]) == (3, 2, "2024-05-02 10:00:00", 2)


@pytest.mark.parametrize("accuracy", [10_000, 100, 5])
def test_exact_quartiles_at_any_sketch_accuracy(spark, accuracy):
    import random

    from shipshape.operators.quantiles import group_quantiles

    rnd = random.Random(5)
    groups = {
        "many": [float(rnd.randint(0, 2000)) for _ in range(6000)] + [7.0] * 1500,
        "unique": [rnd.uniform(-1, 1) for _ in range(3000)],
        "flags": [float(i % 3 == 0) for i in range(3000)],
        **{f"n{n}": [float(rnd.randint(0, 9)) for _ in range(n)] for n in range(1, 12)},
    }
    rows = [(g, x) for g, xs in groups.items() for x in [*xs, None, float("nan")]]
    qs = (0.25, 0.5, 0.75, 0.01, 0.0, 1.0)
    df = spark.createDataFrame([*rows, ("none", None)], "g string, x double").repartition(4)
    got = {(r["g"], r["qi"]): r["value"] for r in group_quantiles(df, qs, accuracy).collect()}
    assert len(got) == len(groups) * len(qs)
    for g, xs in groups.items():
        ordered = sorted(xs)
        for qi, q in enumerate(qs):
            pos = (len(xs) - 1) * q
            lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
            assert got[(g, qi)] == pytest.approx(lo + (hi - lo) * (pos - math.floor(pos))), (g, q)


def test_a_flag_column_takes_no_more_passes_than_a_unique_one(spark, monkeypatch):
    from shipshape.operators import quantiles

    passes = []
    plain = quantiles._brackets
    monkeypatch.setattr(quantiles, "_brackets", lambda *a: passes.append(1) or plain(*a))
    df = spark.range(5000).selectExpr("id % 2 AS flag", "id AS key")
    assert quantiles.exact_quantiles(df, ["flag"], (0.5,)) == {(0, 0): 0.5}
    assert quantiles.exact_quantiles(df, ["key"], (0.5,)) == {(0, 0): 2499.5}
    assert len(passes) == 2


def test_values_outside_the_brackets_create_no_rows(spark):
    from shipshape.operators import quantiles

    values = spark.range(20_000).selectExpr("id % 2 AS g", "CAST(id AS double) AS x")
    brackets = quantiles._brackets(values, (0.25, 0.5, 0.75), 0.001, 10_000)
    counts = quantiles._count_by_zone(values, brackets, 3, True).collect()
    assert sum(r["c"] for r in counts) == 20_000  # each value counts once
    outside = [r for r in counts if r["value"] is None]
    assert len(outside) == 2 * 4 and len(counts) < 200


def test_read_csv_with_schema_and_row_ids(spark, tmp_path):
    folder = tmp_path / "many"
    folder.mkdir()
    # Made-up rows in two files.
    (folder / "a.csv").write_text("k,v\n" + "".join(f"{i},x{i}\n" for i in range(5)))
    (folder / "b.csv").write_text("k,v\n" + "".join(f"{i},y{i}\n" for i in range(5, 9)))
    df = read_csv(spark, str(folder), schema="k bigint, v string", row_id="row_id")
    got = [(r["row_id"], r["k"], r["v"]) for r in df.orderBy("row_id").collect()]
    assert got == [(i, i, ("x" if i < 5 else "y") + str(i)) for i in range(9)]


def test_column_projections(edge):
    from shipshape.operators.columns import drop_columns, round_columns, select_columns

    picked = select_columns(edge, ["fare", "row_id"], rename={"fare": "price"})
    assert picked.columns == ["price", "row_id"]
    assert drop_columns(edge, ["cabin"]).columns == [c for c in edge.columns if c != "cabin"]
    with pytest.raises(KeyError):
        drop_columns(edge, ["no_such_column"])
    rounded = round_columns(edge.select((F.col("fare") / 3).alias("x")), ["x"], 2)
    assert sorted(r["x"] for r in rounded.collect())[:3] == [2.33, 2.67, 2.67]


def test_bin_column_labels_and_edges(spark):
    from shipshape.operators.rates import bin_column

    df = spark.createDataFrame([(0.0,), (9.99,), (10.0,), (80.0,), (-1.0,), (float("nan"),), (None,)], "age double")
    got = [(r["bin_index"], r["bin_label"]) for r in bin_column(df, "age", [0, 10, 80]).collect()]
    assert got == [(0, "0-10"), (0, "0-10"), (1, "10-80"), (None, None), (None, None), (None, None), (None, None)]
