"""Trees against hand-worked cases and a brute-force exact fit kept here."""

import random
import time
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shipshape.operators import pruning, tree

# Cells of (age, sex, rows of class 0, rows of class 1), expanded to 70 rows.
CELLS = [(10, 0, 1, 5), (30, 0, 2, 10), (50, 0, 4, 6), (10, 1, 2, 6), (30, 1, 18, 2), (50, 1, 9, 1), (70, 1, 1, 3)]


def cell_rows():
    rows = []
    for age, sex, n0, n1 in CELLS:
        rows += [(float(age), sex, 0)] * n0 + [(float(age), sex, 1)] * n1
    return rows


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame(cell_rows(), "age double, sex int, label int").repartition(4)


def test_limited_tree_node_for_node(cells):
    m = tree.fit_tree(cells, ["age", "sex"], "label", max_depth=4, min_samples_leaf=5, max_leaf_nodes=8)
    got = {p: (n.counts, None if not n.expanded else (m.features[n.split.feature], n.split.threshold)) for p, n in m.nodes.items()}
    assert got == {
        "": ((37, 33), ("sex", 0.5)),
        "L": ((7, 21), ("age", 40.0)),
        "R": ((30, 12), ("age", 20.0)),
        "LL": ((3, 15), ("age", 20.0)),
        "LR": ((4, 6), None),
        "RL": ((2, 6), None),
        "RR": ((28, 6), ("age", 40.0)),
        "LLL": ((1, 5), None),
        "LLR": ((2, 10), None),
        "RRL": ((18, 2), None),
        "RRR": ((10, 4), None),
    }
    acc = tree.accuracy(m, cells, "label").collect()[0]
    assert (acc["n_rows"], acc["n_correct"]) == (70, 55)


def test_pruning_path_and_sweep(cells):
    m = tree.fit_tree(cells, ["age", "sex"], "label", max_depth=4, min_samples_leaf=5, max_leaf_nodes=8)
    steps = pruning.pruning_path_steps(m)
    assert [(a, i) for _, a, i in steps] == [
        (0, Fraction(387, 1225)),
        (0, Fraction(387, 1225)),
        (Fraction(169, 20825), Fraction(964, 2975)),
        (Fraction(1, 100), Fraction(159, 476)),
        (Fraction(507, 8330), Fraction(387, 980)),
        (Fraction(507, 4900), Fraction(1221, 2450)),
    ]
    full = tree.fit_tree(cells, ["age", "sex"], "label")
    sweep = pruning.alpha_sweep(full, [float(a) for _, a, _ in steps], cells, "label").collect()
    assert [r["node_count"] for r in sweep] == [13, 13, 9, 7, 3, 1]
    assert [round(r["train_accuracy"] * 70) for r in sweep] == [57, 57, 57, 57, 51, 37]
    assert [round(r["test_accuracy"] * 70) for r in sweep] == [57, 57, 57, 57, 51, 37]


def test_xor_needs_a_zero_gain_split(spark):
    xor = spark.createDataFrame([(0.0, 0.0, 0), (0.0, 1.0, 1), (1.0, 0.0, 1), (1.0, 1.0, 0)], "a double, b double, y int")
    m = tree.fit_tree(xor, ["a", "b"], "y")
    assert m.node_count() == 7
    assert tree.accuracy(m, xor, "y").collect()[0]["accuracy"] == 1.0


def test_missing_feature_is_an_error(spark):
    df = spark.createDataFrame([(1.0, 0), (None, 1)], "x double, y int")
    with pytest.raises(ValueError, match="missing"):
        tree.fit_tree(df, ["x"], "y")


def test_one_feature_tree(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1), (4.0, 0)], "x double, y int")
    m = tree.fit_tree(df, ["x"], "y")
    assert m.nodes[""].split.threshold == 2.5
    assert tree.accuracy(m, df, "y").collect()[0]["n_correct"] == 4


# --- brute force -----------------------------------------------------------


def brute_fit(rows, k, max_depth=None, msl=1, max_leaves=None):
    """Exact CART by the same rules, on Python lists, for small inputs."""

    def counts(rs):
        c = [0, 0]
        for r in rs:
            c[r[-1]] += 1
        return c

    def best(rs, depth):
        c = counts(rs)
        if (max_depth is not None and depth >= max_depth) or min(c) == 0 or len(rs) < 2 * msl:
            return None
        n = len(rs)
        best_key, best_split = None, None
        for f in range(k):
            values = sorted({r[f] for r in rs})
            for lo, hi in zip(values, values[1:]):
                t = lo / 2 + hi / 2
                if t >= hi:
                    t = lo
                left = [r for r in rs if r[f] <= t]
                right = [r for r in rs if r[f] > t]
                if len(left) < msl or len(right) < msl:
                    continue
                lc, rc = counts(left), counts(right)
                score = Fraction(sum(x * x for x in lc), len(left)) + Fraction(sum(x * x for x in rc), len(right))
                key = (score, -f, -t)
                if best_key is None or key > best_key:
                    best_key, best_split = key, (f, t, left, right)
        if best_split is None:
            return None
        gain = best_key[0] - Fraction(sum(x * x for x in c), n)
        return gain, best_split

    nodes = {"": rows}
    splits = {"": best(rows, 0)}
    expanded = set()
    n_leaves = 1
    while True:
        open_ = [p for p in nodes if p not in expanded and splits[p] is not None]
        if not open_ or (max_leaves is not None and n_leaves >= max_leaves):
            break
        p = min(open_, key=lambda q: (-splits[q][0], len(q), q))
        f, t, left, right = splits[p][1]
        expanded.add(p)
        n_leaves += 1
        for side, rs in (("L", left), ("R", right)):
            nodes[p + side] = rs
            splits[p + side] = best(rs, len(p) + 1)
    return {
        p: (tuple(counts(rs)), (splits[p][1][0], splits[p][1][1]) if p in expanded else None) for p, rs in nodes.items()
    }


def random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = float(rnd.choice([1, 2, 2.5, 3, 4, 7, 9]))
        b = float(rnd.randint(-1, 2))
        y = 1 if (a > 3) ^ (b > 0) ^ (rnd.random() < 0.2) else 0
        rows.append((a, b, y))
    # Odd rows: repeats of one row and a run of identical features with both labels.
    rows += [rows[0]] * 7 + [(5.0, 5.0, 0), (5.0, 5.0, 1), (5.0, 5.0, 1)]
    return rows


@pytest.mark.parametrize("seed,task_rows", [(1, 0), (2, 12), (3, 20_000), (4, 20_000)])
@pytest.mark.parametrize("limits", [{}, {"max_depth": 3, "min_samples_leaf": 4, "max_leaf_nodes": 6}, {"max_leaf_nodes": 3}])
def test_matches_brute_force(spark, monkeypatch, seed, task_rows, limits):
    """Whether nodes are searched over the cluster, grown in one task each, or both."""
    monkeypatch.setattr(tree, "TASK_ROWS", task_rows)
    rows = random_rows(seed, 120)
    df = spark.createDataFrame(rows, "a double, b double, y int").repartition(5)
    m = tree.fit_tree(df, ["a", "b"], "y", **limits)
    got = {p: (n.counts, (n.split.feature, n.split.threshold) if n.expanded else None) for p, n in m.nodes.items()}
    want = brute_fit(
        rows, 2, limits.get("max_depth"), limits.get("min_samples_leaf", 1), limits.get("max_leaf_nodes")
    )
    assert got == want


def test_prediction_routes_agree(spark):
    rows = random_rows(7, 200)
    df = spark.createDataFrame(rows, "a double, b double, y int")
    m = tree.fit_tree(df, ["a", "b"], "y")
    by_expr = tree.predict(m, df).select("a", "b", "leaf", "prediction")
    by_join = tree._route_by_joins(m, df, [F.col("a"), F.col("b")]).select(
        "a", "b", F.col("__route.leaf").alias("leaf"), F.col("__route.prediction").alias("prediction")
    )
    assert sorted(by_expr.collect()) == sorted(by_join.collect())


def test_prune_at_exact_boundary(cells):
    full = tree.fit_tree(cells, ["age", "sex"], "label")
    # 1/100 is an effective alpha of this tree: the branch goes at exactly it.
    assert pruning.prune(full, 0.01).node_count() == 7
    assert pruning.prune(full, 0.0099).node_count() == 9
    assert pruning.prune(full, 0.0).node_count() == 13


def test_importances_add_up(cells, spark):
    full = tree.fit_tree(cells, ["age", "sex"], "label")
    rows = {r["feature"]: r for r in tree.feature_importance(full, spark).collect()}
    leaves = sum(full.nodes[p].n / full.n_train * full.gini(p) for p in full.leaves())
    assert sum(r["impurity_decrease"] for r in rows.values()) == pytest.approx(full.gini("") - leaves)
    assert sum(r["importance"] for r in rows.values()) == pytest.approx(1) and set(rows) == {"age", "sex"}
    stump = tree.feature_importance(pruning.prune(full, 1.0), spark).collect()
    assert [(r["impurity_decrease"], r["importance"]) for r in stump] == [(0, 0), (0, 0)]


def test_a_tree_of_many_leaves_is_pruned_quickly():
    nodes, depth = {}, 14
    for d in range(depth, -1, -1):
        for i in range(2**d):
            path = format(i, f"0{d}b").replace("0", "L").replace("1", "R") if d else ""
            if d == depth:
                nodes[path] = tree.Node(path, (i % 5 + 1, i % 3))
            else:
                counts = tuple(map(sum, zip(nodes[path + "L"].counts, nodes[path + "R"].counts)))
                nodes[path] = tree.Node(path, counts, tree.Split(0, float(i), ()), True, True)
    model = tree.TreeModel(["x"], [0, 1], nodes, nodes[""].n)
    start = time.monotonic()
    alphas = [0.0, 1e-7, 1e-6, 1e-5, 1.0]
    sizes = [m.node_count() for m in pruning.prune_at(model, alphas)]
    assert time.monotonic() - start < 20
    assert sizes[0] == 2 ** (depth + 1) - 1 and sizes[-1] == 1 and sizes == sorted(sizes, reverse=True)
    assert sizes[2] == pruning.prune(model, 1e-6).node_count()


def test_value_ranges_give_the_same_tree(spark, monkeypatch):
    rnd = random.Random(11)
    rows = [(float(rnd.randint(0, 300)), float(rnd.randint(0, 3)), rnd.randint(0, 1)) for _ in range(600)]
    rows += [rows[0]] * 20
    df = spark.createDataFrame(rows, "a double, b double, y int").repartition(4)
    whole = tree.fit_tree(df, ["a", "b"], "y", max_depth=6)
    monkeypatch.setattr(tree, "RANGE_BUCKETS", 8)
    monkeypatch.setattr(tree, "TASK_ROWS", 0)
    ranged = tree.fit_tree(df, ["a", "b"], "y", max_depth=6)

    def table(m):
        return {p: (n.counts, (n.split.feature, n.split.threshold) if n.expanded else None) for p, n in m.nodes.items()}

    assert table(ranged) == table(whole)
    assert table(whole) == brute_fit(rows, 2, 6)


@pytest.mark.parametrize("task_rows", [0, 20_000])
def test_equal_scores_of_billions_of_rows_tie(spark, monkeypatch, task_rows):
    """A split and its mirror image score the same, so the lower threshold wins."""
    monkeypatch.setattr(tree, "TASK_ROWS", task_rows)
    n = 1_234_567_891
    counts = [(1.0, 0, n), (1.0, 1, 3), (2.0, 0, 7 * n + 5), (2.0, 1, 5 * n), (3.0, 0, n), (3.0, 1, 3)]
    weighted = spark.createDataFrame([("", x, y, w) for x, y, w in counts], "node string, f0 double, y bigint, w bigint")
    monkeypatch.setattr(tree, "_weighted_rows", lambda *_: weighted)
    m = tree.fit_tree(weighted, ["f0"], "y", max_depth=1)
    assert m.nodes[""].split.threshold == 1.5 and m.nodes["L"].counts == (n, 3)
