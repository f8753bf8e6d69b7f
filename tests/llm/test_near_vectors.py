"""Near-duplicate vectors against comparing all pairs.

All vectors are made up for the tests.
"""

import numpy as np
import pytest

from shipshape.llm import near_vectors as near
from shipshape.llm.near_vectors import Forest, near_vectors

SCHEMA = "vec_id long, embedding array<float>, leader string, v string, copies double"


def expected(rows, cosine):
    """(vec_id, n_links, component_id, kept) from all pairs, each row by its own vector."""
    good = [i for i, (key, v) in enumerate(rows) if key is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = {i: np.float32(rows[i][1]).astype(float) for i in good}
    units = {i: u / np.linalg.norm(u / abs(u).max()) / abs(u).max() for i, u in units.items()}
    links = {i: [j for j in good if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine - 1e-12] for i in good}
    out = []
    for i, (key, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        least = key if key is None else min(rows[j][0] for j in seen)
        out.append((key, len(links.get(i, [])), least, key == least))
    return sorted(out, key=str)


def result(spark, rows, **options):
    df = spark.createDataFrame([(k, v, "x", "y", 1.0) for k, v in rows], SCHEMA).repartition(4)
    got = near_vectors(df, **options)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    return sorted(map(tuple, got.collect()), key=str)


def made_up(seed: int, n: int, dims: int, copies: int, noise: float) -> list[tuple]:
    """Scattered vectors, near copies of every tenth, and a dense group."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, dims))
    close = base[::10] + noise * rng.normal(size=base[::10].shape)
    dense = base[3] + noise * rng.normal(size=(copies, dims))
    same = np.repeat(base[5:6], copies, axis=0)
    return list(enumerate(rng.permutation(np.vstack([base, close, dense, same])).tolist()))


def test_equals_comparing_all_pairs(spark):
    rows = made_up(1, 3000, 32, 300, 0.15)
    assert result(spark, rows) == expected(rows, 0.95)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], [2.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [-1.0, 0.0]]
    odd += [[1e30, 1e30], [1e-30, 1e-30], [1.0, 1.0, 0.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(None, [1.0, 0.0]), (8, [1.0, 0.0]), (8, [0.0, 1.0]), (20, [0.01, 1.0])]
    assert result(spark, rows) == expected(rows, 0.95)


def test_no_vectors(spark):
    assert result(spark, []) == []
    assert result(spark, [(4, None)]) == [(4, 0, 4, True)]


@pytest.mark.parametrize("cosine", [0.95, 0.8])
def test_few_links_are_parted_by_every_tree(cosine):
    """Pairs at exactly the smallest cosine, in trees fitted for 20 million vectors."""
    rng = np.random.default_rng(2)
    a = rng.normal(size=(20_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    away = rng.normal(size=a.shape)
    away -= (away * a).sum(1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    forest = Forest.fit(a, 20_000_000, cosine, 8, 7)
    leaves = []
    for side in (a[:3000], b[:3000]):
        row, leaf = forest.leaves(side)
        leaves.append([set(leaf[row == i].tolist()) for i in range(3000)])
    met = [bool(x & y) for x, y in zip(*leaves, strict=True)]
    assert np.mean(met) > 0.97


def test_blocks_of_a_large_leaf(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_VECTORS", 60)
    rows = made_up(4, 300, 16, 200, 0.1)
    assert result(spark, rows) == expected(rows, 0.95)
