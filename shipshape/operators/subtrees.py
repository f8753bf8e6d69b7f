"""Growing the lower part of a classification tree, one whole node to a task.

Near its leaves a tree has many nodes with few distinct rows each. One search
over the cluster per level would cost far more than the work in it, so each
such node is grown to its end in one task, by the same rules.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa

SUBTREE_SCHEMA = "path string, counts array<long>, feature int, threshold double, `left` array<long>, left_rows long"


def subtree_grower(k: int, n_classes: int, max_depth: int | None, min_samples_leaf: int) -> Callable[[pa.Table], pa.Table]:
    """A function that grows the node whose weighted rows it is given.

    The rows hold ``node``, features ``f0`` to ``f<k-1>``, class index ``yk``
    and multiplicity ``w``. It returns every node from there on, with its best
    split if it has one.
    """
    # The functions are nested so that executors need no more than numpy and pyarrow.

    def best_split(x: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> tuple | None:
        found = []
        for f in range(k):
            order = np.argsort(x[:, f], kind="stable")
            values, running = x[order, f], np.cumsum(classes[order], axis=0)
            cut = np.flatnonzero(values[1:] > values[:-1])
            left = running[cut]
            n_left, n_right = left.sum(1), (counts - left).sum(1)
            allowed = (n_left >= min_samples_leaf) & (n_right >= min_samples_leaf)
            cut, left, n_left, n_right = cut[allowed], left[allowed], n_left[allowed], n_right[allowed]
            score = (left.astype(float) ** 2).sum(1) / n_left + ((counts - left).astype(float) ** 2).sum(1) / n_right
            found.append((f, values, cut, left, score))
        top = max((s.max() for *_, s in found if len(s)), default=None)
        best = None
        for f, values, cut, left, score in found:
            # Rounding can't part equal scores: those near the top are compared exactly.
            for i in np.flatnonzero(score >= top * (1 - 1e-11)) if len(score) else ():
                a, b = left[i].tolist(), (counts - left[i]).tolist()
                exact = Fraction(sum(c * c for c in a), sum(a)) + Fraction(sum(c * c for c in b), sum(b))
                low, high = float(values[cut[i]]), float(values[cut[i] + 1])
                middle = low / 2 + high / 2
                threshold = middle if middle < high else low
                if best is None or (exact, -f, -threshold) > best[0]:
                    best = (exact, -f, -threshold), f, threshold, a, int(cut[i]) + 1
        return best and best[1:]

    def grow(table: pa.Table) -> pa.Table:
        x = np.stack([table[f"f{i}"].to_numpy() for i in range(k)], axis=1)
        classes = np.zeros((len(x), n_classes), np.int64)
        classes[np.arange(len(x)), table["yk"].to_numpy()] = table["w"].to_numpy()
        found, todo = [], [(table["node"][0].as_py(), np.arange(len(x)))]
        while todo:
            path, rows = todo.pop()
            counts = classes[rows].sum(0)
            open_ended = max_depth is None or len(path) < max_depth
            split = None
            if open_ended and (counts > 0).sum() > 1 and counts.sum() >= 2 * min_samples_leaf:
                split = best_split(x[rows], classes[rows], counts)
            found.append((path, counts.tolist(), *(split or (None,) * 4)))
            if split:
                goes_left = x[rows, split[0]] <= split[1]
                todo += [(path + "L", rows[goes_left]), (path + "R", rows[~goes_left])]
        kinds = (pa.string(), pa.list_(pa.int64()), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.int64())
        names = ("path", "counts", "feature", "threshold", "left", "left_rows")
        return pa.table({n: pa.array(c, kind) for n, c, kind in zip(names, zip(*found), kinds)})

    return grow
