"""Minimal cost-complexity pruning of fitted trees.

For a branch t of the current tree, with leaves below it T_t, the effective
alpha is (R(t) - sum R(T_t)) / (|T_t| - 1), R(t) = (n_t / N) gini(t). Weakest
link pruning turns the branch of smallest effective alpha into a leaf (ties:
the node first in preorder, parent before children and L before R),
recomputes, and repeats. All of it is exact rational arithmetic on the node
counts of the model, so an alpha that sits exactly on a pruning boundary is
recognised as such.

Pruned trees are nested subtrees of the tree they start from, so one grown
tree serves every alpha; scoring a table under many alphas routes it once to
the full tree's leaves and maps each leaf to its pruned ancestor.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.tree import TreeModel, leaf_class_counts

# A caller's alpha within this relative distance of an effective alpha
# prunes that branch.
ALPHA_TOLERANCE = 1e-12


class _Pruner:
    """Weakest-link pruning with per-branch leaf sums kept up to date."""

    def __init__(self, model: TreeModel):
        self.model = model
        self.N = model.n_train
        self.expanded = {p for p, n in model.nodes.items() if n.expanded}
        self.leaf_risk: dict[str, Fraction] = {}
        self.leaf_count: dict[str, int] = {}
        for path in sorted(model.nodes, key=len, reverse=True):
            if path in self.expanded:
                self.leaf_risk[path] = self.leaf_risk[path + "L"] + self.leaf_risk[path + "R"]
                self.leaf_count[path] = self.leaf_count[path + "L"] + self.leaf_count[path + "R"]
            else:
                self.leaf_risk[path] = model.risk(path)
                self.leaf_count[path] = 1
        self.version = {p: 0 for p in self.expanded}
        self.heap = []
        for p in self.expanded:
            self._push(p)

    def alpha(self, path: str) -> Fraction:
        """Effective alpha of a branch (risks are N times R, so divide by N)."""
        return (self.model.risk(path) - self.leaf_risk[path]) / (self.leaf_count[path] - 1) / self.N

    def _push(self, path: str) -> None:
        heapq.heappush(self.heap, (self.alpha(path), path, self.version[path]))

    def weakest(self):
        while self.heap:
            a, path, ver = self.heap[0]
            if path in self.expanded and self.version[path] == ver:
                return a, path
            heapq.heappop(self.heap)
        return None

    def impurity(self) -> Fraction:
        return self.leaf_risk[""] / self.N

    def collapse(self, path: str) -> None:
        below = [path]
        while below:
            p = below.pop()
            if p in self.expanded:
                self.expanded.discard(p)
                below += [p + "L", p + "R"]
        d_risk = self.model.risk(path) - self.leaf_risk[path]
        d_count = 1 - self.leaf_count[path]
        self.leaf_risk[path] = self.model.risk(path)
        self.leaf_count[path] = 1
        for i in range(len(path)):
            anc = path[:i]
            self.leaf_risk[anc] += d_risk
            self.leaf_count[anc] += d_count
            self.version[anc] += 1
            self._push(anc)

    def pruned_model(self) -> TreeModel:
        collapsed = {p for p, n in self.model.nodes.items() if n.expanded and p not in self.expanded}
        return self.model.copy_pruned(collapsed)


def pruning_path_steps(model: TreeModel) -> list[tuple[int, Fraction, Fraction]]:
    """(step, alpha, impurity) from the full tree (alpha 0) to the root."""
    pr = _Pruner(model)
    steps = [(0, Fraction(0), pr.impurity())]
    while True:
        w = pr.weakest()
        if w is None:
            return steps
        a, path = w
        pr.collapse(path)
        steps.append((len(steps), a, pr.impurity()))


def pruning_path(model: TreeModel, spark) -> DataFrame:
    """step, ccp_alpha and the total leaf impurity after each step."""
    rows = [(s, float(a), float(i)) for s, a, i in pruning_path_steps(model)]
    return spark.createDataFrame(rows, "step bigint, ccp_alpha double, impurity double")


def fit_pruning_path(df: DataFrame, features: Sequence[str], label: str, **limits) -> DataFrame:
    """Fit a tree under ``limits`` and return its pruning path."""
    from shipshape.operators.tree import fit_tree

    return pruning_path(fit_tree(df, features, label, **limits), df.sparkSession)


def prune_at(model: TreeModel, alphas: Sequence[float]) -> list[TreeModel]:
    """The model pruned at each alpha: weakest links collapse while their
    effective alpha is at most the given one. One descent serves all alphas."""
    pruner, pruned = _Pruner(model), {}
    for ccp_alpha in sorted(set(alphas)):
        if ccp_alpha <= 0:
            pruned[ccp_alpha] = model
            continue
        limit = Fraction(ccp_alpha) * (1 + Fraction(ALPHA_TOLERANCE))
        while (weakest := pruner.weakest()) and weakest[0] <= limit:
            pruner.collapse(weakest[1])
        pruned[ccp_alpha] = pruner.pruned_model()
    return [pruned[a] for a in alphas]


def prune(model: TreeModel, ccp_alpha: float) -> TreeModel:
    """Collapse weakest links while their effective alpha is <= ccp_alpha."""
    return prune_at(model, [ccp_alpha])[0]


def fit_pruned_tree(
    df: DataFrame, features: Sequence[str], label: str, ccp_alpha: float, **limits
) -> TreeModel:
    """Grow a tree (no limits unless given) and prune it at ``ccp_alpha``."""
    from shipshape.operators.tree import fit_tree

    return prune(fit_tree(df, features, label, **limits), ccp_alpha)


def leaf_above(pruned: TreeModel, leaf: str) -> str:
    """The leaf of a pruned tree that holds a leaf of the tree before."""
    for i in range(len(leaf) + 1):
        p = leaf[:i]
        if pruned.is_leaf(p):
            return p
    return leaf


def alpha_sweep(
    model: TreeModel,
    alphas: Sequence[float],
    test: DataFrame | None = None,
    test_label: str | None = None,
    test_features: Sequence[Column] | None = None,
    test_weight: str | None = None,
) -> DataFrame:
    """step, ccp_alpha, node_count, train_accuracy and test_accuracy of the
    model pruned at each alpha.

    Training accuracy comes from the class counts in the node table, which are
    the training rows. With ``test`` the rows are routed once to the full
    tree's leaves and counted per (leaf, label); a broadcast table maps each
    (step, leaf) to the prediction of its pruned ancestor, and one grouped
    aggregation gives every step's score. Without it, test_accuracy repeats
    train_accuracy.
    """
    spark = None
    pruned = prune_at(model, alphas)
    full_leaves = model.leaves()
    rows = []
    mapping = []
    for step, (a, pm) in enumerate(zip(alphas, pruned)):
        correct = 0
        for leaf in pm.leaves():
            correct += max(pm.nodes[leaf].counts)
        rows.append((step, float(a), pm.node_count(), correct / model.n_train))
        for leaf in full_leaves:
            mapping.append((step, leaf, pm.prediction(leaf_above(pm, leaf))))
    if test is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return spark.createDataFrame(
            [(s, a, n, t, t) for s, a, n, t in rows],
            "step bigint, ccp_alpha double, node_count bigint, train_accuracy double, test_accuracy double",
        )
    spark = test.sparkSession
    counts = leaf_class_counts(model, test, test_label, test_features, test_weight)
    # One row per (step, leaf of the full tree): bounded by the model's size.
    maps = spark.createDataFrame(mapping, "step bigint, leaf string, prediction bigint")
    scores = (
        counts.join(F.broadcast(maps), "leaf")
        .groupBy("step")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(F.lit(0))).alias("n_correct"),
        )
    )
    base = spark.createDataFrame(
        rows, "step bigint, ccp_alpha double, node_count bigint, train_accuracy double"
    )
    return (
        base.join(F.broadcast(scores), "step", "left")
        .select(
            "step",
            "ccp_alpha",
            "node_count",
            "train_accuracy",
            F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("test_accuracy"),
        )
        .orderBy("step")
    )
