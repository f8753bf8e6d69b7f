"""Binary Gini classification trees grown exactly, with the row work on Spark.

Semantics (CART). A node t with n rows, n_k in class k, has
gini(t) = 1 - sum (n_k / n)^2 and risk R(t) = (n / N) gini(t), N the number
of training rows. A split sends x <= threshold left; candidate thresholds are
the midpoints between adjacent distinct values of a feature within the node
that leave at least ``min_samples_leaf`` rows on each side. The best split
maximizes the gain R(t) - R(L) - R(R), ties going to the first feature and
then the lowest threshold; a split that gains nothing is still made. A node is
a leaf when it is pure, at ``max_depth``, or has no candidate. Under
``max_leaf_nodes`` the open leaf of largest gain is split first (ties: smaller
depth, then smaller path) until the cap is reached.

On Spark:

1. The training rows are collapsed into weighted rows, one per distinct
   (features, label), by a two-phase aggregation, and cut from their lineage.
2. Each round scores every candidate of every large node being searched in
   one query: the features are unpivoted, rows are summed per (node, feature,
   value), running class counts come from windows over value ranges, and each
   node keeps its best candidate with ``max_by``. Maximizing the gain is
   maximizing sum(L_k^2)/n_L + sum(R_k^2)/n_R, which is computed from exact
   integer counts as an integer part and 42 decimals, cut off. Equal scores
   give equal digits, so the tie rule decides; different ones differ in them
   in any node of up to 6e10 rows.
3. Only one winning split per node reaches the driver. The rows are routed to
   the children with a broadcast join of that round's splits. A node with few
   distinct rows is grown to its end in one task instead.
4. Best-first growth under a leaf cap expands speculatively: each round
   searches the children of the leaves that may be split next, then replays
   the best-first choice on the driver with exact fractions, so the number of
   rounds is about the depth of the tree, not its leaf count.

The model is a node table held by the driver, as for any tree library; its
size is bounded by twice the number of distinct feature vectors, never by the
number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.functions import col, nan_to_null
from shipshape.operators.subtrees import SUBTREE_SCHEMA, subtree_grower
from shipshape.sources.tables import checkpoint_or_persist

# Above this many internal nodes, prediction routes rows with one broadcast
# join per level instead of one nested expression.
EXPRESSION_NODES = 4096
# The routed training rows are checkpointed every this many rounds.
CHECKPOINT_EVERY = 4
# Nodes with at most this many distinct (features, label) rows are grown to
# their end in one task each.
TASK_ROWS = 20_000
RANGE_BUCKETS = 256
RANGE_ACCURACY = 20_000
# Up to this many splits are looked up in a literal map instead of a join,
# and up to this many node paths are filtered with a literal set.
LITERAL_SPLITS = 64
LITERAL_NODES = 10_000
# Per-round tables with at most this many rows are broadcast.
BROADCAST_NODES = 1_000_000


@dataclass
class Split:
    feature: int
    threshold: float
    left: tuple[int, ...]
    left_rows: int = 0  # distinct (features, label) rows that go left

    def score(self, counts: tuple[int, ...]) -> Fraction:
        """sum(L_k^2)/n_L + sum(R_k^2)/n_R for a node with these class counts."""
        right = [a - b for a, b in zip(counts, self.left)]
        return sum(Fraction(sum(c * c for c in side), sum(side)) for side in (self.left, right))


@dataclass
class Node:
    path: str
    counts: tuple[int, ...]
    split: Split | None = None  # best candidate, once searched
    searched: bool = False
    expanded: bool = False
    rows: int = 0  # distinct (features, label) rows, while growing

    @property
    def depth(self) -> int:
        return len(self.path)

    @property
    def n(self) -> int:
        return sum(self.counts)

    def gain_times_n(self) -> Fraction:
        """N times the gain of the best split: score - sum n_k^2 / n."""
        return self.split.score(self.counts) - Fraction(sum(c * c for c in self.counts), self.n)


@dataclass
class TreeModel:
    """A fitted tree: features, class values and the node table by path."""

    features: list[str]
    classes: list[int]
    nodes: dict[str, Node]
    n_train: int
    params: dict = field(default_factory=dict)

    # --- structure -------------------------------------------------------
    def is_leaf(self, path: str) -> bool:
        return not self.nodes[path].expanded

    def leaves(self) -> list[str]:
        return sorted(p for p in self.nodes if self.is_leaf(p))

    def node_count(self) -> int:
        return len(self.nodes)

    def max_depth(self) -> int:
        return max(len(p) for p in self.nodes)

    def prediction(self, path: str) -> int:
        counts = self.nodes[path].counts
        best = max(counts)
        return self.classes[counts.index(best)]

    def gini(self, path: str) -> float:
        counts = self.nodes[path].counts
        n = sum(counts)
        return float(Fraction(n * n - sum(c * c for c in counts), n * n)) if n else 0.0

    def risk(self, path: str) -> Fraction:
        """N times R(t): n - sum n_k^2 / n."""
        counts = self.nodes[path].counts
        n = sum(counts)
        return Fraction(n) - Fraction(sum(c * c for c in counts), n) if n else Fraction(0)

    def copy_pruned(self, collapsed: set[str]) -> TreeModel:
        """The subtree with every node in ``collapsed`` turned into a leaf."""
        keep, below = {}, [""]
        while below:
            path = below.pop()
            node = self.nodes[path]
            stays = node.expanded and path not in collapsed
            keep[path] = Node(path, node.counts, node.split, node.searched, stays)
            if stays:
                below += [path + "L", path + "R"]
        return TreeModel(self.features, self.classes, keep, self.n_train, dict(self.params))

    # --- as a table ------------------------------------------------------
    def rows(self) -> list[tuple]:
        out = []
        for path in sorted(self.nodes):
            node = self.nodes[path]
            leaf = self.is_leaf(path)
            out.append(
                (
                    path,
                    node.depth,
                    None if leaf else self.features[node.split.feature],
                    None if leaf else float(node.split.threshold),
                    node.n,
                    *node.counts,
                    self.gini(path),
                    self.prediction(path),
                    leaf,
                )
            )
        return out

    def schema(self) -> str:
        counts = ", ".join(f"count_{c} bigint" for c in self.classes)
        return (
            "node_path string, depth int, feature string, threshold double, n_samples bigint, "
            f"{counts}, gini double, prediction bigint, is_leaf boolean"
        )

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows(), self.schema())

    # --- routing ---------------------------------------------------------
    def route_sql(self, names: Sequence[str]) -> str:
        """SQL for struct(leaf, prediction) of the leaf each row reaches; a row
        goes left when its feature, held by the column of that position in
        ``names``, is <= the node's threshold."""
        parts, todo = [], [""]
        while todo:
            path = todo.pop()
            if path[:1] in (",", ")"):
                parts.append(path)
            elif self.is_leaf(path):
                parts.append(f"named_struct('leaf', '{path}', 'prediction', {self.prediction(path)}L)")
            else:
                s = self.nodes[path].split
                parts.append(f"if({names[s.feature]} <= double('{float(s.threshold)!r}'), ")
                todo += [")", path + "R", ", ", path + "L"]
        return "".join(parts)


# ---------------------------------------------------------------------------
# fitting


def _weighted_rows(df: DataFrame, features: Sequence[str], label: str, node: Column, weight: Column) -> DataFrame:
    """One row per distinct (features, label) of each tree with its multiplicity w."""
    cols = [nan_to_null(col(f).cast("double")).alias(f"f{i}") for i, f in enumerate(features)]
    return (
        df.select(node.alias("node"), *cols, col(label).cast("bigint").alias("y"), weight.alias("w"))
        .groupBy("node", *[f"f{i}" for i in range(len(features))], "y")
        .agg(F.sum("w").alias("w"))
    )


def fit_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int | None = None,
    min_samples_leaf: int = 1,
    max_leaf_nodes: int | None = None,
    classes: Sequence[int] | None = None,
) -> TreeModel:
    """Fit a Gini tree on the numeric ``features`` to predict ``label``.

    A missing feature or label value is an error. ``classes`` fixes the class
    values (and the count columns of the node table); by default they are the
    distinct labels.
    """
    if max_leaf_nodes is not None and max_leaf_nodes < 2:
        raise ValueError("max_leaf_nodes must be at least 2")
    rows = _weighted_rows(df, features, label, F.lit(""), F.lit(1))
    models = _fit(rows, list(features), 0, max_depth, min_samples_leaf, max_leaf_nodes, classes)
    if not models:
        raise ValueError("no training rows")
    return models[""]


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    tree_col: str,
    weight: str | None = None,
    max_depth: int | None = None,
    min_samples_leaf: int = 1,
    classes: Sequence[int] | None = None,
) -> dict[int, TreeModel]:
    """Fit one tree for each value of ``tree_col``, a number from 0 to 99, all in the same rounds.

    Each equals the tree that ``fit_tree`` grows from its rows alone; a row
    stands for ``weight`` equal ones. Values without rows have no tree.
    """
    name = F.lpad(col(tree_col).cast("string"), 2, "0")
    rows = _weighted_rows(df, features, label, name, col(weight) if weight else F.lit(1))
    models = _fit(rows, list(features), 2, max_depth, min_samples_leaf, None, classes)
    return {int(name): model for name, model in models.items()}


def _fit(
    rows: DataFrame,
    features: list[str],
    stem: int,
    max_depth: int | None,
    min_samples_leaf: int,
    max_leaf_nodes: int | None,
    classes: Sequence[int] | None,
) -> dict[str, TreeModel]:
    """Grow the trees whose roots the weighted ``rows`` name in ``node``, by ``stem`` characters each."""
    if min_samples_leaf < 1:
        raise ValueError("min_samples_leaf must be at least 1")
    spark = rows.sparkSession
    rows = checkpoint_or_persist(rows)
    k = len(features)
    # One grouped aggregate per tree and label value gives the checks, the
    # classes and the roots' class counts: as many rows as the roots have counts.
    per_label = (
        rows.groupBy("node", "y")
        .agg(
            F.count_if(F.greatest(F.lit(False), *[F.col(f"f{i}").isNull() for i in range(k)])).alias("bad"),
            F.sum("w").alias("n"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .collect()
    )
    if any(r["bad"] for r in per_label) or any(r["y"] is None for r in per_label):
        raise ValueError("training rows hold a missing feature or label value")
    labels = sorted({r["y"] for r in per_label})
    classes = sorted(classes) if classes is not None else labels
    unknown = set(labels) - set(classes)
    if unknown:
        raise ValueError(f"labels outside the classes: {sorted(unknown)}")
    place = {c: i for i, c in enumerate(classes)}
    class_ix = F.create_map(*[x for c, i in place.items() for x in (F.lit(c), F.lit(i))]) if place else F.create_map()
    rows = rows.withColumn("yk", F.element_at(class_ix, F.col("y")))
    nodes: dict[str, Node] = {}
    for name in sorted({r["node"] for r in per_label}):
        counts, mine = [0] * len(classes), [r for r in per_label if r["node"] == name]
        for r in mine:
            counts[place[r["y"]]] = int(r["n"])
        nodes[name] = Node(name, tuple(counts), rows=sum(int(r["distinct_rows"]) for r in mine))
    roots = dict(nodes)
    if not roots:
        return {}
    grower = _Grower(spark, rows, k, len(classes), None if max_depth is None else max_depth + stem, min_samples_leaf, max_leaf_nodes, nodes, stem)
    grower.grow()
    grower.release()
    params = {"max_depth": max_depth, "min_samples_leaf": min_samples_leaf, "max_leaf_nodes": max_leaf_nodes}
    grown: dict[str, dict[str, Node]] = {name: {} for name in roots}
    for path, node in nodes.items():
        # Children searched ahead for a node that best-first never split are not
        # part of the tree.
        if all(nodes[path[:i]].expanded for i in range(stem, len(path))):
            node.path = path[stem:]
            grown[path[:stem]][node.path] = node
    return {name: TreeModel(features, list(classes), grown[name], root.n, params) for name, root in roots.items()}


class _Grower:
    def __init__(self, spark, rows, k, n_classes, max_depth, msl, max_leaves, nodes, stem):
        self.spark = spark
        self.rows = rows
        self.k = k
        self.n_classes = n_classes
        self.max_depth = max_depth
        self.msl = msl
        self.max_leaves = max_leaves
        self.nodes = nodes
        self.stem = stem  # characters of a path that name its tree
        self.rounds = 0
        self.garbage: list[DataFrame] = []
        self.finished: list[str] = []  # nodes grown to their end, whose rows may go

    # A node may be searched for a split only if it could be split at all.
    def splittable(self, node: Node) -> bool:
        if self.max_depth is not None and node.depth >= self.max_depth:
            return False
        if sum(1 for c in node.counts if c) <= 1:
            return False
        return node.n >= 2 * self.msl

    def order_key(self, node: Node):
        return (-node.gain_times_n(), node.depth, node.path)

    def grow(self) -> None:
        roots = list(self.nodes.values())
        live = [root for root in roots if self.splittable(root)]
        if live:
            self.search(live)
        for root in roots:
            root.searched = True
        n_leaves = 1
        while True:
            open_nodes = sorted((n for n in self.nodes.values() if self._is_open(n)), key=self.order_key)
            budget = math.inf if self.max_leaves is None else self.max_leaves - n_leaves
            if not open_nodes or budget <= 0:
                return
            # Search the children of every leaf that may be split next.
            cand = open_nodes if budget == math.inf else open_nodes[: int(budget)]
            need = [n for n in cand if n.path + "L" not in self.nodes]
            if need and budget > 1:
                children = [c for n in need for c in self.children(n)]
                live = [c for c in children if self.splittable(c)]
                self.expand_rows(need, [c.path for c in children if not self.splittable(c)])
                for c in children:
                    self.nodes[c.path] = c
                if live:
                    self.search(live)
                for c in children:
                    c.searched = True
            if self.max_leaves is None:
                # Without a leaf cap the order of growth does not matter.
                for n in cand:
                    n.expanded = True
                    n_leaves += 1
                continue
            # Replay the best-first choice while the choice's children are known.
            while True:
                open_nodes = [n for n in self.nodes.values() if self._is_open(n)]
                budget = math.inf if self.max_leaves is None else self.max_leaves - n_leaves
                if not open_nodes or budget <= 0:
                    return
                best = min(open_nodes, key=self.order_key)
                if best.path + "L" not in self.nodes:
                    if budget > 1:
                        break
                    # The last split of a capped tree: its children stay leaves.
                    for c in self.children(best):
                        c.searched = True
                        self.nodes[c.path] = c
                best.expanded = True
                n_leaves += 1

    def release(self) -> None:
        for df in [*self.garbage, self.rows]:
            df.unpersist()
        self.garbage = []

    def _is_open(self, n: Node) -> bool:
        return (not n.expanded) and n.searched and n.split is not None and self._reachable(n)

    def _reachable(self, n: Node) -> bool:
        # A node belongs to the tree when every proper ancestor is expanded.
        p = n.path
        return all(self.nodes[p[:i]].expanded for i in range(self.stem, len(p)))

    def children(self, node: Node) -> list[Node]:
        s = node.split
        left = s.left
        right = tuple(a - b for a, b in zip(node.counts, left))
        return [Node(node.path + "L", left, rows=s.left_rows), Node(node.path + "R", right, rows=node.rows - s.left_rows)]

    def expand_rows(self, parents: list[Node], dead: list[str]) -> None:
        """Route the rows of ``parents`` to their children, dropping the rows
        of children that are final leaves and of nodes grown to their end.

        The routed rows are kept in memory and on disk; every few rounds they
        are checkpointed to cut the lineage.
        """
        dead, self.finished = dead + self.finished, []
        feats = ", ".join(f"f{i}" for i in range(self.k))
        if len(parents) <= LITERAL_SPLITS:
            # A handful of splits travel inside the expression itself.
            entries = ", ".join(
                f"'{p.path}', named_struct('fi', {p.split.feature}, 'thr', CAST('{float(p.split.threshold)!r}' AS DOUBLE))"
                for p in parents
            )
            looked_up = self.rows.selectExpr("*", f"element_at(map({entries}), node) AS s")
        else:
            splits = self.spark.createDataFrame(
                [(p.path, p.split.feature, float(p.split.threshold)) for p in parents],
                "s_node string, s_fi int, s_thr double",
            )
            # One row per node split in this round: bounded by the model's size.
            looked_up = self.rows.join(F.broadcast(splits), F.col("node") == F.col("s_node"), "left").selectExpr(
                "*", "CASE WHEN s_node IS NOT NULL THEN named_struct('fi', s_fi, 'thr', s_thr) END AS s"
            )
        routed = looked_up.selectExpr(
            "CASE WHEN s IS NULL THEN node "
            f"WHEN element_at(array({feats}), s.fi + 1) <= s.thr THEN concat(node, 'L') "
            "ELSE concat(node, 'R') END AS node",
            *[f"f{i}" for i in range(self.k)],
            "y",
            "yk",
            "w",
        )
        if dead:
            if len(dead) <= LITERAL_NODES:
                routed = routed.where(~F.col("node").isin(dead))
            else:
                gone = self.spark.createDataFrame([(d,) for d in dead], "node string")
                routed = routed.join(F.broadcast(gone), "node", "left_anti")
        old = self.rows
        self.rounds += 1
        if self.rounds % CHECKPOINT_EVERY == 0:
            self.rows = checkpoint_or_persist(routed)
        else:
            self.rows = routed.persist()
        self.garbage.append(old)

    def running_counts(self, per_value: DataFrame, n_nodes: int) -> DataFrame:
        """(node, fi, x, nx, l_k): per distinct value, the next larger value
        and the class counts of the rows at or below it.

        Each (node, feature) is split into value ranges at sketched
        quantiles: running counts within a range, plus the totals of the
        ranges before it, so no task holds all values of a feature.
        """
        classes = [*range(self.n_classes), "rows"]
        grid = ", ".join(str(i / RANGE_BUCKETS) for i in range(1, RANGE_BUCKETS))
        bounds = per_value.groupBy("node", "fi").agg(
            F.expr(f"percentile_approx(x, array({grid}), {RANGE_ACCURACY}) AS bounds")
        )
        # One row of bounds per searched node and feature.
        if n_nodes * self.k <= BROADCAST_NODES:
            bounds = F.broadcast(bounds)
        ranged = per_value.join(bounds, ["node", "fi"]).selectExpr(
            "*", "size(filter(bounds, t -> t < x)) AS b"
        ).drop("bounds")
        inner = "PARTITION BY node, fi, b ORDER BY x"
        within = ranged.selectExpr(
            "node", "fi", "b", "x", f"lead(x) OVER ({inner}) AS nx_in",
            *[f"sum(c{c}) OVER ({inner} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS li{c}" for c in classes],
        )
        totals = ranged.groupBy("node", "fi", "b").agg(
            F.min("x").alias("b_min"), *[F.sum(f"c{c}").alias(f"bc{c}") for c in classes]
        )
        outer = "PARTITION BY node, fi ORDER BY b"
        offsets = totals.selectExpr(
            "node", "fi", "b", f"lead(b_min) OVER ({outer}) AS next_min",
            *[
                f"coalesce(sum(bc{c}) OVER ({outer} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o{c}"
                for c in classes
            ],
            *[f"sum(bc{c}) OVER (PARTITION BY node, fi) AS t_{c}" for c in classes],
        )
        return within.join(offsets, ["node", "fi", "b"]).selectExpr(
            "node", "fi", "x", "coalesce(nx_in, next_min) AS nx", *[f"li{c} + o{c} AS l{c}" for c in classes],
            *[f"t_{c}" for c in classes],
        )

    def rows_of(self, paths: list[str]) -> DataFrame:
        if len(paths) <= LITERAL_NODES:
            return self.rows.where(F.col("node").isin(paths))
        wanted = self.spark.createDataFrame([(p,) for p in paths], "node string")
        # One row per searched node: bounded by the model's size.
        return self.rows.join(F.broadcast(wanted), "node", "left_semi")

    def search(self, targets: list[Node]) -> None:
        """Find the best split of every node in ``targets``, and of all nodes below the small ones."""
        small = [t for t in targets if t.rows <= TASK_ROWS]
        large = [t for t in targets if t.rows > TASK_ROWS]
        if small:
            self.grow_small(small)
        if large:
            self.search_large(large)
        for t in targets:
            t.searched = True
        for old in self.garbage:
            old.unpersist()
        self.garbage = []

    def grow_small(self, targets: list[Node]) -> None:
        grow = subtree_grower(self.k, self.n_classes, self.max_depth, self.msl)
        grown = self.rows_of([t.path for t in targets]).groupBy("node").applyInArrow(grow, SUBTREE_SCHEMA)
        known = {t.path: t for t in targets}
        for r in grown.collect():
            node = known.get(r["path"]) or Node(r["path"], tuple(r["counts"]), searched=True)
            if r["feature"] is not None:
                node.split = Split(r["feature"], r["threshold"], tuple(r["left"]), r["left_rows"])
            self.nodes[node.path] = node
        self.finished += known

    def search_large(self, targets: list[Node]) -> None:
        nk = self.n_classes
        classes = range(nk)
        rows = self.rows_of([t.path for t in targets])
        pairs = ", ".join(f"struct({i} AS fi, f{i} AS x)" for i in range(self.k))
        long = rows.selectExpr("node", "yk", "w", f"inline(array({pairs}))")
        per_value = long.groupBy("node", "fi", "x").agg(
            *[F.expr(f"sum(CASE WHEN yk = {c} THEN w ELSE 0 END) AS c{c}") for c in classes], F.count("*").alias("crows")
        )
        cum = self.running_counts(per_value, len(targets)).selectExpr(
            "*", " + ".join(f"t_{c}" for c in classes) + " AS t_n"
        )
        n_l = " + ".join(f"l{c}" for c in classes)
        dec = "decimal(20,0)"
        sq_l = " + ".join(f"cast(l{c} AS {dec}) * cast(l{c} AS {dec})" for c in classes)
        sq_r = " + ".join(f"cast(t_{c} - l{c} AS {dec}) * cast(t_{c} - l{c} AS {dec})" for c in classes)
        cand = cum.where("nx IS NOT NULL").selectExpr(
            "node", "fi", "x", "nx", "lrows", *[f"l{c}" for c in classes], f"{n_l} AS n_l", f"t_n - ({n_l}) AS n_r",
            f"cast({sq_l} AS decimal(38,0)) AS sq_l", f"cast({sq_r} AS decimal(38,0)) AS sq_r",
        ).where(f"n_l >= {self.msl} AND n_r >= {self.msl}")
        # score = sq_l / n_l + sq_r / n_r = p / q, as floor(p / q) and three
        # groups of 14 decimals; equal fractions have equal digits.
        scored = cand.selectExpr(
            "node",
            "fi",
            "CASE WHEN x / 2 + nx / 2 >= nx THEN x ELSE x / 2 + nx / 2 END AS thr",
            "lrows",
            *[f"l{c}" for c in classes],
            f"sq_l * cast(n_r AS {dec}) + sq_r * cast(n_l AS {dec}) AS rest",
            f"cast(cast(n_l AS {dec}) * cast(n_r AS {dec}) AS decimal(24,0)) AS q",
        )
        digits = [f"digits{i}" for i in range(4)]
        for name in digits:
            scored = scored.withColumn(name, F.expr("rest div q")).withColumn(
                "rest", F.expr("cast(rest % q AS decimal(23,0)) * cast(100000000000000 AS decimal(15,0))")
            )
        lefts = ", ".join(f"l{c}" for c in classes)
        best = scored.groupBy("node").agg(
            F.expr(f"max_by(struct(fi, thr, lrows, {lefts}), struct({', '.join(digits)}, -fi, -thr)) AS b")
        )
        found = {}
        for r in best.collect():
            b = r["b"]
            found[r["node"]] = Split(int(b["fi"]), float(b["thr"]), tuple(int(b[f"l{c}"]) for c in classes), int(b["lrows"]))
        for t in targets:
            t.split = found.get(t.path)


# ---------------------------------------------------------------------------
# scoring


def _route_by_joins(model: TreeModel, df: DataFrame, feature_cols: list[Column]) -> DataFrame:
    spark = df.sparkSession
    internal = [(p, n.split.feature, float(n.split.threshold)) for p, n in model.nodes.items() if n.expanded]
    splits = spark.createDataFrame(internal, "s_node string, s_fi int, s_thr double")
    leaves = spark.createDataFrame(
        [(p, model.prediction(p)) for p in model.leaves()], "l_node string, l_pred bigint"
    )
    cur = df.withColumn("__node", F.lit("")).withColumn("__x", F.array(*feature_cols))
    for _ in range(model.max_depth()):
        # Split table: one row per internal node, a size checked by the caller.
        cur = cur.join(F.broadcast(splits), F.col("__node") == F.col("s_node"), "left")
        x = F.element_at(F.col("__x"), F.col("s_fi") + 1)
        cur = cur.withColumn(
            "__node",
            F.when(
                F.col("s_node").isNotNull(),
                F.concat(F.col("__node"), F.when(x <= F.col("s_thr"), F.lit("L")).otherwise(F.lit("R"))),
            ).otherwise(F.col("__node")),
        ).drop("s_node", "s_fi", "s_thr")
    out = cur.join(F.broadcast(leaves), F.col("__node") == F.col("l_node"), "left")
    return out.withColumn("__route", F.struct(F.col("__node").alias("leaf"), F.col("l_pred").alias("prediction"))).drop(
        "__node", "__x", "l_node", "l_pred"
    )


def predict(
    model: TreeModel,
    df: DataFrame,
    feature_cols: Sequence[Column] | None = None,
    leaf_name: str = "leaf",
    prediction_name: str = "prediction",
) -> DataFrame:
    """Add the leaf each row reaches and that leaf's majority class."""
    cols = list(feature_cols) if feature_cols is not None else [col(f) for f in model.features]
    internal = sum(1 for n in model.nodes.values() if n.expanded)
    if internal <= EXPRESSION_NODES:
        names = [f"__feature{i}" for i in range(len(cols))]
        routed = df.select("*", *[c.alias(n) for c, n in zip(cols, names)]).withColumn("__route", F.expr(model.route_sql(names)))
        routed = routed.drop(*names)
    else:
        routed = _route_by_joins(model, df, cols)
    return routed.withColumn(leaf_name, F.col("__route.leaf")).withColumn(
        prediction_name, F.col("__route.prediction")
    ).drop("__route")


def feature_importance(model: TreeModel, spark) -> DataFrame:
    """How much of the impurity each feature's splits remove, in all and as a share."""
    decrease = [Fraction(0)] * len(model.features)
    for path, node in model.nodes.items():
        if node.expanded:
            decrease[node.split.feature] += model.risk(path) - model.risk(path + "L") - model.risk(path + "R")
    total = sum(decrease)
    rows = [(f, float(d / model.n_train), float(d / total) if total else 0.0) for f, d in zip(model.features, decrease)]
    return spark.createDataFrame(rows, "feature string, impurity_decrease double, importance double")


def accuracy(
    model: TreeModel,
    df: DataFrame,
    label: str,
    feature_cols: Sequence[Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """n_rows, n_correct and accuracy (NULL for no rows) of the model on df.

    ``weight`` names a column of row multiplicities, for tables already
    collapsed to distinct rows.
    """
    scored = predict(model, df, feature_cols, "__leaf", "__pred")
    w = col(weight) if weight else F.lit(1)
    return scored.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("__pred") == col(label), w).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("n_correct"),
    ).select("n_rows", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("accuracy"))


def leaf_class_counts(
    model: TreeModel,
    df: DataFrame,
    label: str,
    feature_cols: Sequence[Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """(leaf, label, rows): how many rows of each class reach each leaf."""
    scored = predict(model, df, feature_cols, "__leaf", "__pred")
    w = col(weight) if weight else F.lit(1)
    return scored.groupBy(F.col("__leaf").alias("leaf"), col(label).alias("label")).agg(
        F.sum(w).alias("rows")
    )


def tree_report(
    model: TreeModel,
    df: DataFrame,
    label: str,
    class_names: Sequence[str] | None = None,
    feature_cols: Sequence[Column] | None = None,
) -> DataFrame:
    """For each node and class: the node's split, the rows of ``df`` reaching
    it, how many are of that class, the node's impurity and majority class.

    Rows are counted per leaf, then added up the tree through a broadcast
    table of (leaf, ancestor) pairs, whose size is bounded by the model.
    """
    spark = df.sparkSession
    names = list(class_names) if class_names is not None else [str(c) for c in model.classes]
    per_leaf = leaf_class_counts(model, df, label, feature_cols)
    pairs = [(leaf, leaf[:i]) for leaf in model.leaves() for i in range(len(leaf) + 1)]
    anc = spark.createDataFrame(pairs, "leaf string, node_path string")
    per_node = (
        per_leaf.join(F.broadcast(anc), "leaf")
        .groupBy("node_path", "label")
        .agg(F.sum("rows").alias("class_count"))
    )
    node_rows = []
    for path in sorted(model.nodes):
        node = model.nodes[path]
        leaf = model.is_leaf(path)
        for ci, c in enumerate(model.classes):
            node_rows.append(
                (
                    path,
                    None if leaf else model.features[node.split.feature],
                    None if leaf else float(node.split.threshold),
                    int(c),
                    names[ci],
                )
            )
    nodes = spark.createDataFrame(
        node_rows, "node_path string, feature string, threshold double, label bigint, class_name string"
    )
    # Node table: bounded by the model's size.
    joined = nodes.join(F.broadcast(per_node), ["node_path", "label"], "left").withColumn(
        "class_count", F.coalesce("class_count", F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("node_path")
    totals = joined.withColumn("n_samples", F.sum("class_count").over(w))
    # Integer numerator and denominator, one correctly rounded division.
    sq = F.sum(F.col("class_count") * F.col("class_count")).over(w)
    n2 = F.col("n_samples") * F.col("n_samples")
    majority = F.min_by("class_name", F.struct((-F.col("class_count")).alias("nc"), F.col("label"))).over(w)
    return totals.select(
        "node_path",
        "feature",
        "threshold",
        F.col("n_samples").cast("bigint").alias("n_samples"),
        "class_name",
        "class_count",
        F.when(n2 > 0, (n2 - sq).cast("double") / n2.cast("double")).alias("gini"),
        majority.alias("majority_class"),
    ).orderBy("node_path", "class_name")
