"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at a random place along a random
direction. Vectors close to a split go to both sides, so linked vectors are
rarely parted, and hardly ever in all trees. Vectors that share a leaf are
compared exactly, and links are joined to groups.

The splits are fitted on a bounded sample; every vector is then sent down the
trees. Equal vectors count as one. A leaf of any size is compared whole, in
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.components import connected_components
from shipshape.llm.work import written

#: Vectors that a leaf is meant to hold.
LEAF_SIZE = 400
#: Vectors of a leaf that one task compares with each other, or half of them with another half.
BLOCK_VECTORS = 4096
#: Rows compared with a block at once.
STRIP = 512


@dataclass
class Forest:
    """Splits of all trees: one direction a level, one threshold a node (NaN: a leaf)."""

    directions: np.ndarray  # trees, levels, dimensions
    thresholds: list[np.ndarray]  # a tree's nodes in heap order
    spill: float

    @classmethod
    def fit(cls, sample: np.ndarray, total: int, cosine: float, trees: int, seed: int) -> Forest:
        """Split unit vectors until a leaf should hold ``LEAF_SIZE`` of ``total`` vectors.

        Vectors within half the expected distance of linked vectors along the
        direction go to both sides. A node that such a split would hardly
        shrink stays whole.
        """
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        small = max(8, LEAF_SIZE * len(sample) / max(total, 1))
        levels = max(1, int(np.ceil(1.5 * np.log2(max(2, len(sample) / small)))))
        directions = rng.normal(size=(trees, levels, dimensions))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        forest = cls(directions, [], np.sqrt((2 - 2 * cosine) / dimensions) / 2)
        for tree in range(trees):
            thresholds = np.full(2 << levels, np.nan)
            nodes = {1: np.arange(len(sample))}
            for level in range(levels):
                along, below = sample @ directions[tree, level], {}
                for node, members in nodes.items():
                    if len(members) <= small:
                        continue
                    x = along[members]
                    at = np.quantile(x, rng.uniform(0.4, 0.6))
                    left, right = x <= at + forest.spill, x > at - forest.spill
                    if max(left.sum(), right.sum()) <= 0.9 * len(x):
                        thresholds[node] = at
                        below |= {2 * node: members[left], 2 * node + 1: members[right]}
                nodes = below
            forest.thresholds.append(thresholds)
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a row reaches; leaves of later trees have larger numbers."""
        rows, found = [], []
        for tree, thresholds in enumerate(self.thresholds):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for direction in [*self.directions[tree], None]:
                at = thresholds[node]
                ended = np.isnan(at)
                rows.append(row[ended])
                found.append(node[ended] + (tree << 40))
                row, node, at = row[~ended], node[~ended], at[~ended]
                if direction is None or not len(row):
                    break
                x = (vectors @ direction)[row]
                left, right = x <= at + self.spill, x > at - self.spill
                row, node = np.append(row[left], row[right]), np.append(2 * node[left], 2 * node[right] + 1)
        return np.concatenate(rows), np.concatenate(found)


def unit_vectors(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones are filled with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, offsets = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64), column.offsets.to_numpy()
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    table = np.zeros((len(column), max(dimensions, int(sizes.max(initial=0)))))
    row = np.repeat(np.arange(len(column)), sizes)
    table[row, np.arange(len(values)) - offsets[row]] = values
    table /= np.abs(table).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return table / np.linalg.norm(table, axis=1, keepdims=True)


class _Members:
    """Vectors of a leaf, or of two blocks of it, of which only links between the blocks count."""

    def __init__(self, table: pa.Table, cosine: float):
        self.cosine = cosine
        self.vectors, self.dims = unit_vectors(table["v"], 0), table["dims"].to_numpy()
        self.across, self.mine = table["low"][0] != table["high"][0], table["mine"].to_numpy()

    def linked(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Strips of the table that says which of ``rows`` are linked: (first row of the strip, strip)."""
        for top in range(0, len(rows), STRIP):
            some = rows[top : top + STRIP]
            linked = self.vectors[some] @ self.vectors[rows].T >= self.cosine
            linked &= self.dims[some, None] == self.dims[rows]
            if self.across:
                linked &= self.mine[some, None] != self.mine[rows]
            linked[np.arange(len(some)), np.arange(top, top + len(some))] = False
            yield top, linked


def _compared(table: pa.Table, cosine: float) -> pa.Table:
    """Links among the vectors of a leaf, or between two blocks of it.

    Returns a row for every vector with links: to how many rows, not counting
    links that an earlier leaf shows as well, and the first member of its group.
    """
    members = _Members(table, cosine)
    rows = np.arange(len(table))
    rows = np.flatnonzero(np.concatenate([linked.any(1) for _, linked in members.linked(rows)]))
    lists = table["leaves"].combine_chunks().take(pa.array(rows))
    leaf, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    earlier = leaf < table["leaf"][0].as_py()
    order = np.argsort(leaf[earlier], kind="stable")
    ends = np.flatnonzero(np.diff(leaf[earlier][order])) + 1
    met = [group for group in np.split(owner[earlier][order], ends) if len(group) > 1]
    copies, links, label = table["copies"].to_numpy()[rows].astype(float), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for top, linked in members.linked(rows):
        for i, others in enumerate(linked):
            labels = np.unique(np.append(label[others], label[top + i]))
            if len(labels) > 1:
                label[np.isin(label, labels)] = labels[0]
        for group in met:
            a, b = np.searchsorted(group, (top, top + len(linked)))
            linked[np.ix_(group[a:b] - top, group)] = False
        links[top : top + len(linked)] = linked.astype(float) @ copies
    node = table["node"].to_numpy()[rows]
    return pa.table({"node": node, "links": links, "first": node[label]})


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    trees: int = 8,
    sample: int = 50_000,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Returns one row per row: the id under its own name, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id that links lead to, its own
    included) and ``kept`` (whether the two ids are equal). No link below
    ``cosine`` is made; a link between different vectors is missed only if
    every tree parts them.

    The trees are fitted on up to ``sample`` different vectors. Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths and rows without an id.
    Rows that share an id are judged each by its own vector.
    """
    given = vectors.schema[vector_col].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    v, key = F.col("v"), ["key_a", "key_b"]
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v")).select(
        "id", "v", F.when(usable, F.xxhash64("v")).alias("key_a"), F.when(usable, F.xxhash64(F.lit(1), "v")).alias("key_b")
    )

    # Equal vectors are one from here on.
    keyed = written(rows.select("id", *key), "vector-keys")
    leaders = written(keyed.where("key_a IS NOT NULL").groupBy(*key).agg(F.min("id").alias("leader"), F.count("*").alias("copies")), "vector-leaders")
    distinct = rows.join(leaders, key).where("id = leader").dropDuplicates(key).withColumn("node", F.monotonically_increasing_id())
    distinct = written(distinct.select("node", "leader", "copies", "v", *key), "distinct-vectors")
    total = distinct.count()
    chosen = unit_vectors(distinct.orderBy(*key).limit(sample).select("v").toArrow()["v"], 1)
    forest = vectors.sparkSession.sparkContext.broadcast(Forest.fit(chosen, total, cosine, trees, seed) if total else None)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            width = forest.value.directions.shape[2]
            row, leaf = forest.value.leaves(unit_vectors(batch["v"], width)[:, :width])
            order = np.lexsort((leaf, row))
            offsets = pa.array(np.searchsorted(row[order], np.arange(len(batch) + 1)), pa.int32())
            leaves = pa.ListArray.from_arrays(offsets, pa.array(leaf[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], names=[*batch.schema.names, "leaves"])

    placed = distinct.select("node", "copies", "v").mapInArrow(place, f"node long, copies long, v {kind}, leaves array<long>")
    placed = written(placed, "placed-vectors")
    # A large leaf is cut into blocks, and each pair of blocks is one task's work.
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("size")).where("size > 1")
    blocks = sizes.select("leaf", F.ceil(F.col("size") / BLOCK_VECTORS).cast("int").alias("blocks"))
    dealt = (
        placed.withColumn("leaf", F.explode("leaves"))
        .join(blocks, "leaf")
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("dims", F.size("v"))
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
        .drop("blocks", "other")
    )
    compared = dealt.groupBy("leaf", "low", "high").applyInArrow(lambda t: _compared(t, cosine), "node long, links long, first long")
    compared = written(compared, "vector-links")

    groups = connected_components(compared, "node", "first").withColumnRenamed("component", "group")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.drop("v").join(groups, "node", "left").join(links, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = found.groupBy("group").agg(F.min("leader").alias("smallest"))
    judged = found.join(smallest, "group").select(*key, "smallest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return keyed.join(judged, key, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("id"), F.lit(True)).alias("kept"),
    )
