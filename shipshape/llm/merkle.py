"""Merkle manifest: one digest for a whole dataset, and a proof for every row.

Each row is a leaf: the SHA-256 of its columns. The leaves of a group stand in
the order of their ids, and runs of neighbouring nodes are hashed into their
parent until one node is left, the group's subroot. The subroots form a tree of
their own, whose root stands for the dataset.

A parent keeps a copy of its hash state before each child. To see what root a
changed leaf would lead to, the state before that leaf is resumed with the new
digest and the siblings to its right only.

Leaves are dealt to tasks in blocks of whole subtrees, so a group of any size
takes a few rounds and no task holds more than its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.work import written

#: Nodes that a parent holds.
FANOUT = 3
#: Levels of a block: the subtree that is built and folded at once.
LEVELS = 8
BLOCK = FANOUT**LEVELS
#: Nodes that are dealt to one task; whole blocks may bring it a few more.
TASK_NODES = 50_000


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of values, each as its byte count, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in the order within their ``tree``, and ``n``, its size.

    Rows are sorted in ranges; the ranges' sizes give the places, so a tree
    that holds most of the rows is numbered by many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("at", 33).alias("part")
    parts = ranged.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"),
    )
    return ranged.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _height(n: int) -> int:
    """Levels between n nodes and their root."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


class Block:
    """The lowest levels above some neighbouring nodes, with the hash state before each node."""

    def __init__(self, nodes: list[str], n: int):
        self.levels, self.states = [nodes], []
        for _ in range(min(LEVELS, _height(n))):
            parents, states = [], []
            for start in range(0, len(nodes), FANOUT):
                state = sha256()
                for child in nodes[start : start + FANOUT]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(parents)
            nodes = parents

    def siblings(self, i: int) -> Iterator[tuple[str, str]]:
        """What stands to the left and to the right of node i and of its ancestors, upwards."""
        for nodes in self.levels[:-1]:
            start = i - i % FANOUT
            yield "".join(nodes[start:i]), "".join(nodes[i + 1 : start + FANOUT])
            i //= FANOUT

    def fold(self, i: int, digest: str, rights: list[str]) -> str:
        """The top digest if node i had this digest."""
        for states, right in zip(self.states, rights, strict=False):
            state = states[i].copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
            i //= FANOUT
        return digest


def _blocks(nodes: pa.Table) -> Iterator[tuple[tuple, Block, pa.Table]]:
    """The blocks of a task's nodes: (tree and block number, block, its rows in order)."""
    nodes = nodes.sort_by([("tree", "ascending"), ("pos", "ascending")])
    keys = [(t, p // BLOCK) for t, p in zip(nodes["tree"].to_pylist(), nodes["pos"].to_pylist(), strict=True)]
    first = 0
    while first < len(keys):
        end = first + 1
        while end < len(keys) and keys[end] == keys[first]:
            end += 1
        rows = nodes.slice(first, end - first)
        yield keys[first], Block(rows["digest"].to_pylist(), rows["n"][0].as_py()), rows
        first = end


def _tops(nodes: pa.Table) -> pa.Table:
    tops = [(tree, block, -(-rows["n"][0].as_py() // BLOCK), b.levels[-1][0]) for (tree, block), b, rows in _blocks(nodes)]
    return pa.table(dict(zip(("tree", "pos", "n", "digest"), map(list, zip(*tops, strict=True)), strict=True)))


def _task(tasks: int, pos: Column) -> Column:
    """The task that a block goes to."""
    return F.pmod(F.xxhash64("tree", pos), F.lit(tasks)).alias("task")


def _with_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    over = {(r["tree"], r["pos"]): r for r in above.to_pylist()}
    out: list[tuple] = []
    for key, block, rows in _blocks(nodes):
        top = over[key]
        for i, pos in enumerate(rows["pos"].to_pylist()):
            lefts, rights = map(list, zip(*block.siblings(i), strict=True)) if block.states else ([], [])
            out.append((key[0], pos, lefts + top["lefts"], rights + top["rights"], top["root"]))
    texts = pa.list_(pa.string())
    types = (pa.string(), pa.int64(), texts, texts, pa.string())
    names = ("tree", "pos", "lefts", "rights", "root")
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*out, strict=True), types, strict=True)})


def _paths(nodes: DataFrame) -> DataFrame:
    """For every node the siblings on its way to the root of its tree, and that root.

    ``nodes`` has tree, pos, n and digest. Blocks are climbed in turn.
    """
    size = nodes.agg(F.count("*").alias("rows"), F.max("n").alias("n")).first()
    if (size["n"] or 1) == 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "pos", none.alias("lefts"), none.alias("rights"), F.col("digest").alias("root"))
    tasks = -(-size["rows"] // TASK_NODES)
    above = _paths(_climbed(nodes, tasks))
    return written(
        nodes.groupBy(_task(tasks, F.floor(F.col("pos") / BLOCK)))
        .cogroup(above.groupBy(_task(tasks, F.col("pos"))))
        .applyInArrow(_with_paths, "tree string, pos long, lefts array<string>, rights array<string>, root string"),
        "merkle-paths",
    )


def _climbed(nodes: DataFrame, tasks: int) -> DataFrame:
    """The top node of every block."""
    blocks = nodes.select("tree", "pos", "n", "digest").groupBy(_task(tasks, F.floor(F.col("pos") / BLOCK)))
    return written(blocks.applyInArrow(_tops, "tree string, pos long, n long, digest string"), "merkle-blocks")


def _folded(leaves: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of every leaf, and the root that its received digest leads to."""
    over = {(r["tree"], r["pos"]): r for r in above.to_pylist()}
    parts = []
    for key, block, rows in _blocks(leaves):
        top = over[key]
        higher = [(sha256(left.encode()), right) for left, right in zip(top["lefts"], top["rights"], strict=True)]
        rest = "".join(left + right for left, right in zip(top["lefts"], top["rights"], strict=True)).encode()
        proofs, roots = [], []
        for i, digest in enumerate(rows["received"].to_pylist()):
            siblings = list(block.siblings(i))
            proof = sha256("".join(left + right for left, right in siblings).encode())
            proof.update(rest)
            proofs.append(proof.hexdigest())
            digest = block.fold(i, digest, [right for _, right in siblings])
            for state, right in higher:
                state = state.copy()
                state.update((digest + right).encode())
                digest = state.hexdigest()
            roots.append(digest)
        columns = {"id": rows["id"], "leaf": rows["digest"], "subroot": [top["subroot"]] * len(rows), "root": [top["root"]] * len(rows)}
        parts.append(pa.table(columns | {"proof": proofs, "folded": roots}))
    return pa.concat_tables(parts)


def dataset_manifest(
    rows: DataFrame,
    columns: Sequence[str],
    group_col: str,
    id_col: str,
    received: dict[str, str] | None = None,
) -> DataFrame:
    """The root of a dataset and the proof of each of its rows.

    ``columns`` are hashed into the leaf. ``received`` names columns that hold
    other copies of some of them, as a reader got them; these copies are held
    against the root.

    Returns one row per row: the id under its own name, ``leaf``, ``subroot``
    (of its group), ``root``, ``proof_sha256`` (hash of all siblings on the way
    up, from left to right), ``folded_root`` (what the received copy leads to)
    and ``verified`` (whether that is the root).

    Groups stand in the byte order of their names, the group without a name
    first; so do rows without an id. Rows that share an id stand in the order
    of their digests. An empty table has no rows to prove.
    """
    received = received or {}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("received"),
    )
    leaves = written(_placed(written(leaves, "leaves"), ["id", "digest", "received"]), "placed-leaves")
    tasks = -(-leaves.count() // TASK_NODES) or 1
    within = _paths(_climbed(leaves, tasks)).withColumnRenamed("root", "subroot")
    groups = within.where("pos = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    groups = written(_placed(groups, ["name"]), "subroots")
    across = groups.join(_paths(groups).drop("tree"), "pos").select(
        F.col("name").alias("tree"), F.col("lefts").alias("more_lefts"), F.col("rights").alias("more_rights"), "root"
    )
    above = within.join(across, "tree").select(
        "tree", "pos", F.concat("lefts", "more_lefts").alias("lefts"), F.concat("rights", "more_rights").alias("rights"), "subroot", "root"
    )
    id_type = rows.select(id_col).schema[0].dataType.simpleString()
    folded = (
        leaves.groupBy(_task(tasks, F.floor(F.col("pos") / BLOCK)))
        .cogroup(above.groupBy(_task(tasks, F.col("pos"))))
        .applyInArrow(_folded, f"id {id_type}, leaf string, subroot string, root string, proof string, folded string")
    )
    return folded.select(
        F.col("id").alias(id_col),
        "leaf",
        "subroot",
        "root",
        F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
