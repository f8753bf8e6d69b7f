"""Exact top-k search by inner product, reading sorted lists without random access.

Each block of vectors keeps one list per dimension, sorted by value. A query
reads all its lists from the end that suits the sign of its component. What it
has read gives every vector a lower and an upper bound; reading stops when no
vector outside the best k can still qualify, and the few that remain get their
final scores.

The queries of a block read together, so that each depth is one product of
matrices: a value not read yet counts as the last one read in the upper bound,
and as the list's far end in the lower one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components of the vectors, and of the queries, that one task compares.
BLOCK_VALUES = 1 << 21
#: Bounds that a task holds at a time.
BATCH_BOUNDS = 1 << 21
#: The lists are read up to these shares of their length before the bounds are looked at.
DEPTHS = (0.1, 0.25, 0.5, 1.0)
#: So many queries of a block try all depths; the others start where most of these could stop.
SCOUTS = 8


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and components as whole numbers, floor(scale * component).

    Leaves out vectors that are null or have null or non-finite components.
    """
    as_double = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(F.col("values"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), as_double.alias("values"))
        .where(F.col("id").isNotNull() & F.col("values").isNotNull() & F.coalesce(usable, F.lit(False)))
        .select("id", F.transform("values", lambda x: F.floor(x * scale)).alias("values"))
    )


class SortedLists:
    """A block of vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.matrix = ids[order], matrix[order]
        # Bounds need no more than single precision: they leave room for its rounding.
        self.values = (self.matrix / max(1, np.abs(self.matrix.astype(np.float64)).max(initial=0))).astype(np.float32)
        self.sorted = np.sort(self.values.T, axis=1)  # per dimension, rising
        self.longest = np.linalg.norm(np.abs(self.sorted[:, [0, -1]]).max(1))  # no vector is longer, whatever is read
        self.depths: list[int] = []  # where each query stopped, as a place in DEPTHS

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, ids and scores of each query's best k vectors other than itself, ties to smaller ids."""
        found, size, first = [], max(1, BATCH_BOUNDS // len(self.ids)), 0
        while first < len(queries):
            start = int(np.median(self.depths[:SCOUTS])) if first else 0
            stop = first + (size if first else min(size, SCOUTS))
            found.append(self._batch(query_ids[first:stop], queries[first:stop], k, start))
            first = stop
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _batch(self, query_ids: np.ndarray, queries: np.ndarray, k: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(self.ids)
        weights = queries / np.maximum(1, np.abs(queries.astype(np.float64)).max(1, keepdims=True))
        slack = (queries.shape[1] + 8) * 2.0**-22 * self.longest * np.linalg.norm(weights, axis=1)
        weights = weights.astype(np.float32)
        own = np.minimum(np.searchsorted(self.ids, query_ids), n - 1)
        itself = self.ids[own] == query_ids
        found, open_ = [], np.arange(len(queries))
        for depth in range(start, len(DEPTHS)):
            lower, upper = self._bounds(weights[open_], max(1, int(np.ceil(DEPTHS[depth] * n))))
            mine = np.flatnonzero(itself[open_]), own[open_][itself[open_]]
            lower[mine] = upper[mine] = -np.inf
            likely = upper >= (self._bar(lower, k) - slack[open_])[:, None]
            likely[mine] = False
            done = np.full(len(open_), True) if DEPTHS[depth] == 1 else likely.sum(1) <= max(4 * k, n // 64)
            asked, rows = np.nonzero(likely[done])
            found.append(self._final(open_[done][asked], rows, query_ids, queries, k))
            self.depths += [depth] * int(done.sum())
            open_ = open_[~done]
            if not len(open_):
                break
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _bounds(self, weights: np.ndarray, read: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the most that each vector can score, with so many values of each list read."""
        n = len(self.ids)
        if read >= n:
            scores = weights @ self.values.T
            return scores, scores
        # Lists of positive components are read from the top, others from the bottom.
        rising, falling = np.minimum(weights, 0), np.maximum(weights, 0)
        top, bottom = self.sorted[:, n - read], self.sorted[:, read - 1]
        upper = falling @ np.maximum(self.values, top).T + rising @ np.minimum(self.values, bottom).T
        lower = falling @ np.where(self.values >= top, self.values, self.sorted[:, 0]).T
        lower += rising @ np.where(self.values <= bottom, self.values, self.sorted[:, -1]).T
        return lower, upper

    @staticmethod
    def _bar(lower: np.ndarray, k: int) -> np.ndarray:
        """A score that at least k vectors reach, for each query; the k-th best or little less."""
        n = lower.shape[1]
        if n <= k:
            return np.full(len(lower), -np.inf)
        width = max(1, min(64, n // (8 * k)))
        best = np.maximum.reduceat(lower, np.arange(0, n, width), axis=1) if width > 1 else lower
        return np.partition(best, best.shape[1] - k, axis=1)[:, best.shape[1] - k]

    def _final(
        self, asked: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact scores of the vectors that remain, and the best k of each query."""
        scores = np.empty(len(rows), np.int64)
        step = max(1, BATCH_BOUNDS // max(1, queries.shape[1]))
        for i in range(0, len(rows), step):
            part = slice(i, i + step)
            scores[part] = np.einsum("ij,ij->i", self.matrix[rows[part]], queries[asked[part]])
        order = np.lexsort((self.ids[rows], -scores, asked))
        asked, rows, scores = asked[order], rows[order], scores[order]
        best = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
        return query_ids[asked[best]], self.ids[rows[best]], scores[best]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The k vectors with the highest inner product for every query.

    Components count as floor(scale * component). Returns ``query_id``,
    ``rank`` from 1, the id under its own name and ``score``; ties go to the
    smaller id and a query is no match for itself. Vectors that are null or
    have null or non-finite components take no part; shorter vectors count as
    ending in zeros. Repeated ids count once, with their largest vector.
    """
    once = lambda df: whole_vectors(df, id_col, vector_col, scale).groupBy("id").agg(F.max("values").alias("values"))
    vectors, queries = once(vectors), once(queries)
    sizes = [df.agg(F.count("*"), F.max(F.size("values"))).first() for df in (vectors, queries)]
    width = max(1, *(longest or 0 for _, longest in sizes))
    vector_blocks, query_blocks = (max(1, -(-count * width // BLOCK_VALUES)) for count, _ in sizes)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select(part(vector_blocks).alias("vectors"), every(query_blocks).alias("queries"), "id", "values")
    right = queries.select(every(vector_blocks).alias("vectors"), part(query_blocks).alias("queries"), "id", "values")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table["values"].combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        full = np.zeros((len(table), width), np.int64)
        full[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
        return table["id"].to_numpy(), full

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(block) and len(asked):
            found = SortedLists(*matrix(block)).top(*matrix(asked), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found, strict=True)))

    best = left.groupBy("vectors", "queries").cogroup(right.groupBy("vectors", "queries"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
