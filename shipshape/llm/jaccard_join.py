"""Exact Jaccard join of documents on word n-grams, as a join in a metric space.

1 minus the Jaccard similarity is a metric, but unrelated documents all lie at
distance 1 from each other, where no pivot can tell them apart. So documents
are first brought together by their rarest n-grams: linked documents share so
many n-grams that, in any order common to all documents, the first few of each
have one in common. Documents that share one of these meet in a region around
the smallest of them. Small bitmaps then rule out most documents that have no
similar one in their region, so that few texts have to be fetched.

Within a region, pivots create Voronoi cells; the triangle inequality says which
documents of other cells may lie within reach of a cell's own, and these are
copied into it. Cells are split again until they are small or dense, and then
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.components import connected_components
from shipshape.llm.sketches import maybe_similar, parity_sketches
from shipshape.llm.words import mixed, rows_of, span_hashes, words
from shipshape.llm.work import possible_rows, text_blocks, written

#: Bytes of text whose n-grams are made at once.
TEXT_BYTES = 1 << 20
#: N-grams of the documents of a region that one task holds, and half of those that it compares.
BLOCK_GRAMS = 400_000
#: The same for tasks that compare bitmaps; each document counts as this many n-grams more.
BLOCK_SKETCHES, SKETCH_COST = 8_000_000, 1000
#: Cells of up to so many documents are compared at once.
SMALL_CELL = 8
PIVOTS = 8
#: Counters that order n-grams from rare to common; n-grams may share one.
COUNTERS = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def gram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text of a block, and where each text's begin.

    Texts with fewer than n words have their whole word sequence as one n-gram.
    """
    data = _LOWER[data]
    starts, ends = words(data, offsets)
    row, hashes = rows_of(offsets, starts), span_hashes(data, starts, ends)
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    left = np.repeat(first + count, count) - np.arange(len(row))  # words up to the text's end
    grams = np.full(len(row), 77, np.uint64)
    for k in range(n):
        following = np.append(hashes[k:], np.zeros(k, np.uint64))
        grams = np.where(left > k, mixed(grams * np.uint64(0x9E3779B97F4A7C15) + following), grams)
    keep = (left >= n) | ((count[row] < n) & (np.arange(len(row)) == first[row]))
    row, grams = row[keep], grams[keep]
    order = np.lexsort((grams, row))
    row, grams = row[order], grams[order]
    new = np.append(True, (row[1:] != row[:-1]) | (grams[1:] != grams[:-1]))[: len(row)]
    return grams[new], np.searchsorted(row[new], np.arange(len(offsets)))


def rarest(grams: np.ndarray, at: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n-grams of each set, rare ones first, of which linked sets have one in common.

    A set shares at least ``percent`` hundredths of its n-grams with each set
    that it is linked to, so it can't miss them all beyond the others.
    """
    sizes = np.diff(at)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((grams, counts[grams % np.uint64(len(counts))], row))
    wanted = np.where(sizes > 0, sizes + sizes * percent // -100 + 1, 0)
    chosen = np.arange(len(grams)) - np.repeat(at[:-1], sizes) < np.repeat(wanted, sizes)
    return grams[order][chosen], np.append(0, np.cumsum(wanted))


class Region:
    """N-gram sets that are joined within one task."""

    def __init__(self, grams: np.ndarray, offsets: np.ndarray, percent: int):
        self.percent, self.reach = percent, 1 - percent / 100
        self.offsets, self.sizes = offsets, np.diff(offsets)
        _, self.columns = np.unique(grams, return_inverse=True)
        self.label = np.arange(len(self.sizes))  # smallest set known to be linked to each

    def join(self) -> np.ndarray:
        self._split(np.flatnonzero(self.sizes))
        return self.label

    def _grams(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[members]
        stops = np.cumsum(sizes)
        at = np.arange(stops[-1]) + np.repeat(self.offsets[members] - stops + sizes, sizes)
        return self.columns[at], np.append(0, stops)

    def _split(self, members: np.ndarray) -> None:
        """Join sets; those far from all pivots form the rest, which is split again."""
        while len(members) > SMALL_CELL:
            columns, offsets = self._grams(members)
            sizes = self.sizes[members]
            pivots = np.linspace(0, len(members) - 1, PIVOTS).astype(int)
            distance = np.empty((PIVOTS, len(members)))
            for k, pivot in enumerate(pivots):
                marked = np.zeros(columns.max() + 1, np.int64)
                marked[columns[offsets[pivot] : offsets[pivot + 1]]] = 1
                common = np.add.reduceat(marked[columns], offsets[:-1])
                distance[k] = 1 - common / (sizes + sizes[pivot] - common)
            own, nearest = distance.argmin(0), distance.min(0)
            owned = nearest <= max(0, 1 - 2 * self.reach)  # pivots own themselves, so the rest shrinks
            for k in range(PIVOTS):
                inside = owned & (own == k)
                if not inside.any():
                    continue
                # A set within reach of one in this cell is at most that much
                # farther from the pivot, and at most twice that from its own.
                window = distance[k] <= distance[k][inside].max() + self.reach + 1e-9
                window &= ~owned | (distance[k] <= nearest + 2 * self.reach + 1e-9)
                cell = members[inside | window]
                if len(cell) > 0.7 * len(members):
                    self._compare(cell)
                else:
                    self._split(cell)
            members = members[~owned]
        self._compare(members)

    def _compare(self, members: np.ndarray) -> None:
        """Compare all pairs of a cell by one product of n-gram tables, in strips."""
        if len(members) < 2:
            return
        columns, offsets = self._grams(members)
        values, columns, times = np.unique(columns, return_inverse=True, return_counts=True)
        shared = times[columns] > 1
        rows = np.repeat(np.arange(len(members)), np.diff(offsets))[shared]
        columns = (np.cumsum(times > 1) - 1)[columns[shared]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        sizes, n, strip = self.sizes[members], len(members), 512
        for top in range(0, n, strip):
            common = np.zeros((min(strip, n - top), n), np.float32)
            total = int(columns[-1]) + 1 if len(columns) else 0
            wide = min(total, max(256, (8 << 20) // n))
            for left in range(0, total, max(wide, 1)):
                a, b = np.searchsorted(columns, (left, left + wide))
                table = np.zeros((n, wide), np.float32)
                table[rows[a:b], columns[a:b] - left] = 1
                common += table[top : top + strip] @ table.T
            both = sizes[top : top + strip, None] + sizes - common
            linked = 100 * common.astype(np.float64) >= self.percent * both
            for i in np.flatnonzero(linked.sum(1) > 1):
                labels = np.unique(self.label[members[linked[i]]])
                if len(labels) > 1:
                    self.label[np.isin(self.label, labels)] = labels[0]


def in_block_pairs(regions: DataFrame, cost: Column, limit: int) -> DataFrame:
    """Cut regions into blocks of about ``limit``; each pair of blocks (low, high) is one task's work."""
    blocks = regions.groupBy("region").agg(F.ceil(F.sum(cost) / limit).cast("int").alias("blocks"))
    return (
        regions.join(blocks, "region")
        .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "n_shingles", "region", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    )


def jaccard_components(
    docs: DataFrame, words_per_gram: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns the id under its own name, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id that links lead to, its own included.
    A-Z count as lower case. Documents without words link with nothing;
    documents with the same n-grams are linked. Repeated ids are one document
    with the n-grams of any of its rows leading to its links.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0), TEXT_BYTES):
                grams, _ = gram_sets(data, offsets, words_per_gram)
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    shared_counts = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1), TEXT_BYTES):
                grams, at = gram_sets(data, offsets, words_per_gram)
                spread = np.stack((grams, mixed(grams + np.uint64(9))))
                sums = np.concatenate((np.zeros((2, 1), np.uint64), spread.cumsum(1)), axis=1)
                sums = (sums[:, at[1:]] - sums[:, at[:-1]]).view(np.int64)
                keys, ends = rarest(grams, at, shared_counts.value, percent)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64)))
                bits, begins = parity_sketches(grams, at)
                sketches = pa.Array.from_buffers(
                    pa.binary(), end - first, [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(bits)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(at)), pa.array(sums[0]), pa.array(sums[1]), lists, sketches],
                    names=["id", "n_shingles", "sum_a", "sum_b", "rarest", "sketch"],
                )

    columns = "id long, n_shingles long, sum_a long, sum_b long, rarest array<long>, sketch binary"
    described = written(texts.mapInArrow(describe, columns), "gram-sets")
    # Documents with equal sets are one from here on.
    key = ["n_shingles", "sum_a", "sum_b"]
    whole = described.where("n_shingles > 0")
    leaders = written(whole.groupBy(*key).agg(F.min("id").alias("leader")), "set-leaders")
    copies = whole.select("id", *key).join(leaders, key).select("id", "leader")
    distinct = whole.join(leaders.select("leader").distinct(), F.col("id") == F.col("leader"), "left_semi")
    filed = distinct.select("id", "n_shingles", F.explode("rarest").alias("gram"))
    # Most n-grams occur in one document only and bring nothing together.
    meeting = written(filed.groupBy("gram").agg(F.min("id").alias("region"), F.max("id").alias("last")).where("region < last"), "meeting-grams")
    met = possible_rows(filed, meeting.select("gram"), "gram").join(meeting, "gram").select("region", "id", "n_shingles").distinct()
    # Linked sets differ little in size, so they fall into the same class of sizes or into neighbouring ones.
    size_class = F.floor(F.log("n_shingles") / (1e-9 - math.log(percent / 100))) if percent < 100 else F.col("n_shingles")
    met = written(met.withColumn("size_class", size_class), "met")
    near = F.explode(F.array(*[F.col("size_class") + step for step in (-1, 0, 1)])).alias("size_class")
    partners = met.groupBy("region", "size_class").count().select("region", near, "count").groupBy("region", "size_class").agg(F.sum("count").alias("n"))
    close = written(met.join(partners.where("n > 1"), ["region", "size_class"]).select("region", "id", "n_shingles"), "close-in-size")

    def rule_out(table: pa.Table) -> pa.Table:
        kept = maybe_similar(table["n_shingles"].to_numpy(), table["sketch"].to_pylist(), percent)
        return table.select(["region", "id", "n_shingles"]).filter(pa.array(kept))

    sketches = possible_rows(described.select("id", "n_shingles", "sketch"), close.select("id"), "id")
    sketched = in_block_pairs(close, F.col("n_shingles") + SKETCH_COST, BLOCK_SKETCHES).join(sketches, ["id", "n_shingles"])
    similar = sketched.groupBy("region", "low", "high").applyInArrow(rule_out, "region long, id long, n_shingles long")
    regions = written(similar.distinct(), "regions")
    placed = in_block_pairs(regions, F.col("n_shingles"), BLOCK_GRAMS).drop("n_shingles")

    def join_region(table: pa.Table) -> pa.Table:
        ids, parts, at = table["id"].to_numpy(), [], [0]
        for _, _, data, offsets in text_blocks(table["text"].combine_chunks(), TEXT_BYTES):
            grams, starts = gram_sets(data, offsets, words_per_gram)
            parts.append(grams)
            at += (starts[1:] + at[-1]).tolist()
        label = Region(np.concatenate(parts), np.array(at), percent).join()
        linked = label != np.arange(len(label))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    links = (
        possible_rows(texts, regions.select("id"), "id")
        .join(placed, "id")
        .groupBy("region", "low", "high")
        .applyInArrow(join_region, "a long, b long")
        .unionByName(copies.where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    )
    components = connected_components(links)
    return (
        described.select("id", "n_shingles")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )
