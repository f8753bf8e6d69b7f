"""Exact deduplication by composable polynomial fingerprints.

A text's fingerprint is a polynomial of its bytes modulo a prime. Fingerprints
of neighbouring chunks combine by shifting the left one by the right one's
length, so huge texts are hashed in independent chunks. Texts with equal
fingerprints are then compared chunk by chunk; only texts with the same bytes
end up in one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.work import text_blocks, written

PRIME = 2**31 - 1
#: One independent polynomial per base.
BASES = (1_103_515_245, 1_566_083_941, 69_069_069)
#: Bytes hashed or compared at once. A chunk's sum stays below 2**63.
CHUNK = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@cache
def _powers(prime: int) -> np.ndarray:
    """For each base its powers, highest first, down to the power 0."""
    table = np.ones((len(BASES), CHUNK), np.int64)
    for lane, base in enumerate(BASES):
        value = 1
        for i in range(CHUNK - 2, -1, -1):
            value = value * base % prime
            table[lane, i] = value
    return table


def chunk_fingerprint(data: np.ndarray, prime: int = PRIME) -> tuple[int, ...]:
    """Fingerprint of at most ``CHUNK`` bytes."""
    if not len(data):
        return (0,) * len(BASES)
    values = data.astype(np.int64) + 1
    return tuple(int(x) % prime for x in _powers(prime)[:, -len(data) :] @ values)


def combine(left: tuple[int, ...], right: tuple[int, ...], right_length: int, prime: int = PRIME) -> tuple[int, ...]:
    """Fingerprint of two joined texts from those of its parts."""
    return tuple(
        (a * pow(base, right_length, prime) + b) % prime for a, b, base in zip(left, right, BASES, strict=True)
    )


def fingerprint(data: np.ndarray, prime: int = PRIME) -> tuple[int, ...]:
    """Fingerprint of a text of any length."""
    whole = chunk_fingerprint(data[:CHUNK], prime)
    for start in range(CHUNK, len(data), CHUNK):
        part = data[start : start + CHUNK]
        whole = combine(whole, chunk_fingerprint(part, prime), len(part), prime)
    return whole


def _prints(batches: Iterator[pa.RecordBatch], prime: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for first, end, data, offsets in text_blocks(batch.column(1)):
            data = _LOWER[data]
            for i in range(end - first):
                text = data[offsets[i] : offsets[i + 1]]
                rows.append((len(text), *fingerprint(text, prime), hashlib.sha256(text).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * (len(BASES) + 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
            names=["id", "n_bytes", *_LANES, "text_sha256"],
        )


def _chunks(batches: Iterator[pa.RecordBatch], prime: int) -> Iterator[pa.RecordBatch]:
    """The chunks of every text, each with the text's fingerprint."""
    names = ["n_bytes", *_LANES, "chunk_no", "chunk"]
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(0)):
            data, rows = _LOWER[data], []
            for i in range(end - first):
                text = data[offsets[i] : offsets[i + 1]]
                key = (len(text), *fingerprint(text, prime))
                rows += [(*key, k, text[s : s + CHUNK].tobytes()) for k, s in enumerate(range(0, len(text), CHUNK))]
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names=names
                )


_LANES = [f"lane{i}" for i in range(len(BASES))]
_KEY = ["n_bytes", *_LANES]
_KEY_TYPES = ", ".join(f"{c} long" for c in _KEY)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prime: int = PRIME) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z; the row with the largest id stays.

    Returns one row per input row: the id under its own name, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text). Null
    texts count as empty, and all empty texts are copies of each other. Rows
    that repeat an id and its text count in ``group_size`` and share the
    decision. A smaller ``prime`` makes more texts share a fingerprint; the
    result stays the same.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = written(
        texts.mapInArrow(lambda b: _prints(b, prime), f"id long, {_KEY_TYPES}, text_sha256 string"), "fingerprints"
    )
    # Equal texts have equal smallest and largest chunks throughout. Each task
    # reduces its copies first, so a large group sends one row per task.
    collisions = (
        texts.select("text")
        .mapInArrow(lambda b: _chunks(b, prime), f"{_KEY_TYPES}, chunk_no long, chunk binary")
        .groupBy(*_KEY, "chunk_no")
        .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
        .where("low != high")
        .select(*_KEY)
        .distinct()
        .withColumn("collides", F.lit(True))
    )
    keyed = prints.join(collisions, _KEY, "left").withColumn(
        "part", F.when(F.col("collides"), F.col("text_sha256")).otherwise("")
    )
    keyed = written(keyed.drop("collides"), "text-groups")
    groups = keyed.groupBy(*_KEY, "part").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return keyed.join(groups, [*_KEY, "part"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
