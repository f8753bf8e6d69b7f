"""Shared helpers of the corpus operators: written work tables and text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.sources.tables import new_work_path

#: Longs of the bitmap that tells most texts apart from a set of ids: the most rows it ever broadcasts.
BITMAP_LONGS = 1 << 19
#: Bytes of text that vectorised code works on at once; bounds a task's memory.
BLOCK_BYTES = 2 << 20


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: later reads neither repeat the work nor depend on the
    executors that did it.
    """
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marked(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``df`` with ``__maybe``: false only for rows whose id is surely not in ``ids``.

    Each id sets one bit of a bitmap of fixed size, which is broadcast. More
    ids than bits let more rows through, never fewer.
    """

    def place(name: str) -> tuple:
        spread = F.xxhash64(F.col(name).cast("long"))
        return F.pmod(spread, F.lit(BITMAP_LONGS)).alias("__long"), F.pmod(F.shiftrightunsigned(spread, 32), F.lit(64)).cast("int").alias("__bit")

    bits = (
        ids.select(*place(ids.columns[0]))
        .groupBy("__long")
        .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    )
    return (
        df.select("*", *place(id_col))
        .join(F.broadcast(bits), "__long", "left")
        .withColumn("__maybe", F.coalesce(F.getbit("__bits", F.col("__bit")) == 1, F.lit(False)))
        .drop("__long", "__bit", "__bits")
    )


def possible_rows(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is in the one column of ``ids``, and few others.

    Spares a join that follows from shuffling the texts that it would drop.
    """
    return _marked(df, ids, id_col).where("__maybe").drop("__maybe")


def without_ids(df: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is not in the one column of ``ids``; rows without an id stay.

    Only rows that may have to go are shuffled.
    """
    marked = _marked(df, ids, id_col)
    doubtful = marked.where("__maybe").join(ids.toDF("__gone"), F.col(id_col) == F.col("__gone"), "left_anti")
    return marked.where("NOT __maybe").unionByName(doubtful).drop("__maybe")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets from 0). A longer text is a run of its own.
    """
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
