"""Text quality by positive-unlabelled learning.

Trusted good texts and unlabelled web texts are enough to learn from: with the
share of good texts among the unlabelled ones (the class prior), the risk on
bad texts is the risk of calling unlabelled texts bad, less the part that is
due to good ones. That difference is never negative in truth, so it is not
allowed to become negative while fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.llm.words import rows_of, runs, span_hashes, words
from shipshape.llm.work import text_blocks

# Kinds of bytes; pairs of neighbouring kinds describe how a text is written.
_KINDS = np.full(256, 9, np.uint8)
for _kind, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
     b".,;:", b"!?", b"'\"()-", b"|<>{}[]\\/=_~`")
):
    _KINDS[list(_bytes)] = _kind
N_KINDS = 10
N_FEATURES = N_KINDS**2 + 9
#: Neighbouring bytes that are counted at once; each takes some 40 bytes of memory meanwhile.
COUNTED_BYTES = 1 << 18


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text of a block: pairs of kinds, repetition and lengths."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    kinds = _KINDS[data]
    codes = kinds * np.uint8(N_KINDS) + np.append(kinds[1:], np.uint8(3))[: len(kinds)]
    pairs = np.zeros((n, N_KINDS**2), np.int64)
    for start in range(0, len(codes), COUNTED_BYTES):
        part = codes[start : start + COUNTED_BYTES]
        rows = rows_of(offsets, np.arange(start, start + len(part)))
        first, last = rows[0], rows[-1] + 1
        found = np.bincount((rows - first) * N_KINDS**2 + part, minlength=(last - first) * N_KINDS**2)
        pairs[first:last] += found.reshape(last - first, -1)
    pairs = pairs / np.maximum(lengths, 1)[:, None]

    starts, ends = words(data, offsets)
    row = rows_of(offsets, starts)
    count = np.maximum(np.bincount(row, minlength=n), 1)
    hashes = span_hashes(data, starts, ends)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]
    couples = hashes + np.append(hashes[1:], np.uint64(0))[: len(row)] * np.uint64(3)

    def distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.append(True, (values[1:] != values[:-1]) | (of[1:] != of[:-1]))[: len(of)]
        return np.bincount(of[new], minlength=n)

    line_starts, line_ends = runs((data != 10) & (data != 13), offsets)
    line_row = rows_of(offsets, line_starts)
    lines = np.maximum(np.bincount(line_row, minlength=n), 1)
    other = np.stack(
        [
            np.log1p(count),
            np.bincount(row, ends - starts, n) / count / 10,
            np.bincount(row, (ends - starts == 1), n) / count,
            np.bincount(row, same, n) / count,
            distinct(hashes, row) / count,
            distinct(couples, row) / count,
            distinct(couples, row) / count * np.log1p(count) / 10,
            distinct(span_hashes(data, line_starts, line_ends), line_row) / lines,
            np.log1p(lengths / lines) / 10,
        ],
        axis=1,
    )
    return np.hstack([np.sqrt(pairs), other]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance that each text is good."""
        layer = np.tanh(_with_one((features - self.mean) / self.scale) @ self.hidden)
        return _sigmoid(_with_one(layer) @ self.output)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, epochs: int = 60, seed: int = 3
) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    ``prior`` is the share of good texts among the unlabelled ones.
    """
    rng = np.random.default_rng(seed)
    everything = np.vstack([positive, unlabelled])
    mean, scale = everything.mean(0), everything.std(0) + 0.02
    good, mixed = (_with_one((x - mean) / scale).clip(-8, 8) for x in (positive, unlabelled))
    weights = [rng.normal(0, 0.1, (good.shape[1], hidden)), np.zeros(hidden + 1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step, size = 0, 512
    for epoch in range(epochs):
        orders = [rng.permutation(len(x)) for x in (good, mixed)]
        for k in range(max(1, len(mixed) // size)):
            a = good[np.take(orders[0], range(k * size, (k + 1) * size), mode="wrap")]
            b = mixed[np.take(orders[1], range(k * size, (k + 1) * size), mode="wrap")]
            x = np.vstack([a, b])
            layer = np.tanh(x @ weights[0])
            p = _sigmoid(_with_one(layer) @ weights[1])
            p_good, p_mixed = p[:size], p[size:]
            # Derivatives of each mean loss with respect to the raw outputs.
            as_bad = -np.log1p(-p + 1e-12)
            bad_risk = as_bad[size:].mean() - prior * as_bad[:size].mean()
            slope_bad = np.concatenate([-prior * p_good, p_mixed]) / size
            slope_good = np.concatenate([prior * (p_good - 1), np.zeros(size)]) / size
            slope = slope_good + slope_bad if bad_risk >= 0 else -slope_bad
            back = np.outer(slope, weights[1][:-1]) * (1 - layer**2)
            grads = [x.T @ back + 1e-4 * weights[0], _with_one(layer).T @ slope + 1e-4 * weights[1]]
            step += 1
            rate = 0.004 * (1 - epoch / epochs) + 0.0002
            for w, g, m in zip(weights, grads, moments, strict=True):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[0], weights[1], prior)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            flat = pa.array(text_features(data, offsets).reshape(-1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1, dtype=np.int32) * N_FEATURES), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), lists], names=["trusted", "features"])


def fit_quality(
    docs: DataFrame,
    marks: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    mark_col: str = "quality",
    sample: int = 10_000,
    seed: int = 5,
) -> QualityModel:
    """Fit on at most ``sample`` trusted good texts and as many unlabelled ones.

    ``marks`` holds ids with 1 (good) or 0 (bad). Bad marks serve only to
    estimate the class prior; their texts are not learned from. Texts without
    a mark are the unlabelled ones; if there are none, all texts are. Marks of
    ids that ``docs`` lacks don't count. Where no text is marked as good, there
    is nothing to learn, and the model gives every text 0.5.
    """
    pick = F.xxhash64(F.lit(seed), F.col(id_col))
    ids = docs.select(id_col)
    marks = marks.where(F.col(mark_col).isNotNull()).select(F.col(id_col), F.col(mark_col).alias("mark")).join(ids, id_col, "left_semi")
    good = marks.where("mark = 1").select(id_col).distinct().orderBy(pick, id_col).limit(sample)
    prior = marks.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0]
    if not prior:
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros((N_FEATURES + 1, 1)), np.zeros(2), 0.5)
    unmarked = ids.join(marks, id_col, "left_anti").orderBy(pick, id_col).limit(sample)
    if unmarked.isEmpty():
        unmarked = ids.orderBy(pick, id_col).limit(sample)
    chosen = good.withColumn("trusted", F.lit(True)).unionByName(unmarked.withColumn("trusted", F.lit(False)))
    # At most 2 * sample ids, so the broadcast is bounded.
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    rows = texts.select("trusted", "text").mapInArrow(_feature_rows, "trusted boolean, features array<float>").toArrow()
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES).astype(np.float64)
    trusted = rows["trusted"].to_numpy()
    return fit_positive_unlabelled(features[trusted], features[~trusted], min(prior, 0.99))


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """Add every text's score from 0 to 1 to its row, without a join. Null texts count as empty."""
    at = docs.columns.index(text_col)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(at)):
                score = pa.array(model.score(text_features(data, offsets)), pa.float64())
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, score], names=[*rows.schema.names, score_col])

    return docs.mapInArrow(scores, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: the id under its own name and ``score`` from 0 to 1. Null texts count as empty."""
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    return add_quality(texts, model, "__text", "score").drop("__text")
