"""Phrase mining with word-level FM-indexes.

The corpus is cut into shards of bounded size. Each shard is indexed over word
ids in both reading directions: the Burrows-Wheeler transform gives, for the
interval of all places of a phrase, every word before it (or, read backwards,
after it) with its number of occurrences, and the interval of the longer
phrase. So phrases grow word by word, and only phrases that occur are seen. The
shards' counts are added up by Spark.

A phrase is at most as frequent as its parts. Frequent words, and then frequent
pairs, are marked in a bitmap of fixed size, and the shards extend only what is
marked. Chance hits in the bitmap cost work but never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.words import mixed, rows_of, runs, span_hashes
from shipshape.llm.work import text_blocks, text_bytes, written

#: Longest phrase in words; suffixes are sorted to this depth only.
DEPTH = 4
#: Bytes of text in a shard. A piece without any punctuation is never cut.
SHARD_BYTES = 2 << 20
#: Longs of the bitmap of frequent words or pairs.
FILTER_LONGS = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_APART = _BREAK.copy()
_APART[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_COUNTS = "lang string, phrase string, words int, a long"


@dataclass
class Shard:
    """Words of some documents as ids from 1; 0 stands where a piece ends."""

    sequence: np.ndarray
    words: pa.Array
    langs: pa.Array

    def hashes(self) -> np.ndarray:
        """A hash for each id, which is the same in all shards."""
        return np.append(np.zeros(1, np.uint64), word_hashes(self.langs, self.words))

    def table(self, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Phrases, one a row of ids, with their counts."""
        columns = [self.words.take(pa.array(ids - 1)) for ids in grams.T]
        phrases = pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0]
        length = pa.array(np.full(len(grams), grams.shape[1], np.int32))
        return pa.RecordBatch.from_arrays(
            [self.langs.take(pa.array(grams[:, 0] - 1)), phrases, length, pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "a"]
        )


def word_hashes(langs: pa.Array, words: pa.Array) -> np.ndarray:
    """A hash of each word of a language."""
    lang, word = (span_hashes(data, at[:-1], at[1:]) for data, at in map(text_bytes, (langs, words)))
    return mixed(lang * np.uint64(0x9E3779B97F4A7C15) + word)


def gram_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their words."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total


def _slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text that is too long for a shard where pieces end."""
    if len(offsets) > 2 or len(data) <= SHARD_BYTES:
        yield data, offsets
        return
    start = 0
    while start < len(data):
        stop = start + SHARD_BYTES
        if stop < len(data):
            ends = np.flatnonzero(_BREAK[data[start:stop]])
            if len(ends):
                stop = start + int(ends[-1]) + 1
            else:
                later = np.flatnonzero(_BREAK[data[stop:]])
                stop = stop + int(later[0]) + 1 if len(later) else len(data)
        part = data[start:stop]
        yield part, np.array([0, len(part)])
        start = stop


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Read batches of (lang, text) as shards."""
    for batch in batches:
        for first, end, block, block_offsets in text_blocks(batch.column(1), SHARD_BYTES):
            langs = batch.column(0).slice(first, end - first).dictionary_encode()
            for data, offsets in _slices(block, block_offsets):
                data = _LOWER[data]
                inside = ~_APART[data]
                starts, ends = runs(inside, offsets)
                if not len(starts):
                    continue
                at = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
                texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(data[inside])).dictionary_encode()
                row = rows_of(offsets, starts)
                lang = langs.indices.to_numpy()[row].astype(np.int64)
                ids, sequence = np.unique(lang * len(texts.dictionary) + texts.indices.to_numpy(), return_inverse=True)
                piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts) + row
                apart = np.cumsum(np.append(True, piece[1:] != piece[:-1]))
                spread = np.zeros(len(starts) + apart[-1] + 1, np.int64)
                spread[np.arange(len(starts)) + apart] = sequence + 1
                lang, word = np.divmod(ids, len(texts.dictionary))
                yield Shard(spread, texts.dictionary.take(pa.array(word)), langs.dictionary.take(pa.array(lang)))


class Direction:
    """Burrows-Wheeler transform of a sequence whose suffixes are sorted by ``DEPTH`` ids."""

    def __init__(self, sequence: np.ndarray):
        _, pairs = np.unique(sequence * (sequence.max() + 1) + np.roll(sequence, -1), return_inverse=True)
        order = np.argsort(pairs * (pairs.max() + 1) + np.roll(pairs, -2), kind="stable")
        self.before = sequence[order - 1]
        self.step = np.empty(len(order), np.int64)  # where each suffix stands once the id before it is added
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(order))


@dataclass
class Phrases:
    """Phrases of one length: their ids, and where their places begin in each direction's order."""

    grams: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.grams[keep], self.forward[keep], self.backward[keep], self.counts[keep])


class WordIndex:
    """FM-index that extends phrases on either side."""

    def __init__(self, sequence: np.ndarray):
        self.sequence, self.size = sequence, int(sequence.max()) + 1
        self.occurrences = np.bincount(sequence, minlength=self.size)

    @cached_property
    def forward(self) -> Direction:
        return Direction(self.sequence)

    @cached_property
    def backward(self) -> Direction:
        return Direction(self.sequence[::-1])

    def words(self) -> Phrases:
        ids = np.flatnonzero(self.occurrences[1:]) + 1
        first = (np.cumsum(self.occurrences) - self.occurrences)[ids]
        return Phrases(ids[:, None], first, first, self.occurrences[ids])

    def extended(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases with one more word on the left or on the right."""
        side = self.forward if left else self.backward
        near, far = (phrases.forward, phrases.backward) if left else (phrases.backward, phrases.forward)
        total = np.cumsum(phrases.counts)
        owner = np.repeat(np.arange(len(near)), phrases.counts)
        places = np.arange(len(owner)) + np.repeat(near - total + phrases.counts, phrases.counts)
        found, first, counts = np.unique(owner * self.size + side.before[places], return_index=True, return_counts=True)
        owner, word = np.divmod(found, self.size)
        # In the other direction the places of a phrase are sorted by this very word.
        smaller = np.cumsum(counts) - counts - (total - phrases.counts)[owner]
        near, far = side.step[places[first]], far[owner] + smaller
        columns = [word[:, None], phrases.grams[owner]]
        grown = Phrases(np.hstack(columns if left else columns[::-1]), *((near, far) if left else (far, near)), counts)
        return grown.where(word > 0)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(64 * len(bitmap))
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _bitmap(grams: DataFrame) -> np.ndarray:
    """The bitmap of frequent words or pairs: at most ``FILTER_LONGS`` rows reach the driver."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words = pc.split_pattern(batch["phrase"], " ")
                hashes = word_hashes(batch["lang"].take(pc.list_parent_indices(words)), words.flatten())
                bit = gram_hashes(list(hashes.reshape(len(batch), -1).T)) % np.uint64(64 * FILTER_LONGS)
                yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int64)), pa.array((bit & np.uint64(63)).astype(np.int32))], names=["place", "bit"])

    longs = grams.select("lang", "phrase").mapInArrow(places, "place long, bit int")
    found = longs.groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_LONGS, np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        counts = np.bincount(shard.sequence)
        yield shard.table(np.arange(1, len(counts))[:, None], counts[1:])


def _indexed(shard: Shard, hashes: np.ndarray, frequent: np.ndarray) -> WordIndex | None:
    """Index a shard in which rare words separate pieces, too."""
    sequence = np.where(frequent[shard.sequence], shard.sequence, 0)
    sequence = sequence[np.append(True, (sequence[1:] > 0) | (sequence[:-1] > 0))]
    return WordIndex(sequence) if sequence.any() else None


def phrase_counts(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of up to four words that occur ``min_count`` times in their language.

    ``docs`` has lang and text. Returns (lang, phrase, words, a) and the number
    of all words of each language (lang, n).
    """
    context = docs.sparkSession.sparkContext

    def summed(counts: DataFrame, label: str) -> DataFrame:
        total = counts.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
        return written(total.where(F.col("a") >= min_count), label)

    every = written(docs.mapInArrow(_word_counts, _COUNTS), "shard-words")
    sizes = every.groupBy("lang").agg(F.sum("a").alias("n"))
    words = summed(every, "frequent-words")
    frequent_words = context.broadcast(_bitmap(words))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            hashes = shard.hashes()
            index = _indexed(shard, hashes, _marked(frequent_words.value, gram_hashes([hashes])))
            if index:
                pairs = index.extended(index.words(), left=True)
                yield shard.table(pairs.grams, pairs.counts)

    pairs = summed(docs.mapInArrow(count_pairs, _COUNTS), "frequent-pairs")
    frequent_pairs = context.broadcast(_bitmap(pairs))

    def count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            hashes = shard.hashes()
            index = _indexed(shard, hashes, _marked(frequent_words.value, gram_hashes([hashes])))
            if not index:
                continue
            phrases, left = index.words(), True
            for length in range(2, DEPTH + 1):
                phrases = index.extended(phrases, left)
                new = phrases.grams[:, :2] if left else phrases.grams[:, -2:]
                phrases = phrases.where(_marked(frequent_pairs.value, gram_hashes([hashes[new[:, 0]], hashes[new[:, 1]]])))
                if length > 2:
                    yield shard.table(phrases.grams, phrases.counts)
                left = not left

    longer = summed(docs.mapInArrow(count_longer, _COUNTS), "frequent-phrases")
    return words.unionByName(pairs).unionByName(longer), sizes


def collocations(
    docs: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The phrases of two to four words whose words belong together, best first in each language.

    A phrase cut in two parts scores 2,000,000 times its count divided by the
    sum of its parts' counts, rounded down; the worst cut counts. A phrase is
    left out if ``covered`` hundredths of its occurrences lie within one longer
    phrase. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the parts'
    counts ``l`` and ``r``, the language's words ``n``, and ``score``.

    A-Z count as lower case; phrases don't cross punctuation or line breaks.
    Documents without a language form one of their own, ``und``; null texts
    have no words. Repeated rows count each time. Ties go to the more frequent
    phrase, then to the first in byte order.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    counts, sizes = phrase_counts(texts, min_count)
    counts = written(counts, "phrase-counts")
    parts = counts.select("lang", "phrase", "a")

    # One word more on either side is enough to look at: a phrase is at most as frequent as what it contains.
    words = F.split("phrase", " ")
    shorter = [F.array_join(F.slice(words, start, F.col("words") - 1), " ") for start in (1, 2)]
    longest = counts.where("words > 2").select("lang", F.explode(F.array(*shorter)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = (
        counts.where("words > 1")
        .join(longest, ["lang", "phrase"], "left")
        .where(F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20)) * 100 < CAST(a AS DECIMAL(20)) * {int(covered)}"))
        .drop("longer")
    )
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
        .withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
        .join(parts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(CAST(a AS DECIMAL(20)) * 2000000) DIV (CAST(l AS DECIMAL(20)) + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(sizes, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
