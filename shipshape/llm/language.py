"""Word-level language labels for code-switched text by a linear-chain conditional random field.

A word's evidence comes from its letter trigrams, its beginning and end, and a
lexicon of frequent words; learned transitions say how readily a text changes
language. Forward-backward gives each word's chances over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.words import rows_of, runs, span_hashes
from shipshape.llm.work import BLOCK_BYTES, text_blocks, text_bytes

#: Rows of the table of hashed trigrams, beginnings and ends.
TABLE_ROWS = 1 << 15
#: Words that are scanned in one go; longer texts are joined from such segments.
SEGMENT = 48
UNDETERMINED = "und"

_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[128:] = True


@dataclass
class WordFeatures:
    """The words of a block: where they are and what marks them."""

    row: np.ndarray  # text of each word
    grams: np.ndarray  # table row of each letter's trigram
    first_gram: np.ndarray  # first trigram of each word
    affixes: np.ndarray  # table rows of each word's beginning and end
    hashes: np.ndarray


def _slot(a: np.ndarray, b: np.ndarray, c: np.ndarray, kind: int) -> np.ndarray:
    code = (((a.astype(np.uint32) << 8 | b) << 8 | c) + np.uint32(kind << 24)) * np.uint32(2654435761)
    return (code >> np.uint32(17)).astype(np.int64) % TABLE_ROWS


def word_features(data: np.ndarray, offsets: np.ndarray) -> WordFeatures:
    """Words (runs of letters) of lower-cased texts with their features."""
    letters = _LETTER[data]
    starts, ends = runs(letters, offsets)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    kept = data[letters]
    left = np.repeat(ends, lengths) - np.flatnonzero(letters)  # letters up to the word's end
    second = np.where(left > 1, np.append(kept[1:], 0)[: len(kept)], 0)
    third = np.where(left > 2, np.append(kept[2:], (0, 0))[: len(kept)], 0)

    def letter(k: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return np.where(inside, kept[np.clip(k, 0, max(len(kept) - 1, 0))], 0) if len(kept) else kept

    last = first + lengths - 1
    begin = _slot(letter(first, lengths > 0), letter(first + 1, lengths > 1), letter(first + 2, lengths > 2), 1)
    end = _slot(letter(last, lengths > 0), letter(last - 1, lengths > 1), letter(last - 2, lengths > 2), 2)
    return WordFeatures(
        rows_of(offsets, starts), _slot(kept, second, third, 0), first, np.stack([begin, end]), span_hashes(data, starts, ends)
    )


@dataclass
class LanguageModel:
    labels: list[str]
    table: np.ndarray  # TABLE_ROWS x labels
    lexicon: np.ndarray  # sorted hashes of frequent words
    lexicon_weights: np.ndarray  # one row per frequent word and one for all others
    transitions: np.ndarray  # labels x labels

    def lexicon_rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.lexicon, hashes), max(len(self.lexicon) - 1, 0))
        known = self.lexicon[at] == hashes if len(self.lexicon) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.lexicon))

    def evidence(self, words: WordFeatures) -> np.ndarray:
        """Weight of each label for each word."""
        grams = np.add.reduceat(self.table[words.grams], words.first_gram, axis=0)
        return grams + self.table[words.affixes].sum(0) + self.lexicon_weights[self.lexicon_rows(words.hashes)]


def forward_backward(evidence: np.ndarray, transitions: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label for each word, and the expected number of each transition.

    ``row`` is each word's text, in order. Texts are cut into segments that
    advance together; a segment's product of steps carries what comes before
    and after it, so the result is that of one pass over the whole text.
    """
    k = evidence.shape[1]
    counts = np.bincount(row) if len(row) else np.zeros(0, int)
    counts = counts[counts > 0]
    firsts = np.cumsum(counts) - counts
    pieces = -(-counts // SEGMENT)
    text_of = np.repeat(np.arange(len(counts)), pieces)
    number = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begins = firsts[text_of] + number * SEGMENT
    sizes = np.minimum(SEGMENT, firsts[text_of] + counts[text_of] - begins)
    step = np.exp(transitions)
    scaled = np.exp(evidence - evidence.max(1, keepdims=True))
    length = int(sizes.max(initial=0))
    at = np.minimum(begins[:, None] + np.arange(length), max(len(evidence) - 1, 0))
    real = np.arange(length) < sizes[:, None]
    signs = np.where(real[:, :, None], scaled[at], 1.0)

    product = np.broadcast_to(np.eye(k), (len(begins), k, k)).copy()
    for t in range(length):
        now = (product @ step) * signs[:, t, None, :]
        now /= now.max((1, 2), keepdims=True)
        product = np.where(real[:, t, None, None], now, product)
    incoming, outgoing = np.full((len(begins), k), 1 / k), np.ones((len(begins), k))
    order = np.argsort(number, kind="stable")
    edges = np.searchsorted(number[order], np.arange(number.max(initial=0) + 2))
    for j in range(1, len(edges) - 1):
        these = order[edges[j] : edges[j + 1]]
        incoming[these] = _unit(np.einsum("si,sij->sj", incoming[these - 1], product[these - 1]))
    for j in range(len(edges) - 2, 0, -1):
        these = order[edges[j] : edges[j + 1]]
        outgoing[these - 1] = _unit(np.einsum("sij,sj->si", product[these], outgoing[these]))

    forward = np.empty((length + 1, len(begins), k))
    forward[0] = incoming
    for t in range(length):
        forward[t + 1] = np.where(real[:, t, None], _unit((forward[t] @ step) * signs[:, t]), forward[t])
    chances, moves, backward = np.empty_like(evidence), np.zeros((k, k)), outgoing
    for t in range(length - 1, -1, -1):
        on = real[:, t]
        chances[at[on, t]] = _unit(forward[t + 1][on] * backward[on])
        ahead = signs[:, t] * backward
        total = np.einsum("si,ij,sj->s", forward[t], step, ahead)
        moves += step * (forward[t][on] / total[on, None]).T.dot(ahead[on])
        backward = np.where(on[:, None], _unit(ahead @ step.T), backward)
    return chances, moves


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(-1, keepdims=True), 1e-300)


def fit_language_model(snippets: list[tuple[str, str]], rounds: int = 40, seed: int = 11) -> LanguageModel:
    """Maximise the likelihood of the labels of (text, language) snippets.

    Three snippets at a time are joined into one code-switched text, so that
    the transitions between languages are learned too. Where no snippet has a
    letter, the model knows no language and every text is ``und``.
    """
    labels = sorted({lang for _, lang in snippets})
    shuffled = [snippets[i] for i in np.random.default_rng(seed).permutation(len(snippets))]
    data, offsets = text_bytes(pc.utf8_lower(pa.array([text for text, _ in shuffled], pa.string())))
    words = word_features(data, offsets)
    if not len(words.row):
        return LanguageModel([UNDETERMINED], np.zeros((TABLE_ROWS, 1)), words.hashes, np.zeros((1, 1)), np.zeros((1, 1)))
    gold = np.array([labels.index(lang) for _, lang in shuffled])[words.row]
    text = words.row // 3
    hashes, counts = np.unique(words.hashes, return_counts=True)
    k, lexicon = len(labels), hashes[counts >= 3]
    model = LanguageModel(labels, np.zeros((TABLE_ROWS, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    lexicon_rows = model.lexicon_rows(words.hashes)
    gram_word = np.repeat(np.arange(len(gold)), np.diff(np.append(words.first_gram, len(words.grams))))
    same = text[1:] == text[:-1]
    observed = np.zeros((k, k))
    np.add.at(observed, (gold[:-1][same], gold[1:][same]), 1)
    grown = [np.full_like(w, 1e-6) for w in (model.table, model.lexicon_weights, model.transitions)]

    def gathered(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(rows, values[:, j], size) for j in range(k)], axis=1)

    for _ in range(rounds):
        chances, moves = forward_backward(model.evidence(words), model.transitions, text)
        miss = -chances
        miss[np.arange(len(gold)), gold] += 1
        steps = [
            gathered(words.grams, miss[gram_word], TABLE_ROWS)
            + gathered(words.affixes[0], miss, TABLE_ROWS)
            + gathered(words.affixes[1], miss, TABLE_ROWS)
            - 0.05 * model.table,
            gathered(lexicon_rows, miss, len(lexicon) + 1) - 0.05 * model.lexicon_weights,
            observed - moves * observed.sum() / max(moves.sum(), 1e-9) - 0.05 * model.transitions,
        ]
        for weights, slope, past in zip((model.table, model.lexicon_weights, model.transitions), steps, grown, strict=True):
            past += slope**2
            weights += 0.3 * slope / np.sqrt(past)
    return model


def learn_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    snippet_chars: int = 300,
    seed: int = 7,
) -> LanguageModel:
    """Fit on at most ``per_language`` snippets of each language, taken at random places of random texts.

    The texts with the smallest hashes of their ids are taken. Counting the
    languages first tells how small these are, so that few others are ranked.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    place = 1 + F.pmod(draw, F.greatest(F.length(text_col) - snippet_chars, F.lit(1)))
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    # One row a language, as many as the model has columns of weights.
    counts = usable.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("texts"), F.min(draw).alias("smallest"))
    share = F.least(F.lit(1.0), F.lit(4.0 * per_language + 100) / F.col("texts"))
    snippets = usable.select(
        F.substring(F.col(text_col), place.cast("int"), F.lit(snippet_chars)).alias("snippet"), F.col(lang_col).alias("lang"), draw.alias("draw")
    )
    near_start = snippets.join(F.broadcast(counts), "lang").where((F.col("draw") <= -(2.0**63) + 2.0**64 * share) | (F.col("draw") == F.col("smallest")))
    order = Window.partitionBy("lang").orderBy("draw", "snippet")
    chosen = near_start.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).orderBy("lang", "n")
    rows = chosen.select("snippet", "lang").toArrow().to_pylist()
    return fit_language_model([(r["snippet"], r["lang"]) for r in rows])


_SPANS = pa.struct([("lang", pa.string()), ("words", pa.int32())])


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every word of every text.

    Returns the id under its own name, ``lang`` (of most words), ``score`` (its
    expected share of the words) and ``spans`` (runs of words in one language:
    ``lang``, ``words``). Texts that are null or have no letter are ``und``
    with score 0 and no spans; so are all texts if the model knows no language.
    """
    limit = max(1 << 16, BLOCK_BYTES * 4 // max(4, len(model.labels)))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.labels, UNDETERMINED], dtype=object)
        for batch in batches:
            text = pc.utf8_lower(batch.column(1))
            lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(text, limit):
                n, words = end - first, word_features(data, offsets)
                shares, best = np.zeros((n, len(model.labels))), np.zeros(0, int)
                if len(words.row):
                    chances, _ = forward_backward(model.evidence(words), model.transitions, words.row)
                    best = chances.argmax(1)
                    shares = np.stack([np.bincount(words.row, c, n) for c in chances.T], axis=1)
                shares /= np.maximum(shares.sum(1, keepdims=True), 1e-12)
                on = lettered[first:end] & (model.labels != [UNDETERMINED])
                keep = on[words.row]
                row, best = words.row[keep], best[keep]
                new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (best[1:] != best[:-1]))[: len(row)])
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[best[new]], pa.string()), pa.array(np.diff(np.append(new, len(row))), pa.int32())],
                    fields=list(_SPANS),
                )
                span_offsets = pa.array(np.searchsorted(row[new], np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(names[np.where(on, shares.argmax(1), len(model.labels))], pa.string()),
                        pa.array(np.where(on, shares.max(1), 0.0)),
                        pa.ListArray.from_arrays(span_offsets, spans),
                    ],
                    names=["id", "lang", "score", "spans"],
                )

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, lang string, score double, spans array<struct<lang: string, words: int>>"
    return texts.mapInArrow(labelled, schema).withColumnRenamed("id", id_col)
