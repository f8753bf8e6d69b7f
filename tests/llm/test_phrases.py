"""Phrase mining against counting every phrase in plain Python.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shipshape.llm import phrases
from shipshape.llm.phrases import WordIndex, collocations

SCHEMA = "lang string, text string, phrase string, n string, score double"


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    return counts


def expected(rows, min_count, top):
    out = []
    for lang, counts in plain_counts(rows).items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        common = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        hidden = set()
        for p, a in common.items():
            for k in range(2, len(p)):
                hidden |= {p[i : i + k] for i in range(len(p) - k + 1) if 100 * a >= 80 * counts[p[i : i + k]]}
        found = []
        for p, a in common.items():
            if p not in hidden:
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = ["Red", "green", "blue", "é", "日本", "a", "b", "word's", "new york", "in spite of the", "\x00", "x y"]
    rows = [(rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60)))) for _ in range(n)]
    return [(*r, "x", "y", 1.0) for r in [*rows, *rows[:5], ("en", None), (None, ""), ("de", " . ,\n"), ("en", "in spite of the rain " * 5000)]]


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (2, 50), (1, 7)])
def test_equals_counting_every_phrase(spark, min_count, top):
    rows = made_up_rows(min_count, 300)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), min_count, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, min_count, top)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_extends_on_both_sides():
    rng = np.random.default_rng(3)
    sequence = np.append(np.append(0, rng.integers(0, 6, 3000)), 0)
    index = WordIndex(sequence)
    for sides in ([True, True, True], [False, False, False], [True, False, True], [False, True, True]):
        found = index.words()
        for left in sides:
            found = index.extended(found, left)
        grams = np.lib.stride_tricks.sliding_window_view(sequence, 4)
        want = Counter(map(tuple, grams[(grams > 0).all(1)].tolist()))
        assert dict(zip(map(tuple, found.grams.tolist()), found.counts.tolist(), strict=True)) == want


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 50)
    data = np.frombuffer(b"one two three. " * 40 + b"long " * 30 + b", end of it", np.uint8)
    parts = [bytes(d) for d, _ in phrases._slices(data, np.array([0, len(data)]))]
    assert b"".join(parts) == bytes(data)
    assert all(p[-1:] in b".," for p in parts[:-1]) and max(len(p) for p in parts[:-2]) <= 50
