"""Bitmaps of sets never rule out similar sets, and rule out most others."""

import numpy as np
import pytest

from shipshape.llm import sketches


@pytest.mark.parametrize("percent,at_once", [(80, 1 << 21), (90, 50), (30, 7)])
def test_bitmaps_rule_out_only_sets_without_a_similar_one(monkeypatch, percent, at_once):
    monkeypatch.setattr(sketches, "AT_ONCE", at_once)
    rng = np.random.default_rng(percent)
    draw = lambda n: set(rng.integers(0, 2**63, n).tolist())
    sets = [draw(n) for n in (1, 1, 5, 63, 64, 65, 130, 300, 700, 3000) for _ in range(3)]
    for s in sets[3:24:2]:  # near copies, some of which pass a power of two
        sets.append(set(sorted(s)[len(s) // 25 :]) | draw(len(s) // 25))
    sets.append(set(sets[9]))
    at = np.append(0, np.cumsum([len(s) for s in sets]))
    bits, begins = sketches.parity_sketches(np.concatenate([sorted(s) for s in sets]).astype(np.uint64), at)
    found = sketches.maybe_similar(np.diff(at), [bits[a:b].tobytes() for a, b in zip(begins, begins[1:])], percent)
    similar = [any(100 * len(a & b) >= percent * len(a | b) for b in sets if b is not a) for a in sets]
    assert not (np.array(similar) & ~found).any() and sum(similar) >= 10
    assert percent < 80 or (found & ~np.array(similar)).sum() <= 3


def test_no_sets():
    bits, begins = sketches.parity_sketches(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    assert len(bits) == 0 and begins.tolist() == [0]
    bits, begins = sketches.parity_sketches(np.zeros(0, np.uint64), np.zeros(3, np.int64))  # two empty sets
    assert begins.tolist() == [0, 8, 16] and not bits.any()
