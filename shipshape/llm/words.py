"""Words and hashes of text buffers, for whole blocks of documents at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
#: A random number for each byte value.
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
#: Bytes that are hashed at once: the length of the tables of powers.
_REACH = 1 << 18


def _powers(base: int) -> np.ndarray:
    factors = np.full(_REACH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_MULTIPLIER), _powers(_INVERSE)


def rows_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that each byte position belongs to."""
    return np.searchsorted(offsets, positions, side="right") - 1


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of marked bytes; runs end where a row ends."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than ASCII white space."""
    return runs(~_SPACE[data], offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits; one to one."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span: equal for equal bytes, wherever they stand.

    Starts and ends rise. Memory does not depend on the length of the data.
    """
    sums, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        base = int(starts[first])
        last = int(np.searchsorted(ends, base + _REACH, side="right"))
        if last > first:
            part = data[base : ends[last - 1]]
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _POWERS[: len(part)])))
            begin = starts[first:last] - base
            sums[first:last] = (total[ends[first:last] - base] - total[begin]) * _INVERSES[np.minimum(begin, _REACH - 1)]
            first = last
        else:  # one long span, piece by piece
            value = 0
            for at in range(base, int(ends[first]), _REACH):
                part = data[at : min(at + _REACH, int(ends[first]))]
                value += int((_BYTES[part] * _POWERS[: len(part)]).sum()) * pow(_MULTIPLIER, at - base, 2**64)
            sums[first] = value % 2**64
            first += 1
    return mixed(sums + (ends - starts).astype(np.uint64))
