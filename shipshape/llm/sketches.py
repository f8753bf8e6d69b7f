"""Small bitmaps of sets that bound how similar two sets can be.

Each element flips one bit of its set's bitmap. What two sets share cancels out
when their bitmaps are compared, so the bits that differ are never more than
the elements that only one of them has. Too many such bits prove that two sets
are not similar; the bitmaps never rule out a similar pair.
"""

from __future__ import annotations

import numpy as np

#: Bitmaps have a power of two of 64-bit words, at least one.
WORD = 64
#: 64-bit words that are compared at once.
AT_ONCE = 1 << 21


def parity_sketches(elements: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of sets of hashes, one after another, and where each begins.

    ``at`` says where the sets begin in ``elements``. A bitmap has about as many
    bits as its set has elements, and at least 64.
    """
    sizes = np.diff(at)
    bits = WORD << np.ceil(np.log2(np.maximum(sizes / WORD, 1))).astype(np.int64)
    ends = np.append(0, np.cumsum(bits))
    place = (elements >> np.uint64(20)) & np.repeat(bits - 1, sizes).astype(np.uint64)
    flips = np.bincount(place.astype(np.int64) + np.repeat(ends[:-1], sizes), minlength=int(ends[-1]))
    return np.packbits((flips & 1).astype(bool), bitorder="little"), ends // 8


def maybe_similar(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets may have a Jaccard similarity of ``percent`` hundredths to another one.

    Leaves out no set that has; equal sets count as similar.
    """
    words = [np.frombuffer(s, np.uint64) for s in sketches]
    widths = np.array([len(w) for w in words])
    found = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        # Larger sets are compared at this width too: their bitmaps fold up to it.
        others = np.flatnonzero((widths >= width) & (sizes * percent <= 100 * sizes[own].max()))
        table = np.stack([np.bitwise_xor.reduce(words[i].reshape(-1, width), axis=0) for i in others])
        rows = np.searchsorted(others, own)
        strip = max(1, AT_ONCE // (len(others) * min(int(width), 64)))
        for top in range(0, len(own), strip):
            mine = own[top : top + strip]
            differ = np.zeros((len(mine), len(others)), np.int64)
            step = max(1, AT_ONCE // differ.size)
            for left in range(0, width, step):
                part = table[:, left : left + step]
                differ += np.bitwise_count(part[rows[top : top + strip], None] ^ part[None]).sum(2, dtype=np.int64)
            np.maximum(differ, np.abs(sizes[mine, None] - sizes[others]), out=differ)
            similar = differ * (100 + percent) <= (sizes[mine, None] + sizes[others]) * (100 - percent)
            similar[np.arange(len(mine)), rows[top : top + strip]] = False
            found[mine] |= similar.any(1)
            found[others] |= similar.any(0)
    return found
