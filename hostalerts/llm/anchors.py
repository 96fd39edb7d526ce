"""Anchors: a content-chosen few of a text's suffixes, enough to find every match.

Among the short strings that start in a window of ``MATCH`` bytes, the one with the
least hash is the window's anchor.  Equal windows have equal anchors at equal places,
wherever they stand, so suffixes that start at anchors are all that an index needs.
Neighbouring windows mostly share their anchor; such a run of windows is one entry.
"""

from __future__ import annotations

import numpy as np

MATCH = 100
SHORT, WIDE = 32, 64
REACH = MATCH - SHORT + 1
PLACE_BITS = 20
PART = 1 << PLACE_BITS

_rng = np.random.default_rng(9)
BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _rng.integers(0, 1 << 63, 9, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``SHORT`` and of the ``WIDE`` bytes that start at each place."""
    wide, size, short = BYTE[text], 1, None
    for factor in FACTORS[:6]:
        wide = wide[:-size] * factor + wide[size:]
        size *= 2
        if size == SHORT:
            short = scrambled(wide)
    return short, wide


def stretch(wide: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of what lies between places ``WIDE`` to twice as many bytes apart."""
    return scrambled(wide[start] * FACTORS[7] + wide[end - WIDE])


def covering(wide: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Hashes of all that the windows from ``first`` to ``last`` cover, and of how
    these lie around ``place``."""
    whole = stretch(wide, first, first + MATCH) * FACTORS[8] + stretch(wide, last, last + MATCH)
    return scrambled(whole) + (place - first).astype(np.uint64) * FACTORS[0] + (last - first).astype(np.uint64)


def anchor(short: np.ndarray, first: int) -> int:
    """The anchor of the window that starts at ``first``."""
    return first + int((short[first : first + REACH] >> np.uint64(PLACE_BITS)).argmin())


def runs(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of one text: each run's anchor hash, the hash of all it covers, and its first
    and last window start."""
    found = []
    for base in range(0, max(1, len(text) - MATCH + 1), PART - MATCH):
        part = text[base : base + PART - 1]
        if len(part) < MATCH:
            break
        short, wide = hashes(part)
        least = (short & ~np.uint64(PART - 1)) | np.arange(len(short), dtype=np.uint64)
        size, count = 1, len(part) - MATCH + 1
        while 2 * size <= REACH:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = REACH - size
        at = (np.minimum(least[:count], least[rest : rest + count]) & np.uint64(PART - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.append(first[1:], len(at)) - 1
        found.append((short[at[first]], covering(wide, first, last, at[first]), first + base, last + base))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))
