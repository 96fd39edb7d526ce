"""Word shingles of a text as 64-bit hashes, and their one-permutation sketch."""

from __future__ import annotations

import numpy as np
import xxhash

from hostalerts.llm.memory import Memory

SIZE = 5
BINS = 128
#: A pair as similar as asked may share no band in at most this share of cases.
MISSED = 1e-6


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_rng = np.random.default_rng(5)
PLACES = _rng.integers(0, 1 << 63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_PLACES = _rng.integers(0, 1 << 63, BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Where an empty bin looks for a value, attempt by attempt.
DONORS = _rng.integers(0, BINS, (4 * BINS, BINS))


def band_rows(percent: int) -> int:
    """The most bins a band can have, so that pairs ``percent`` similar still meet."""
    for rows in range(BINS, 1, -1):
        if (1 - (percent / 100) ** rows) ** (BINS // rows) < MISSED:
            return rows
    return 1


class Shingler:
    """Turns UTF-8 texts into sorted arrays of distinct shingle hashes."""

    def __init__(self):
        self.word = Memory(lambda word: xxhash.xxh3_64_intdigest(word), limit=100_000)

    def __call__(self, text: bytes | None) -> np.ndarray:
        # On bytes, lower() changes A to Z only and split() knows ASCII white space only.
        words = (text or b"").lower().split()
        hashes = np.fromiter(map(self.word.__getitem__, words), np.uint64, len(words))
        if len(words) < SIZE:
            if not words:
                return hashes
            return mixed((hashes * PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
        count = len(words) - SIZE + 1
        total = hashes[:count] * PLACES[0]
        for place in range(1, SIZE):
            total += hashes[place : place + count] * PLACES[place]
        return np.unique(mixed(total))


def bands(shingles: np.ndarray, rows: int) -> np.ndarray:
    """Band keys of a set: the least hash in each of ``BINS`` bins, empty bins filled
    from others by a fixed random search, and the bins hashed in groups of ``rows``."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[filled] = shingles[first]  # sorted, so the first of a bin is its least
    empty = np.ones(BINS, bool)
    empty[filled] = False
    missing = np.flatnonzero(empty)
    for attempt in DONORS:
        if not len(missing):
            break
        donor = attempt[missing]
        found = ~empty[donor]
        values[missing[found]] = values[donor[found]]
        missing = missing[~found]
    if len(missing):
        values[missing] = shingles[0]
    count = BINS // rows
    groups = mixed(values[: count * rows].reshape(count, rows)) * BAND_PLACES[:rows]
    return mixed(groups.sum(1) + np.arange(count, dtype=np.uint64)).view(np.int64)
