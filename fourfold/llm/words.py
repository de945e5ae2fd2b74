"""Words of whole texts as 64-bit hashes, and filters of fixed size for large sets of hashes.

A word is a run of digits, letters a-z (capitals count as small ones) and non-ASCII characters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122))
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHasher:
    """Finds the words of a text with array operations over its bytes."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end of each word."""
        raw = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff(_IN_WORD[raw], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(raw) >= len(self.powers):
            size = 2 * len(raw) + 1
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 2**64)
            self.inverse = np.cumprod(steps)
        # The sum over a word of code times power, moved back to the word's start, depends on its bytes alone.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[_LOWER[raw]] * self.powers[:len(raw)])])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts]), starts, ends


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted hashes; of fewer words, the one run of all."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return np.unique(mix(out))


class HashFilter:
    """A bit for each group of hashes: tells most values outside of a set from those inside, in half a megabyte.

    Its size doesn't depend on the set's, so it can go to every task; what passes still needs an exact join.
    """

    BITS = 22

    def __init__(self, hashes: DataFrame):
        """``hashes``: one column of evenly spread 64-bit integers, of any number of rows. At most one row a bit is collected."""
        bit = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - self.BITS).cast("int").alias("bit")
        held = np.zeros(1 << self.BITS, bool)
        held[hashes.select(bit).distinct().where("bit IS NOT NULL").toArrow()["bit"].to_numpy()] = True
        self.packed = np.packbits(held)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each unsigned hash may be in the set."""
        bits = (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        return (self.packed[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1
