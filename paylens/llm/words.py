"""Hashes of words and word sequences, for many texts at once."""

from __future__ import annotations

from functools import cache, lru_cache

import numpy as np

SLICE = 500_000


@cache
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value for each byte (A-Z as a-z), and which are white space."""
    values = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return values, space


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(count, b, dtype=np.uint64)) for b in (base, pow(base, -1, 2**64)))


class HashedWords:
    """The words of texts: runs of anything but white space, A-Z as a-z.

    Words ``first[n]`` to ``last[n] - 1`` belong to text ``n``."""

    def __init__(self, texts: list[str]):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([*encoded, b""]), dtype=np.uint8)
        ends = np.cumsum([len(t) + 1 for t in encoded])
        values, space = _byte_values()
        white = space[data]
        after_white = np.concatenate([[True], white[:-1]])
        starts = np.flatnonzero(~white & after_white)
        # Words follow each other with one separator, whatever white space is between.
        kept = ~(white & after_white)
        place = np.cumsum(kept) - 1
        power, self.inverse = _powers(1 << max(SLICE, len(data)).bit_length())
        stream = values[data[kept]]
        stream[white[kept]] = values[0x20]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(stream * power[: len(stream)])])
        self.at = np.concatenate([place[starts], [len(stream)]])
        self.first = np.searchsorted(starts, np.concatenate([[0], ends[:-1]]))
        self.last = np.concatenate([self.first[1:], [len(starts)]])

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """64-bit hashes of the text between places (``at`` holds where each word begins)."""
        found = (self.sums[high] - self.sums[low]) * self.inverse[low]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))
