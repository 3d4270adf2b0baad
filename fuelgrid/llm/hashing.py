"""Hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: ASCII capitals to small letters; all other bytes stay.
LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


class WordHashes(dict):
    """64-bit hashes of words, looked up far faster than computed; emptied when ``limit`` words are in it."""

    def __init__(self, limit: int = 500_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of each run of ``left`` followed by that of ``right``."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words, by doubling."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs, size, done, out = words, 1, 0, np.zeros(count, np.uint64)
    while done < length:
        if length & size:
            out = joined(out, runs[done : done + count])
            done += size
        if done < length:
            runs, size = joined(runs[:-size], runs[size:]), 2 * size
    return out
