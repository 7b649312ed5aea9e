"""Word hashes for tasks that run in Python.

Words are runs of bytes between ASCII white space, with A-Z lower-cased; hashes
are the same in every process.
"""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """Hashes by word, remembered within a worker up to `most` words."""

    most = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_KNOWN = WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in order; none for a missing text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_KNOWN.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of combined hashes (multiply and xor-shift)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def gram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of `length` words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, length):
        out = mixed(out) + words[k:k + n]
    return mixed(out)
