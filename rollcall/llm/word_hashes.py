"""Words of a text as 64-bit numbers."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class _Hashes(dict):
    """Remembers up to 600,000 words' hashes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 600_000:
            self.clear()
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found


_known = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z as a-z; words are parted by blanks and the ASCII controls tab to return."""
    words = (text or "").encode().lower().split()  # of bytes: ASCII letters and ASCII spaces only
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers scattered over all 64 bits; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))
