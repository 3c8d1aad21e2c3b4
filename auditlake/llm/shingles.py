"""Word shingles of texts as hashed sets, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_DRAW = np.random.RandomState(20)
#: A random number for each byte of a word; zero for the bytes between words.
_BYTE = _DRAW.randint(0, 2**63, 256, dtype=np.uint64)
_INSIDE = np.array([b >= 128 or chr(b).isalnum() or chr(b) == "_" for b in range(256)])
_BYTE[~_INSIDE] = 0
#: First bytes of the letters of Japanese and Chinese, which take three bytes each.
_UNSPACED = np.isin(np.arange(256), range(0xE3, 0xEA))
#: Odd factors for the place of a byte in its word.
_PLACE = _DRAW.randint(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _unspaced_letters(data: np.ndarray) -> np.ndarray:
    """Where letters start of scripts that are written without spaces: Japanese, Chinese, Thai and Lao."""
    south = np.flatnonzero(data[:-1] == 0xE0)
    south = south[(data[south + 1] >= 0xB8) & (data[south + 1] <= 0xBB)]
    return np.concatenate([np.flatnonzero(_UNSPACED[data]), south])


def _word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """64-bit hashes of every text's words, in order."""
    raw = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *raw]), np.uint8)
    inside = _INSIDE[data]
    begins = inside[1:] & ~inside[:-1]
    alone = _unspaced_letters(data)
    begins[alone - 1] = True
    after = alone[alone + 3 < len(data)] + 3
    begins[after - 1] |= inside[after]
    starts = np.flatnonzero(begins) + 1
    ends = np.cumsum([len(r) + 1 for r in raw])
    cuts = np.searchsorted(starts, ends)
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in texts]
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    found = np.add.reduceat(_BYTE[data[starts[0] :]] * _PLACE[place & 63], starts - starts[0])
    found ^= found >> np.uint64(31)
    return np.split(found * _MIX, cuts[:-1])


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    Words are runs of ASCII letters, digits, underscores and any other
    non-ASCII characters, in lower case; in scripts without spaces each letter is a word.  A text with fewer words has one
    shingle of all of them; a text without words, or a null, has none.
    """
    out = []
    for h in _word_hashes(texts):
        width = min(words, len(h))
        run = np.zeros(len(h) - width + 1 if width else 0, np.uint64)
        for k in range(width):
            run ^= h[k : k + len(run)]
            run *= _MIX
            run ^= run >> np.uint64(29)
        run.sort()
        out.append(run[np.flatnonzero(np.diff(run, prepend=~run[:1]))])
    return out


class MinHasher:
    """Signatures of ``size`` values; two sets agree in a value with their Jaccard similarity as chance."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.RandomState(seed)
        self.flip = draw.randint(0, 2**32, size, dtype=np.uint32)
        self.times = draw.randint(0, 2**31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """One row per set; no set may be empty."""
        out = np.empty((len(sets), len(self.flip)), np.uint32)
        done = 0
        while done < len(sets):
            upto, total = done, 0
            while upto < len(sets) and (upto == done or total + len(sets[upto]) <= 16384):
                total += len(sets[upto])
                upto += 1
            part = sets[done:upto]
            x = (np.concatenate(part) >> np.uint64(32)).astype(np.uint32)
            y = np.empty_like(x)
            starts = np.cumsum([0, *map(len, part[:-1])])
            for k, (flip, times) in enumerate(zip(self.flip, self.times, strict=True)):
                np.bitwise_xor(x, flip, out=y)
                np.multiply(y, times, out=y)
                out[done:upto, k] = np.minimum.reduceat(y, starts)
            done = upto
        return out
