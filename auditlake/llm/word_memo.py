"""Token ids of texts put together from the remembered ids of their words."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

#: Ends each text; no UTF-8 text holds it.
END = 0xFF
_DRAW = np.random.RandomState(7)
_BYTE = _DRAW.randint(0, 2**63, 256, dtype=np.uint64)
_PLACE = _DRAW.randint(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class WordMemo:
    """Encodes texts word by word and keeps the ids of up to ``remember`` words.

    ``starts`` marks, in the bytes of many texts, where a word may start so that
    its ids don't depend on what stands before; ``encode`` gives the ids
    of new words in one array, and how many each has.  Words are told apart by 64-bit
    hashes.  ``end`` holds the ids that follow each text.
    """

    def __init__(self, starts: Callable, encode: Callable, end: tuple[int, ...] = (), remember: int = 1_000_000):
        self.starts, self.encode, self.remember = starts, encode, remember
        self.words = pd.Index(self._hash(np.array([END], np.uint8), np.array([0])))
        self.ids, self.counts = np.array(end, np.int32), np.array([len(end)])

    @staticmethod
    def _hash(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        lengths = np.diff(starts, append=len(data))
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        found = np.add.reduceat(_BYTE[data] * _PLACE[place & 63], starts)
        found = (found ^ found >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + lengths.astype(np.uint64)
        for k in np.flatnonzero(lengths > len(_PLACE)):
            whole = data[starts[k] : starts[k] + lengths[k]].tobytes()
            found[k] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest())
        return found

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; a null counts as empty."""
        raw = b"".join([part for t in texts for part in ((t or "").encode(), b"\xff")])
        data = np.frombuffer(raw, np.uint8)
        last = data == END
        begins = self.starts(data) | last
        begins[0] = True
        begins[1:] |= last[:-1]
        starts = np.flatnonzero(begins)
        hashes = self._hash(data, starts)
        at = self.words.get_indexer(hashes)
        missing = np.flatnonzero(at < 0)
        ids, counts = self.ids, self.counts
        if len(missing):
            new, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            upto = np.append(starts, len(data))
            found, each = self.encode([raw[upto[k] : upto[k + 1]].decode() for k in missing[first]])
            at[missing] = len(counts) + again
            ids, counts = np.concatenate([ids, found]), np.concatenate([counts, each])
            if len(counts) <= self.remember:
                self.ids, self.counts, self.words = ids, counts, self.words.append(pd.Index(new))
        lengths = counts[at]
        ends = np.cumsum(lengths)
        values = ids[np.repeat((np.cumsum(counts) - counts)[at] - ends + lengths, lengths) + np.arange(ends[-1])]
        offsets = np.concatenate([[0], ends[last[starts]]])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
