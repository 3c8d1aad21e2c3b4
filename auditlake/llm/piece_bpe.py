"""Encoding and decoding with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.llm.word_memo import WordMemo

SPACE = "▁"
#: Words up to this long are merged together in arrays.
LONGEST = 40
NEVER = np.float32(np.inf)


class PairTable:
    """Looks up which piece two neighbouring pieces form, for whole arrays of pairs."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        found = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                if (a := ids.get(piece[:cut])) is not None and (b := ids.get(piece[cut:])) is not None:
                    found[a << 32 | b] = (i, scores[piece])
        self.bits = max(8, (8 * len(found) + 1).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.piece = np.full(1 << self.bits, -1, np.int32)
        self.score = np.full(1 << self.bits, NEVER, np.float32)
        for key, (piece, score) in found.items():
            at = int(self._slot(np.array([key]))[0])
            while self.keys[at] != -1:
                at = (at + 1) & ((1 << self.bits) - 1)
            self.keys[at], self.piece[at], self.score[at] = key, piece, score

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Slots of the pairs; an empty slot, whose score is infinite, for two that form no piece."""
        shape = left.shape
        keys = (left.astype(np.int64) << 32 | right).ravel()
        at = self._slot(keys)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != -1))
        while len(open_):
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[at[open_]]
            open_ = open_[(held != keys[open_]) & (held != -1)]
        return at.reshape(shape)


class PieceEncoder:
    """Encodes text by merging neighbouring symbols, best score first.

    ``model`` holds the bytes of a SentencePiece model of the merge type with
    identity normalisation and a space put before the text.  Where no piece of
    the vocabulary has a space after another character, no merge crosses the
    start of a word, so words are encoded one by one and remembered; else the
    text is encoded in one run.  In each batch the first of every
    ``check_every`` texts is compared with the library's own encoding, and a
    difference is an error.
    """

    def __init__(self, model: bytes, check_every: int = 32):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        self.ids = {lib.id_to_piece(i): i for i in range(size) if not special(i)}
        self.scores = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.pairs = PairTable(self.ids, self.scores)
        self.letters = np.full(0x110000, -2, np.int32)
        self.letters[:128] = self.bytes[:128]  # letters outside the vocabulary are spelled as bytes, which never merge
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.check_every, self.memo = check_every, WordMemo(self._starts, self._merge_new)

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in one array, and how many each has.

        Each turn merges the best pair of every word that still has one.
        """
        by_length: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            by_length.setdefault(-(-len(word) // 4) if len(word) <= LONGEST else 0, []).append(k)
        alone = by_length.pop(0, [])
        found = []
        for places in by_length.values():
            rows = np.array(places)
            text = np.array([words[k] for k in places])
            parts = self.letters[text.view(np.uint32).reshape(len(places), -1)]
            parts[np.arange(parts.shape[1]) >= np.array([len(words[k]) for k in places])[:, None]] = -1
            odd = (parts == -2).any(axis=1)
            alone.extend(rows[odd].tolist())
            rows, parts = rows[~odd], np.pad(parts[~odd], ((0, 0), (1, 1)), constant_values=-1)
            slots = self.pairs.find(parts[:, :-1], parts[:, 1:])
            scores, formed = self.pairs.score[slots], self.pairs.piece[slots]
            column = np.arange(parts.shape[1])
            while len(rows):
                best = scores.argmin(axis=1)
                more = scores[np.arange(len(rows)), best] < NEVER
                if not more.all():
                    found.append((rows[~more], parts[~more]))
                    rows, parts, scores, formed, best = rows[more], parts[more], scores[more], formed[more], best[more]
                line = np.arange(len(rows))
                parts[line, best] = formed[line, best]
                later = column[:-1] + (column[:-1] > best[:, None])
                parts[:, :-1] = parts[line[:, None], later]
                scores[:, :-1], formed[:, :-1] = scores[line[:, None], later[:, :-1]], formed[line[:, None], later[:, :-1]]
                for at in (best - 1, best):
                    slots = self.pairs.find(parts[line, at], parts[line, at + 1])
                    scores[line, at], formed[line, at] = self.pairs.score[slots], self.pairs.piece[slots]
        found += [(np.array([k]), np.array([self.merge(words[k])])) for k in alone]
        counts = np.zeros(len(words), np.int64)
        for rows, parts in found:
            counts[rows] = (parts != -1).sum(axis=1)
        starts = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int32)
        for rows, parts in found:
            inside = parts != -1
            ids[(starts[rows][:, None] + inside.cumsum(axis=1) - 1)[inside]] = parts[inside]
        return ids, counts

    def merge(self, word: str) -> list[int]:
        """Ids of one run of text whose spaces are written as ``SPACE``."""
        parts, scores, end = list(word), self.scores, len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = []
        for i in range(end - 1):
            pair = parts[i] + parts[i + 1]
            if pair in scores:
                agenda.append((scores[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= end or parts[i] + parts[j] != pair or not parts[j]:
                continue  # one of the two has since been merged with another neighbour
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                joined = pair + parts[k]
                if joined in scores:
                    heapq.heappush(agenda, (scores[joined], i, joined))
            h = before[i]
            if h >= 0:
                joined = parts[h] + pair
                if joined in scores:
                    heapq.heappush(agenda, (scores[joined], h, joined))
        out: list[int] = []
        for part in parts:
            if part:
                found = self.ids.get(part)
                out.extend(self.spelled(part) if found is None else [found])
        return out

    def spelled(self, letter: str) -> list[int]:
        """A letter outside the vocabulary as the ids of its bytes."""
        return [self.bytes[b] for b in letter.encode()]

    def _starts(self, data: np.ndarray) -> np.ndarray:
        """Spaces after another character.  One that may follow a written ``SPACE`` stays inside its run."""
        out = np.zeros(len(data), bool)
        if self.by_word:
            out[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != SPACE.encode()[-1])
        return out

    def _merge_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.merge_all([word.replace(" ", SPACE) for word in words])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text; none for a null or empty text."""
        found = self.memo([" " + t if t else t for t in texts])
        for k in range(0, len(texts), self.check_every) if self.check_every else ():
            own = found.values[found.offsets[k].as_py() : found.offsets[k + 1].as_py()].to_numpy().tolist()
            if own != self.library.encode(texts[k] or ""):
                raise ValueError(f"The library encodes this text in another way: {texts[k][:200]!r}")
        return found

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat, upto = ids.values.to_numpy().tolist(), ids.offsets.to_numpy().tolist()
        return self.library.decode([flat[a:b] for a, b in pairwise(upto)], num_threads=1) if len(ids) else []


def encoded(ids: pa.ListArray, encoder: PieceEncoder) -> dict[str, pa.Array]:
    """The plain result of ``encode_documents``."""
    return {"tokens": ids}


def encode_documents(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    result: Callable = encoded,
    schema: str = "tokens array<int>",
) -> DataFrame:
    """The ``keep`` columns of each row with what ``result`` makes of its token ids.

    ``result`` gets the ids of an Arrow batch and the encoder, and returns
    the columns of ``schema``; by default these are the ids in a column
    ``tokens``.  A null or empty text has no ids.  Columns not kept are ignored.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text to encode"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                made = result(encoder.encode(batch.column(0).to_pylist()), encoder)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made.values()], names=[*keep, *made])

    return rows.mapInArrow(run, StructType([*rows.schema.fields[1:], *StructType.fromDDL(schema).fields]))


_made: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a worker process, with the words it knows."""
    if model not in _made:
        _made.clear()
        _made[model] = PieceEncoder(model)
    return _made[model]
