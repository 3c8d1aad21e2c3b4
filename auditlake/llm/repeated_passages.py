"""Removes passages that occur more than once in a corpus, wherever they stand in their texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import materialize

#: Words in the runs that stand for windows in the sketch.
ANCHOR = 8
#: Cells of the sketch that are merged together.
BLOCK = 1 << 20
#: Anchors that a task gathers before it sends its part of the sketch on.
GATHERED = 1_000_000
SLICE_BYTES = 1 << 20

_DRAW = np.random.RandomState(13)
_WHITE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
#: For each half of a hash, a random number for every byte, zero for white space.
_BYTE = np.where(_WHITE, np.uint64(0), _DRAW.randint(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1))
#: Odd factors for the place of a byte in its word.
_PLACE = _DRAW.randint(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mixed(numbers: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        numbers = (numbers ^ numbers >> np.uint64(shift)) * np.uint64(factor)
    return numbers ^ numbers >> np.uint64(31)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """128-bit hashes of all words, in two rows, and the number of words of each text.

    Words are runs of characters other than ASCII white space.
    """
    raw = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    white = _WHITE[data]
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    counts = np.diff(np.searchsorted(starts, np.cumsum([1, *(len(r) + 1 for r in raw)])))
    if not len(starts):
        return np.empty((2, 0), np.uint64), counts
    used = data[starts[0] :]
    place = _PLACE[np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data))) & 63]
    found = np.stack([np.add.reduceat(half[used] * place, starts - starts[0]) for half in _BYTE])
    for k in np.flatnonzero(ends - starts > len(_PLACE)):
        found[:, k] = np.frombuffer(hashlib.blake2b(data[starts[k] : ends[k]].tobytes(), digest_size=16).digest(), np.uint64)
    return _mixed(found), counts


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of every run of ``width`` of the last axis, put together from runs of doubling size."""
    if words.shape[-1] < width:
        return words[..., :0]
    found, done, size, runs = words[..., :0], 0, 1, words
    while True:
        if width & size:
            rest = runs[..., done:]
            found = found[..., : rest.shape[-1]] * np.uint64(pow(_BASE, size, 1 << 64)) + rest if done else rest
            done += size
        if 2 * size > width:
            return found
        runs = runs[..., :-size] * np.uint64(pow(_BASE, size, 1 << 64)) + runs[..., size:]
        size *= 2


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least value in every run of ``width`` values."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        at = np.where(values[at[step:]] < values[at[:-step]], at[step:], at[:-step])
        size += step
    return at


class _Windows:
    """The windows of some texts, in order, and the anchor of each, the run of words within it that has the least hash.

    Neighbouring windows mostly share their anchor; those that do form a group.
    """

    def __init__(self, texts: list[str | None], width: int):
        words, counts = word_hashes(texts)
        each = np.maximum(counts - width + 1, 0)
        self.text = np.repeat(np.arange(len(texts)), each)
        self.at = np.arange(len(self.text)) - np.repeat(np.cumsum(each) - each, each)
        first = (np.cumsum(counts) - counts)[self.text] + self.at
        self.keys = run_hashes(words, width)[:, first]
        span = min(ANCHOR, width)
        runs = _mixed(run_hashes(words[0], span))
        place = least_places(runs, width - span + 1)[first] if len(first) else first
        self.begins = np.flatnonzero(np.diff(place, prepend=-1))
        self.sizes = np.diff(self.begins, append=len(place))
        self.anchors = runs[place[self.begins]]
        self.offset = place[self.begins] - first[self.begins]

    def extents(self) -> np.ndarray:
        """128-bit hash of all words under each group; with equal ones, all windows of two groups are equal."""
        ends = self.keys[:, self.begins] * np.uint64(_BASE) + self.keys[:, self.begins + self.sizes - 1]
        return _mixed(ends * np.uint64(_BASE) + (self.sizes * 65_536 + self.offset).astype(np.uint64))


def _cells(anchors: np.ndarray, width: int) -> np.ndarray:
    """The cell of each anchor in either row of a sketch, whose rows have ``width`` cells and follow each other."""
    return np.stack([anchors % np.uint64(width), (anchors >> np.uint64(32)) % np.uint64(width) + np.uint64(width)]).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches that hold about a megabyte of text, or one text; the text is the first column."""
    for batch in batches:
        size = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(0)])
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_BYTES, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def _gather(anchors: Iterator[np.ndarray], cells: int, all_repeat: bool = False) -> Iterator[pa.RecordBatch]:
    """The cells that anchors fall into, by block, and apart from them those that several fall into."""
    held, size = [], 0
    for part in anchors:
        held.append(_cells(part, cells))
        size += len(part)
        if size >= GATHERED:
            yield _by_block(held, all_repeat)
            held, size = [], 0
    if size:
        yield _by_block(held, all_repeat)


def _by_block(held: list[np.ndarray], all_repeat: bool) -> pa.RecordBatch:
    hit, counts = np.unique(np.concatenate(held, axis=1), return_counts=True)
    blocks, begins = np.unique(hit // BLOCK, return_index=True)
    parts = list(zip(np.split((hit % BLOCK).astype("<u4"), begins[1:]), np.split(all_repeat | (counts > 1), begins[1:]), strict=True))
    once, more = ([part[repeat == kind].tobytes() for part, repeat in parts] for kind in (False, True))
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], names=["block", "once", "more"])


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, which come in order, the cells that were hit more than once, as bits."""
    block, seen, again = None, np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(again).tobytes()])], names=["block", "bits"])

    for batch in batches:
        for at, once, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != block:
                if again.any():
                    yield done()
                block = at
                seen[:], again[:] = False, False
            hit = np.frombuffer(once, "<u4")
            again[hit[seen[hit]]] = True
            seen[hit] = True
            hit = np.frombuffer(more, "<u4")
            again[hit] = seen[hit] = True
    if again.any():
        yield done()


def folded(bits: np.ndarray) -> np.ndarray:
    """Halve the two rows of a sketch while less than a 64th of their bits are set.

    Cells are anchors modulo the width, a power of two, so the halves of a row lie over each other.
    """
    while bits.shape[1] > 1 and np.bitwise_count(bits).sum(dtype=np.int64) * 8 < bits.size:
        bits = np.bitwise_or(*np.split(bits, 2, axis=1))
    return bits


def _sketch(parts: DataFrame, cells: int) -> tuple[Broadcast, int]:
    """Merge gathered cells into a bit for each that was hit more than once, and send them to all tasks; returns their width too."""
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_merge_sketches, "block int, bits binary")
    bits = bytearray(-(-2 * cells // BLOCK) * BLOCK // 8)
    for block in merged.collect():
        bits[block["block"] * BLOCK // 8 : (block["block"] + 1) * BLOCK // 8] = block["bits"]
    found = folded(np.frombuffer(bits, np.uint8)[: 2 * cells // 8].reshape(2, -1))
    return parts.sparkSession.sparkContext.broadcast(found.tobytes()), found.shape[1] * 8


def _likely(sketch: tuple[Broadcast, int], width: int, whole: bool):
    """What the sketch has seen more than once: groups of windows with their anchor and extent, or single windows with their hash.

    Of equal texts a task sends two, as that already shows every window to be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, cells, sent = np.frombuffer(sketch[0].value, np.uint8), sketch[1], {}
        for batch in _slices(batches):
            texts, keys, sizes = (c.to_pylist() for c in batch.columns)
            if len(sent) > 1_000_000:
                sent = {}
            for k, key in enumerate(keys):
                sent[key] = sent.get(key, 0) + 1
                if sent[key] > 2:
                    texts[k] = None
            windows = _Windows(texts, width)
            hit = _cells(windows.anchors, cells)
            found = ((bits[hit >> 3] >> (7 - (hit & 7)).astype(np.uint8)) & 1).all(axis=0)
            if not found.any():
                continue
            if whole:
                at, count = windows.begins[found], windows.sizes[found]
                marks = [windows.anchors[found].view(np.int64), *windows.extents()[:, found].view(np.int64)]
            else:
                at, count = np.flatnonzero(np.repeat(found, windows.sizes)), 1
                marks = list(windows.keys[:, at].view(np.int64))
            text = windows.text[at]
            upto = (windows.at[at] + width + count - 1).astype(np.int32)
            columns = [np.array(keys)[text], np.array(sizes, np.int32)[text], windows.at[at].astype(np.int32), upto, *marks]
            names = ["text_key", "size", "at", "upto", *(["anchor", "a", "b"] if whole else ["a", "b"])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its places cover."""
    for batch in _slices(batches):
        texts, totals, removed = [], [], []
        for text, places in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            words = (text or "").encode().split()
            totals.append(len(words))
            if places.is_valid:
                edges = np.zeros(len(words) + 1, np.int32)
                for field, step in (("at", 1), ("upto", -1)):
                    np.add.at(edges, places.values.field(field).to_numpy(), step)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words).decode())
        columns = [batch.column(1), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35, cells: int = 1 << 28) -> DataFrame:
    """One row per document: ``doc_id, text, n_words, n_removed``.

    Words are runs of characters other than ASCII white space, taken as they
    are.  ``text`` holds the words, joined by single spaces, that no window
    of ``width`` words covers which also starts anywhere else in the corpus, in the
    same text included.  All copies of such a passage go, and with them texts that occur twice,
    if they are long enough.  A null text has no words.  Ids may be null or repeat,
    and repeated rows count as copies.  Other columns are ignored.

    A first pass counts windows in a count-min sketch.  A window is counted through
    its anchor; equal windows have equal anchors, so the sketch never shows too few.
    Each task sends the cells it hit, and the merged sketch takes at most ``cells / 4`` bytes
    (64 MB), whatever the corpus.  A second pass groups exactly what may be repeated, by
    128-bit hashes: first whole groups of windows that share an anchor, then single windows
    where groups with one anchor differ, as they do at the ends of a passage.  More
    ``cells`` spare it work on large corpora and don't change the result.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(text.alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    keyed = rows.withColumn("text_key", F.xxhash64("text")).withColumn("size", F.length("text"))
    known, parts = keyed.where("text is not null").select("text", "text_key", "size"), "block int, once binary, more binary"
    anchors = lambda batches: _gather((_Windows(b.column(0).to_pylist(), width).anchors for b in _slices(batches)), cells)
    sketch = _sketch(known.select("text").mapInArrow(anchors, parts), cells)

    places = "text_key long, size int, at int, upto int"
    groups = known.mapInArrow(_likely(sketch, width, True), f"{places}, anchor long, a long, b long")
    alike = (F.min("a") == F.max("a")) & (F.min("b") == F.max("b"))
    repeated = groups.groupBy("anchor").agg(F.count("*").alias("n"), alike.alias("alike")).where("n > 1")
    repeated = materialize(repeated.select("anchor", "alike"), "repeated-anchors")
    whole = groups.join(repeated.where("alike").select("anchor"), "anchor")

    mixed = repeated.where("not alike").select("anchor")
    again = lambda batches: _gather((b.column(0).to_numpy().view(np.uint64) for b in batches), cells, True)
    single = known.mapInArrow(_likely(_sketch(mixed.mapInArrow(again, parts), cells), width, False), f"{places}, a long, b long")
    same = single.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = whole.select("text_key", "size", "at", "upto").union(single.join(same, ["a", "b"]).select("text_key", "size", "at", "upto"))
    covered = found.groupBy("text_key", "size").agg(F.collect_set(F.struct("at", "upto")).alias("places"))
    marked = keyed.join(covered, ["text_key", "size"], "left").select("text", "doc_id", "places")
    return marked.mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")
