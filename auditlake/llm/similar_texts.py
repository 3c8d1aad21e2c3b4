"""Join of documents whose sets of word shingles have a high Jaccard similarity."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.components import connected_components
from auditlake.llm.shingles import MinHasher, shingle_sets
from auditlake.session import materialize

BAND, BANDS = 6, 40
SLICE = 256


def fewest_matches(threshold: float, tolerance: float, step: int, steps: int) -> list[int]:
    """Matches that a pair needs after each ``step`` compared values to stay in.

    With a uniform prior, the posterior chance that the similarity reaches the
    threshold after ``m`` matches in ``n`` values is that of at most ``m``
    successes in ``n + 1`` draws with the threshold as chance.  A pair goes
    once this falls below the tolerance.
    """
    need = []
    for n in range(step, step * steps + 1, step):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        need.append(m)
    return need


def likely_pairs(left: np.ndarray, right: np.ndarray, need: list[int], step: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the signature pairs that no comparison has ruled out."""
    matches = np.zeros((len(left), len(right)), np.int16)
    for k in range(step):
        matches += left[:, k, None] == right[None, :, k]
    i, j = np.nonzero(matches >= need[0])
    found = matches[i, j]
    for s, least in enumerate(need[1:], 1):
        part = slice(s * step, (s + 1) * step)
        found = found + (left[i, part] == right[j, part]).sum(axis=1, dtype=np.int16)
        stay = found >= least
        i, j, found = i[stay], j[stay], found[stay]
    return i, j


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact number of common elements of every two of a slice's sets."""
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[columns] > 1
    order = np.cumsum(counts > 1) - 1
    rows, columns = rows[shared], order[columns[shared]]
    by_column = np.argsort(columns, kind="stable")
    rows, columns = rows[by_column], columns[by_column]
    out, width = np.zeros((len(sets), len(sets)), np.float64), 4096
    for first in range(0, int((counts > 1).sum()), width):
        a, b = np.searchsorted(columns, (first, first + width))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        out += held @ held.T
    return out


class _Block:
    """Compares the documents of one slice, or those of two slices, and keeps counts per document."""

    def __init__(self, words: int, threshold: float, tolerance: float):
        self.words, self.threshold, self.step = words, threshold, 16
        self.need = fewest_matches(threshold, tolerance, self.step, 8)
        self.hasher = MinHasher(self.step * 8, seed=2)

    def links(self, ids: list[int], texts: list[str], copies: list[int], second: list[bool]) -> list[tuple[int, int, int]]:
        """Rows ``(id, linked documents, id of a document of the same class)``."""
        if len(ids) < 2:
            return []
        sets = shingle_sets(texts, self.words)
        marks = self.hasher.signatures(sets)
        side = np.array(second)
        left = np.flatnonzero(~side)
        right = np.flatnonzero(side) if side.any() else left
        i, j = likely_pairs(marks[left], marks[right], self.need, self.step)
        i, j = left[i], right[j]
        if right is left:
            i, j = i[i < j], j[i < j]
        if not len(i):
            return []
        used, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        common = common_counts([sets[k] for k in used])[at[: len(i)], at[len(i) :]]
        size = np.array([len(s) for s in sets])
        near = common >= self.threshold * (size[i] + size[j] - common) - 1e-9
        i, j = i[near], j[near]
        weight, linked = np.array(copies), np.zeros(len(ids), np.int64)
        np.add.at(linked, i, weight[j])
        np.add.at(linked, j, weight[i])
        root = np.arange(len(ids))
        while True:  # each document takes the first of its neighbours until nothing changes
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            root = root[root]
            if (root == before).all():
                break
        return [(ids[k], int(linked[k]), ids[root[k]]) for k in np.flatnonzero(linked)]


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BAND * BANDS)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets(batch.column(1).to_pylist(), words)
                full = [k for k, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                if full:
                    marks = hasher.signatures([sets[k] for k in full]).reshape(len(full), BANDS, BAND)
                    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), marks.shape[:2]).copy()
                    for k in range(BAND):
                        key = (key ^ marks[:, :, k]) * np.uint64(0xD6E8FEB86659FD93)
                        key ^= key >> np.uint64(32)
                    for k, row in zip(full, key.view(np.int64), strict=True):
                        bands[k] = row
                same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "same", "bands"],
                )

    return run


def _compare(words: int, threshold: float, tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, key, held = _Block(words, threshold, tolerance), None, []

        def rows() -> pa.RecordBatch:
            found = block.links(*zip(*dict.fromkeys(held), strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["doc_id", "linked", "beside"]
            )

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for group, first, later, doc_id, copies, second, text in zip(*columns, strict=True):
                if (group, first, later) != key:
                    if key is not None:
                        yield rows()
                    key, held = (group, first, later), []
                held.append((doc_id, text, copies, second))
        if key is not None:
            yield rows()

    return run


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links, n_same``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``.  ``class_id`` is the
    smallest id that links lead to, ``n_links`` counts the other documents
    linked to this one, and ``n_same`` those of them with exactly its shingles.

    Documents with equal sets are joined first and then stand as one.  The
    rest meet when a band of their MinHash signatures agrees (at similarity
    0.8 all bands miss with a chance of 5 in a million).  Documents that meet are compared value by
    value, and a pair is dropped once the posterior chance that it reaches the
    threshold falls below ``tolerance``; what stays is verified on the whole
    sets.  Large groups are compared in slices of bounded size by many tasks,
    which return counts per document and never the pairs.

    A null or wordless text has no shingles: it is linked to nothing and is
    its own class.  Rows with a null id are left out.  Rows that share an id
    are versions of one document, each with a row in the result, and share
    their links.  Columns other than the two named ones are ignored.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    docs = docs.where("doc_id is not null")
    described = materialize(
        docs.mapInArrow(_describe(words), "doc_id long, text_key long, same binary, bands array<long>"), "shingles"
    )
    distinct = materialize(
        described.where("same is not null").groupBy("same")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .select("same", F.col("least.doc_id").alias("head"), F.col("least.text_key").alias("text_key"), "copies", "bands"),
        "distinct-texts",
    )
    band = distinct.select("head", F.explode("bands").alias("band"))
    first = band.groupBy("band").agg(F.min("head").alias("least"), F.count("*").alias("n")).where("n > 1")
    meeting = connected_components(band.join(first.drop("n"), "band").select("head", "least"), "head", "least")

    size = meeting.groupBy("component").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    placed = (
        meeting.join(size, "component").withColumn("own", own)
        .join(distinct.select(F.col("head").alias("node"), "text_key", "copies"), "node")
        .withColumnRenamed("node", "doc_id").join(docs, ["doc_id", "text_key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            "component", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("later"),
            "doc_id", "copies", (F.col("own") > F.col("other")).alias("second"), "text",
        )
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = materialize(
        placed.repartition(parts, "component", "first", "later").sortWithinPartitions("component", "first", "later")
        .mapInArrow(_compare(words, threshold, tolerance), "doc_id long, linked long, beside long"),
        "links",
    )
    linked = compared.groupBy(F.col("doc_id").alias("head")).agg(F.sum("linked").alias("linked"))
    classes = connected_components(compared, "doc_id", "beside").select(F.col("node").alias("head"), "component")
    groups = distinct.select("same", "head", "copies").join(linked, "head", "left").join(classes, "head", "left")
    same = F.coalesce(F.col("copies"), F.lit(1)) - 1
    return described.select("doc_id", "same").join(groups, "same", "left").select(
        "doc_id",
        F.coalesce("component", "head", "doc_id").alias("class_id"),
        (same + F.coalesce("linked", F.lit(0))).alias("n_links"),
        same.alias("n_same"),
    )
