"""Digests of texts that stay alike when a text is edited, and the comparison of neighbouring documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 256
#: A fixed shuffle of the byte values, applied to each byte of a triplet in turn.
_SHUFFLE = np.random.RandomState(11).permutation(256).astype(np.uint8)
#: Largest differences that count for the length and for each of the two quartile ratios.
_LENGTH_CAP, _RATIO_CAP = 24, 7
_MOST = 6 * BUCKETS + 12 * _LENGTH_CAP + 12 * 2 * _RATIO_CAP
_STEP = np.array([0, 1, 2, 6])


def digest(text: str | None) -> np.ndarray:
    """Codes of a text: its length on a log scale, two quartile ratios, and a quartile per bucket.

    Every three neighbouring bytes are hashed to one of ``BUCKETS`` buckets and
    counted.  A bucket's code says in which quarter of all counts its own lies.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    if len(data) >= 3:
        mixed = _SHUFFLE[_SHUFFLE[_SHUFFLE[data[:-2]] ^ data[1:-1]] ^ data[2:]]
        counts = np.bincount(mixed, minlength=BUCKETS)
    ordered = np.sort(counts)
    low, middle, high = ordered[BUCKETS // 4 - 1], ordered[BUCKETS // 2 - 1], ordered[3 * BUCKETS // 4 - 1]
    quarter = (counts > low).astype(np.int64) + (counts > middle) + (counts > high)
    length = int(np.log1p(len(data)) * 8)
    ratios = (low * 16 // max(high, 1) % 16, middle * 16 // max(high, 1) % 16)
    return np.concatenate([[length, *ratios], quarter])


def write_digest(codes: np.ndarray) -> str:
    """The codes as hexadecimal text: length, ratios, then four buckets to a byte."""
    quarter = codes[3:].reshape(-1, 4) @ [64, 16, 4, 1]
    return bytes([min(255, int(codes[0])), int(codes[1] * 16 + codes[2]), *quarter.tolist()]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, down to 0 at the largest difference there can be."""
    apart = np.abs(a - b)
    score = _STEP[apart[3:]].sum() + 12 * min(_LENGTH_CAP, apart[0]) + 12 * np.minimum(apart[1:3], _RATIO_CAP).sum()
    return float(1 - score / _MOST)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much as there is of the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(docs: DataFrame, result: Callable, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply ``result`` to every text and the one that follows it by ascending id.

    After the last document comes the first.  ``result`` gets both texts with
    their digests and returns the columns of ``schema`` for the first of them.
    A null text counts as empty.  Null ids come first, and rows with the same id
    are ordered by text.  Other columns are ignored.

    Ids are cut into ranges, and each range is sorted and read as a stream.
    The first row of a range is also sent to the range before, so each text is moved once.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), order.alias("order"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col("order").cast("double")).approxQuantile("order", [k / (4 * parts) for k in range(1, 4 * parts)], 0.001 / parts)
    cuts = np.unique(cuts)

    @F.pandas_udf("int")
    def range_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy(), side="right"))

    ranged = rows.withColumn("range", range_of("order"))
    firsts = ranged.groupBy("range").agg(F.min("order").alias("order")).orderBy("range").collect()  # one row for each range
    before = [(first.order, firsts[k - 1].range) for k, first in enumerate(firsts)]
    guards = spark.createDataFrame(before, "order long, before int")
    places = [F.struct(F.col(c).alias("range"), F.lit(k).alias("guard")) for k, c in enumerate(("range", "before"))]
    place = F.explode(F.filter(F.array(*places), lambda p: p["range"].isNotNull()))
    sent = ranged.join(F.broadcast(guards), "order", "left").withColumn("place", place)
    sent = sent.select("place.range", "place.guard", "order", "doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for at, guard, _, doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                now = (at, doc_id, text, digest(text))
                if held and held[0] == at:
                    out.append({"doc_id": held[1], **result(held[2], now[2], held[3], now[3])})
                held = None if guard else now
            if out:
                yield pa.RecordBatch.from_pylist(out, arrow_schema)

    arrow_schema = _arrow(f"doc_id long, {schema}")
    return sent.repartition(parts, "range").sortWithinPartitions("range", "guard", "order", "text").mapInArrow(run, f"doc_id long, {schema}")


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
