"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WIDTHS = (2, 3, 4)
FILTERS = 8
WINDOW = 256
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``WINDOW`` bytes, and the text of each row.

    The last row of a text is filled up with zeros; every text has a row at least.
    """
    raw = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(r) // WINDOW)) for r in raw])
    data = b"".join([r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts.tolist(), strict=True)])
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(raw)), counts)


@dataclass
class ByteNetwork:
    """Filters of several widths over the bytes of a window, their largest responses, and a softmax."""

    labels: list[str]
    taps: list[np.ndarray]  # by place in a filter: response of each byte for the filters that reach there
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def start(cls, labels: list[str], seed: int) -> ByteNetwork:
        draw = np.random.RandomState(seed)
        reach = [sum(w > k for w in WIDTHS) * FILTERS for k in range(max(WIDTHS))]
        taps = [draw.normal(0, 0.3, (256, n)).astype(np.float32) for n in reach]
        total = len(WIDTHS) * FILTERS
        weights = draw.normal(0, 0.1, (total, len(labels))).astype(np.float32)
        return cls(labels, taps, np.zeros(total, np.float32), weights, np.zeros(len(labels), np.float32))

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of every filter at every byte; wide filters stand last, so each tap adds to a tail."""
        flat = np.concatenate([rows, np.zeros((len(rows), max(WIDTHS) - 1), np.uint8)], axis=1)
        out = self.taps[0].take(flat[:, :WINDOW], axis=0)
        for k, tap in enumerate(self.taps[1:], 1):
            out[:, :, -tap.shape[1] :] += tap.take(flat[:, k : k + WINDOW], axis=0)
        return out

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(rows).max(axis=1) + self.bias, 0)

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        score = pooled @ self.weights + self.offset
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> np.ndarray:
        """Chance of each label for each text, the mean over all its windows."""
        rows, owner = windows(texts)
        each = np.concatenate([self.chances(self.pooled(rows[k : k + 16])) for k in range(0, len(rows), 16)])
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        return np.add.reduceat(each, starts) / np.bincount(owner)[:, None]


def train_network(texts: list[str], labels: list[str], passes: int = 12, seed: int = 0) -> ByteNetwork:
    """Fit a network by Adam on the first window of each text."""
    net = ByteNetwork.start(sorted(set(labels)), seed)
    rows = np.concatenate([windows([t])[0][:1] for t in texts])
    target = np.searchsorted(net.labels, labels)
    draw, batch, rate = np.random.RandomState(seed + 1), 64, 0.01
    parts = [*net.taps, net.bias, net.weights, net.offset]
    first, second, turn = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(passes):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            data = rows[pick]
            response = net.responses(data)
            where = response.argmax(axis=1)
            most = np.take_along_axis(response, where[:, None], 1)[:, 0] + net.bias
            pooled = np.maximum(most, 0)
            error = net.chances(pooled)
            error[np.arange(len(pick)), target[pick]] -= 1
            error /= len(pick)
            back = (error @ net.weights.T) * (most > 0)
            padded = np.concatenate([data, np.zeros((len(data), max(WIDTHS) - 1), np.uint8)], axis=1)
            grads = []
            for k, tap in enumerate(net.taps):
                n = tap.shape[1]
                grad = np.zeros_like(tap)
                np.add.at(grad, (np.take_along_axis(padded, where[:, -n:] + k, 1), np.arange(n)), back[:, -n:])
                grads.append(grad)
            grads += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            turn += 1
            for part, grad, m, v in zip(parts, grads, first, second, strict=True):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                part -= rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.999**turn)) + 1e-8)
    return net


#: First and last code point of letters in many scripts, for text in no language.
_SCRIPTS = [(0x61, 0x7A), (0x20, 0x7E), (0xC0, 0x17F), (0x370, 0x3FF), (0x400, 0x45F), (0x5D0, 0x5EA), (0x620, 0x64A), (0x900, 0x96F),
            (0xE00, 0xE4F), (0x3040, 0x30FE), (0x4E00, 0x9FFE), (0xAC00, 0xD7A3)]


def random_texts(count: int, seed: int) -> list[str]:
    """Texts of random characters, each from one script, with a space at every seventh on average."""
    draw, out = np.random.RandomState(seed), []
    for _ in range(count):
        low, high = _SCRIPTS[draw.randint(len(_SCRIPTS))]
        codes = np.where(draw.rand(WINDOW) < 1 / 7, 0x20, draw.randint(low, high + 1, WINDOW))
        out.append("".join(map(chr, codes.tolist())))
    return out


def train_with_limit(sample: list, seed: int) -> tuple[ByteNetwork, float]:
    """A network that also learns random text as ``und``, and the least chance of not being that.

    Every fifth window of a label is held out.  The limit lies a fifth below what all but
    one in 200 of these reach, so that texts in the learned languages stay above it.
    """
    learn, held = [r for r in sample if r.n % 5], [r.text for r in sample if r.n % 5 == 0 and r.label != UNKNOWN]
    noise = random_texts(max(1, len(learn) // len({r.label for r in learn})), seed)
    net = train_network([r.text for r in learn] + noise, [r.label for r in learn] + [UNKNOWN] * len(noise), seed=seed)
    known = 1 - net.predict(held)[:, net.labels.index(UNKNOWN)] if held else np.zeros(1)
    return net, 0.8 * float(np.quantile(known, 0.005))


def labelled_windows(docs: DataFrame, label: Column, text_col: str, per_label: int, seed: int) -> list:
    """Up to ``per_label`` rows ``(text, label)`` for each label, from random places of random texts."""
    text = F.col(text_col).cast("string")
    rows = docs.select(text.alias("text"), label.cast("string").alias("label"), F.xxhash64(F.lit(seed), text).alias("draw"))
    rows = rows.where("label is not null and text rlike '\\\\p{L}'")
    at = F.pmod(F.xxhash64("draw"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    rows = rows.select(F.substring(F.col("text"), at.cast("int"), F.lit(WINDOW)).alias("text"), "label", "draw")
    order = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    return rows.withColumn("n", order).where(F.col("n") <= per_label).orderBy("label", "n").collect()


def identify_languages(
    docs: DataFrame,
    learn_from: DataFrame,
    label_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    per_label: int = 1000,
    seed: int = 0,
    reject: bool = False,
) -> DataFrame:
    """One row per document: its id column, ``lang_pred`` and ``score``.

    The network is trained on up to ``per_label`` windows of text for each
    label of ``learn_from``; rows without a label are left out.  Each whole text
    is then cut into windows of a fixed number of bytes, and the label with the highest mean
    chance over all of them wins; ``score`` is that chance.

    With ``reject``, texts that look like none of the labels are ``und`` with score 0 too.

    A null text and one without a letter are ``und`` with score 0, as is every
    text where there is nothing to learn from.  Other columns are ignored.
    """
    sample = labelled_windows(learn_from, F.col(label_col), text_col, per_label, seed)
    net, least = None, 0.0
    if sample and reject:
        net, least = train_with_limit(sample, seed)
    elif sample:
        net = train_network([r.text for r in sample], [r.label for r in sample], seed=seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                texts = batch.column(1).to_pylist()
                full = [k for k, t in enumerate(texts) if net and t and _LETTER.search(t)]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if full:
                    chance = net.predict([texts[k] for k in full])
                    if reject:
                        other = net.labels.index(UNKNOWN)
                        stay = 1 - chance[:, other] >= least
                        chance[:, other] = 0
                        full, chance = [k for k, s in zip(full, stay, strict=True) if s], chance[stay]
                    for k, best, score in zip(full, chance.argmax(axis=1), chance.max(axis=1).tolist(), strict=True):
                        names[k], scores[k] = net.labels[best], min(1.0, score)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names), pa.array(scores, pa.float64())], names=[id_col, "lang_pred", "score"]
                )

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("text to judge"))
    return rows.mapInArrow(run, StructType([rows.schema[0], *StructType.fromDDL("lang_pred string, score double").fields]))
