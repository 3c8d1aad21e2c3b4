"""Repair of lines whose fields are shifted by a separator too many or too few.

What each column usually holds is learned from good rows: how often it has one of its
frequent values, or else a field of a certain kind.  A broken line is laid against the
columns in the way that is most likely by these counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Log-likelihoods of a joined or missing field, and of a field unlike any that its column holds.
CHANGE, NEVER = -4.0, -14.0
#: Log-likelihood per column below which a repair isn't worth proposing.
LEAST = -5.0


def field_kind(text: Column) -> Column:
    """``none``, a number by its length, or text in upper or mixed case."""
    bare = F.trim(text)
    number = F.concat(F.lit("number "), F.least(F.length(bare), F.lit(9)).cast("string"))
    words = F.when(F.upper(text) == text, "upper case").otherwise("mixed case")
    return F.when(text.isNull(), "none").when(bare.rlike("^[+-]?[0-9]+([.][0-9]+)?$"), number).otherwise(words)


def learn_columns(rows: DataFrame, columns: list[str], values: int = 200) -> list[dict[str, float]]:
    """For each column the log-likelihoods of its frequent values, as ``=value``, and of the kinds of all others.

    Counts cover all rows.  At most ``values`` values a column are told apart, those that
    at least one row in a thousand has.
    """
    total, *tops = rows.agg(F.count("*"), *[F.expr(f"approx_top_k(`{c}`, {values}, 10000)") for c in columns]).first()
    often = [{r["item"]: r["count"] for r in top or [] if r["item"] is not None and r["count"] * 1000 >= total} for top in tops]
    other = lambda c, known: F.when(~F.coalesce(F.col(c).isin(list(known)), F.lit(False)), field_kind(F.col(c)))
    kinds = F.posexplode(F.array(*[other(c, known) for c, known in zip(columns, often, strict=True)])).alias("at", "kind")
    learned = [{f"={value}": math.log(min(n, total) / total) for value, n in known.items()} for known in often]
    for row in rows.select(kinds).where("kind is not null").groupBy("at", "kind").agg(F.count("*").alias("n")).collect():
        learned[row["at"]][row["kind"]] = math.log(row["n"] / total)
    return learned


def align(own: np.ndarray, joined: np.ndarray, absent: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Lay lines of one length against the columns in the most likely way.

    ``own`` has the log-likelihood of each field in each column, by line, field and column, ``joined`` that of each
    field put together with the next, and ``absent`` that of each column without a field.  Returns the log-likelihood
    of every line and how many fields each of its columns takes: 0, 1 or 2.  Works from the last column
    to the first: ``best[:, f]`` is the best way to fill the columns seen so far with the fields from ``f`` on.
    """
    lines, fields, columns = own.shape
    best = np.full((lines, fields + 1), -np.inf)
    best[:, fields] = 0.0
    taken = np.zeros((lines, columns, fields + 1), np.int8)
    for c in reversed(range(columns)):
        row = best + absent[c]
        for count, scores in ((1, best[:, 1:] + own[:, :, c]), (2, best[:, 2:] + CHANGE + joined[:, :, c])):
            better = scores > row[:, : scores.shape[1]]
            row[:, : scores.shape[1]][better] = scores[better]
            taken[:, c, : scores.shape[1]][better] = count
        best = row
    at, counts = np.zeros(lines, np.int64), np.zeros((lines, columns), np.int8)
    for c in range(columns):
        counts[:, c] = taken[np.arange(lines), c, at]
        at += counts[:, c]
    return best[:, 0], counts


#: Kinds by number: numbers of each length, then the others.
KINDS = [*(f"number {n}" for n in range(10)), "upper case", "mixed case", "none"]


def field_kinds(texts: pa.StringArray) -> np.ndarray:
    """``field_kind`` of whole arrays, as positions in ``KINDS``."""
    bare = pc.utf8_trim(texts, " ")
    numbers = pc.match_substring_regex(bare, "^[+-]?[0-9]+([.][0-9]+)?$")
    # The capital form of this letter is two letters, which utf8_upper leaves out.
    upper = pc.and_(pc.equal(pc.utf8_upper(texts), texts), pc.invert(pc.match_substring(texts, "\u00df")))
    words = pc.if_else(upper, KINDS.index("upper case"), KINDS.index("mixed case"))
    kinds = pc.if_else(numbers, pc.min_element_wise(pc.utf8_length(bare), 9).cast(pa.int64()), words)
    return pc.fill_null(kinds, KINDS.index("none")).to_numpy(zero_copy_only=False)


class _Scores:
    """The log-likelihood of fields in every column, looked up for whole arrays."""

    def __init__(self, learned: list[dict[str, float]]):
        texts = sorted({key for column in learned for key in column if key.startswith("=")})
        self.known = pa.array([key[1:] for key in texts], pa.string())
        # The last row is for all texts that no column often has.
        self.by_text = np.array([*([c.get(key, NEVER) for c in learned] for key in texts), [NEVER] * len(learned)])
        self.by_kind = np.array([[c.get(kind, NEVER) for c in learned] for kind in KINDS])

    def of(self, texts: pa.StringArray) -> np.ndarray:
        found = pc.fill_null(pc.index_in(texts, value_set=self.known), -1).to_numpy(zero_copy_only=False)
        return np.maximum(self.by_text[found], self.by_kind[field_kinds(texts)])


def _repaired(lines: pa.ListArray, scores: _Scores, absent: list[float]) -> list[pa.Array]:
    """The proposed texts of every column for a batch of lines, all null where no way of laying out a line is likely."""
    sizes, fields = pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False), lines.flatten()
    joined = pc.binary_join_element_wise(fields[:-1], fields[1:], " ")
    own_scores, joined_scores = scores.of(fields), scores.of(joined)
    joined_scores[joined.is_null().to_numpy(zero_copy_only=False)] = -np.inf
    starts = np.cumsum(sizes) - sizes
    # Positions in the fields followed by the joined ones; -1 is null.
    source = np.full((len(sizes), len(absent)), -1, np.int64)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        first = starts[alike][:, None]
        likelihood, counts = align(own_scores[first + np.arange(size)], joined_scores[first + np.arange(max(size - 1, 0))], absent)
        at = first + np.cumsum(counts, axis=1) - counts
        chosen = np.where(counts == 1, at, np.where(counts == 2, len(fields) + at, -1))
        source[alike] = np.where((likelihood >= LEAST * len(absent))[:, None], chosen, -1)
    texts = pa.concat_arrays([fields, joined])
    return [texts.take(pa.array(source[:, c], mask=source[:, c] < 0)) for c in range(len(absent))]


def repair_lines(lines: DataFrame, learned: list[dict[str, float]], columns: list[str], fields_col: str = "fields") -> DataFrame:
    """Replace ``fields_col``, an array of texts, by one column for each of ``columns``.

    Fields that were split are joined by a space, and missing ones are null.
    All are null where there is no likely repair.  Other columns stay.
    """
    keep = [c for c in lines.columns if c != fields_col]
    prepared = lines.select(fields_col, *keep)
    absent = [CHANGE + column.get("none", NEVER) for column in learned]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(learned)
        for batch in batches:
            texts = _repaired(batch.column(0), scores, absent)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *texts], names=[*keep, *columns])

    schema = lines.select(*keep, *[F.lit(None).cast("string").alias(c) for c in columns]).schema
    return prepared.mapInArrow(run, schema)
