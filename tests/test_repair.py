"""Broken lines laid against their columns; all rows are made up for the test."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from auditlake.operators.repair import KINDS, align, field_kind, field_kinds, learn_columns, repair_lines

COLUMNS = ["code", "name", "kind", "mark", "amount"]


def test_split_and_missing_fields_are_put_right(spark):
    good = [(f"{10_000_000 + k}", f"Firm {k} Ltd", "Company" if k % 3 else "Trust fund", "yes" if k % 2 else None, str(k * 37)) for k in range(300)]
    learned = learn_columns(spark.createDataFrame(good, ", ".join(f"{c} string" for c in COLUMNS)), COLUMNS)
    lines = [
        (1, ["10000999", "New", "Firm Ltd", "Company", "yes", "55"]),
        (2, ["10000999", "New Firm", "Trust", "fund", None, "55"]),
        (3, ["10000999", "New Firm", "Company", "55"]),
        (4, ["10000999", "New Firm", "Company", "yes", "55"]),
        (5, ["a", "b", "c", "d", "e", "f", "g", "h", "i", "j"]),
        (6, []),
        (7, None),
    ]
    got = {r.n: tuple(r)[1:] for r in repair_lines(spark.createDataFrame(lines, "n int, fields array<string>"), learned, COLUMNS).collect()}
    none = (None,) * 5
    assert got == {
        1: ("10000999", "New Firm Ltd", "Company", "yes", "55"), 2: ("10000999", "New Firm", "Trust fund", None, "55"),
        3: ("10000999", "New Firm", "Company", None, "55"), 4: ("10000999", "New Firm", "Company", "yes", "55"), 5: none, 6: none, 7: none,
    }


def test_kinds_of_whole_arrays_are_those_learned(spark):
    texts = ["12", " 7.5 ", "-123456789012", "ÕÄ", "Õä", "Stra\u00dfe", "STRA\u00dfE", "", " ", "1 2", None]
    learned = spark.createDataFrame([(t,) for t in texts], "t string").select(field_kind(F.col("t"))).collect()
    assert [KINDS[k] for k in field_kinds(pa.array(texts))] == [r[0] for r in learned]


def test_many_lines_are_laid_out_at_once():
    own, joined = np.full((50_000, 3, 2), -14.0), np.full((50_000, 2, 2), -14.0)
    own[:, 2, 1] = joined[:, 0, 0] = own[::2, 0, 0] = joined[::2, 1, 1] = -1.0
    joined[::2, 0, 0] = -9.0
    likelihood, counts = align(own, joined, [-18.0, -18.0])
    assert set(likelihood) == {-6.0} and counts[:2].tolist() == [[1, 2], [2, 1]] and (counts.reshape(-1, 4) == counts[:2].ravel()).all()
