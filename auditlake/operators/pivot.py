"""Long-to-wide pivot as one pass of conditional aggregates.

``groupBy().pivot()`` first scans for the pivot values and then aggregates;
with a fixed list of elements a single hash aggregate of ``max(when(...))``
does the same work in one shuffle, combined map-side, which also absorbs a
report that holds a large share of all line items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_elements(df: DataFrame, key: str, name_col: str, value_col: str, mapping: list[tuple[str, str]]) -> DataFrame:
    """One row per distinct ``key`` with a column per ``(element, column)`` pair.

    Each column is the maximum value among the key's rows whose ``name_col``
    equals the element exactly, NULL if none.  Rows of other elements are not
    filtered out first, so a key with only unlisted elements still gets an
    all-NULL row.
    """
    measures = [F.max(F.when(F.col(name_col) == element, F.col(value_col))).alias(column) for element, column in mapping]
    return df.groupBy(key).agg(*measures)
