"""Latest record per key as an aggregate, not a window.

``max(struct(order..., payload...))`` picks, per key, the row that is greatest
by the order columns, with NULLs losing at every step and later columns
breaking ties.  Being an aggregate, it is combined map-side before the
shuffle, so a key holding a large share of all rows costs one partial row
per task instead of one oversized window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], output: dict[str, str]) -> DataFrame:
    """One row per distinct ``key`` (NULL keys form one group).

    ``order`` lists the columns deciding "latest", most significant first;
    ``output`` maps output names to source columns.  The winning row is taken
    whole, so its NULLs are not filled from older rows.  Columns of ``output``
    not in ``order`` are appended to the comparison as the final tie-breakers.
    """
    ranked = list(order) + [c for c in output.values() if c not in order]
    winner = F.max(F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(ranked)])).alias("_w")
    picked = df.groupBy(key).agg(winner)
    position = {c: i for i, c in enumerate(ranked)}
    return picked.select(
        F.col(key), *[F.col(f"_w.c{position[src]}").alias(name) for name, src in output.items()]
    )
