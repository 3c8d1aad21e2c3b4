"""Joins against small lookup tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave it to the planner.

    ``known_rows`` skips the count when the size is known from parameters (for
    example a calendar of a given length).  Beyond the bound the join falls back
    to a shuffle join chosen by Spark.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
