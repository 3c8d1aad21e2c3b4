"""Dense surrogate keys 1..N in a total order, without a one-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned and sorted by the order columns, each row records its
partition and position, and the result is written to the checkpoint folder
so that the sampled range boundaries and positions cannot change on a
recomputation (or after an executor is lost).  Partition sizes - one row per partition, a bound set by
the partition count, not the data - are turned into offsets and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits
_MAX_PARTITIONS = 1 << 20


def asc_nulls_last(columns: list[str]) -> list[Column]:
    """Ascending sort with NULLs last for each column (Spark's default is first)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def with_row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Prepend column ``name`` numbering rows 1..N without gaps in ``order``.

    ``order`` must be total up to rows that are equal in every output column,
    so that the numbering is reproducible for the same input.
    """
    spark = df.sparkSession
    # The sort writes at most spark.sql.shuffle.partitions partitions, so the
    # offsets table below has at most that many rows.
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTITIONS:
        raise ValueError("too many sort partitions to broadcast their offsets")
    position = "_row_position"
    placed = materialize(df.orderBy(*order).withColumn(position, F.monotonically_increasing_id()), name)

    part = F.shiftright(F.col(position), _POSITION_BITS)
    index = F.col(position).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), part == F.col("_part"))
    key = (F.col("_offset") + index + 1).cast("bigint").alias(name)
    return numbered.select(key, *[F.col(c) for c in df.columns])


def rank_descending(df: DataFrame, value: str, name: str, tie_order: list[str]) -> DataFrame:
    """Add ``name`` = 1 + the number of rows with a strictly greater ``value``.

    Rows are numbered in descending ``value`` order (``tie_order`` makes the
    order total) with ``with_row_numbers``; each distinct value's smallest
    number is its rank.  Nothing is ranked in a single task.
    """
    order = [F.col(value).desc_nulls_last()] + asc_nulls_last(tie_order)
    numbered = with_row_numbers(df, order, "_n")
    firsts = numbered.groupBy(value).agg(F.min("_n").alias("_first"))
    ranked = numbered.join(firsts, numbered[value].eqNullSafe(firsts[value]), "inner").drop(firsts[value])
    return ranked.select(*[F.col(c) for c in df.columns], F.col("_first").cast("int").alias(name))
