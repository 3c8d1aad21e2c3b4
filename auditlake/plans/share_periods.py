"""Periods in which a share stayed at one level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.flags import safe_ratio

PERIODS = "emtak string, from_year int, to_year int, entities bigint, audited_entities bigint"


def _fit(n: int, a: int) -> float:
    """Log-likelihood of ``a`` hits in ``n`` at their own rate."""
    return sum(k * math.log(k / n) for k in (a, n - a) if k)


def split_series(series: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Split ``(year, n, hits)``, in order, into the periods ``(first, last, n, hits)`` that fit best.

    Each period after the first must improve the log-likelihood by half the logarithm of
    all ``n``.  Ties go to fewer periods, then to earlier starts.  Works
    through the series once, keeping the best split of every beginning.
    """
    price = math.log(sum(n for _, n, _ in series)) / 2
    best: list[tuple[float, list[int]]] = [(price, [])]
    for end in range(1, len(series) + 1):
        n = hits = 0
        found: tuple[float, list[int]] | None = None
        for start in range(end - 1, -1, -1):
            n, hits = n + series[start][1], hits + series[start][2]
            fit, starts = best[start][0] + _fit(n, hits) - price, [*best[start][1], start]
            close = found is not None and math.isclose(fit, found[0], rel_tol=1e-12, abs_tol=1e-9)
            if found is None or ((len(starts), starts) < (len(found[1]), found[1]) if close else fit > found[0]):
                found = fit, starts
        best.append(found)
    starts = best[-1][1]
    periods = []
    for start, end in zip(starts, [*starts[1:], len(series)], strict=True):
        part = series[start:end]
        periods.append((part[0][0], part[-1][0], sum(p[1] for p in part), sum(p[2] for p in part)))
    return periods


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in PERIODS.split(", ")]
    for batch in batches:
        rows = [(emtak, *period) for emtak, series in zip(batch["emtak"], batch["series"], strict=True)
                for period in split_series([(s["fiscal_year"], s["entities"], s["audited_entities"]) for s in series])]
        yield pd.DataFrame(rows, columns=names)


def audit_share_periods(trend: DataFrame, by_activity: DataFrame, first_year: int = 2016, last_year: int = 2023) -> DataFrame:
    """Periods of steady audited share per field of activity and, with a null field, overall.

    Both arguments have ``fiscal_year, entities, audited_entities``, the second also
    ``emtak``.  Years without entities are left out.  A series is a few years long, so each is split by one small call.
    """
    columns = ["emtak", "fiscal_year", "entities", "audited_entities"]
    years = trend.withColumn("emtak", F.lit(None).cast("string")).select(columns).unionByName(by_activity.select(columns))
    years = years.where((F.col("entities") > 0) & F.col("fiscal_year").between(first_year, last_year))
    series = years.groupBy("emtak").agg(F.sort_array(F.collect_list(F.struct(*columns[1:]))).alias("series"))
    found = series.mapInPandas(_split, PERIODS)
    return found.withColumn("share", safe_ratio(F.col("audited_entities"), F.col("entities")))
