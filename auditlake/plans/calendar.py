"""Calendar dimension and the period keys the models look up.

The calendar is generated, not read: ``spark.range`` yields one row per day
offset, so its size is fixed by the parameters and never grows with the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# First day and number of days: offsets 0-36525 inclusive, 2000-01-01 to 2100-01-01.
CALENDAR_START = "2000-01-01"
CALENDAR_DAYS = 36526


def date_dim(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day: key, date, fiscal year (the calendar year), year, quarter,
    month, ISO week, day of month and a weekend flag (ISO weekdays 6 and 7).

    ``date_id`` is the day offset plus one.
    """
    offsets = spark.range(days)
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return offsets.select((F.col("id") + 1).alias("date_id"), day.alias("full_date")).select(
        "date_id",
        "full_date",
        F.year("full_date").alias("fiscal_year"),
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.weekofyear("full_date").alias("week"),
        F.dayofmonth("full_date").alias("day"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
    )


def calendar_years(start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> int:
    """Number of distinct years the calendar spans (its year-key row count)."""
    from datetime import date, timedelta

    first = date.fromisoformat(start)
    last = first + timedelta(days=days - 1)
    return last.year - first.year + 1


def year_start_keys(calendar: DataFrame) -> DataFrame:
    """``fiscal_year, date_id``: the smallest key of each fiscal year (1 January)."""
    return calendar.groupBy("fiscal_year").agg(F.min("date_id").alias("date_id"))


def quarter_start_keys(calendar: DataFrame) -> DataFrame:
    """``year, quarter, date_id``: the smallest key of each calendar quarter."""
    return calendar.groupBy("year", "quarter").agg(F.min("date_id").alias("date_id"))
