"""Reporting periods carried in feed file names.

The financial feed names its files ``[4.]<yyyy>_...csv`` and the tax feed
``[tasutud_maksud_]<yyyy>_<roman quarter>_kvartal.csv``.  These expressions work
on the feed-relative path of each row's file.  Each is one anchored pattern
match plus substring arithmetic, so it stays cheap even where the optimizer
evaluates it once per row (for example when a filter on the year is pushed
down to the scan).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Financial file: optional "4.", four digits, then "_" or ".".
FINANCIAL_NAME = r"^(4\.)?[0-9]{4}[_.]"
# Tax file after the optional prefix: four digits, a roman quarter in any case, "_kvartal.csv".
TAX_NAME = r"^[0-9]{4}_(?i:i|ii|iii|iv)_kvartal\.csv\z"
TAX_PREFIX = "tasutud_maksud_"
# Roman quarter numerals, matched in lower case.
ROMAN_QUARTERS = {"i": 1, "ii": 2, "iii": 3, "iv": 4}


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def financial_year(path: Column) -> Column:
    """Year of a financial feed file, or NULL when the name carries none."""
    name = base_name(path)
    start = F.when(name.startswith("4."), F.lit(3)).otherwise(F.lit(1))
    return F.when(name.rlike(FINANCIAL_NAME), name.substr(start, F.lit(4)).cast("int"))


def roman_quarter(numeral: Column) -> Column:
    """1-4 for i, ii, iii, iv in any case; NULL otherwise."""
    lowered = F.lower(numeral)
    out = None
    for name, number in ROMAN_QUARTERS.items():
        out = (F.when(lowered == name, F.lit(number)) if out is None else out.when(lowered == name, F.lit(number)))
    return out


def _tax_rest(path: Column) -> Column:
    name = base_name(path)
    return F.when(name.startswith(TAX_PREFIX), name.substr(F.lit(len(TAX_PREFIX) + 1), F.length(name))).otherwise(name)


def tax_year_quarter(path: Column) -> tuple[Column, Column]:
    """``(year, quarter)`` of a tax feed file; both NULL unless the name is valid."""
    rest = _tax_rest(path)
    valid = rest.rlike(TAX_NAME)
    year = F.when(valid, rest.substr(F.lit(1), F.lit(4)).cast("int"))
    quarter = F.when(valid, roman_quarter(F.split_part(rest, F.lit("_"), F.lit(2))))
    return year, quarter


def fail_when_null(value: Column, message: Column) -> Column:
    """Return ``value``, failing the Spark job where it is NULL (evaluated once)."""
    return F.coalesce(value, F.raise_error(message))
