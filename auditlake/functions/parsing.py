"""Typing of raw feed text.

Feeds arrive as text.  Each typed column is produced together with a boolean
``ok`` column so that a row can be rejected when any of its fields fails,
instead of silently turning bad text into NULL.  All rules are JVM-side
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits and an optional decimal fraction.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_whole_number(text: Column, dtype: str) -> tuple[Column, Column]:
    """Parse numeric text into an integral ``dtype``, truncating toward zero.

    Surrounding spaces are ignored and blank text is NULL.  The fraction is
    dropped rather than rounded, so ``12.9`` gives 12 and ``-12.9`` gives -12.
    Text that is not a plain number, or whose integer part does not fit
    ``dtype``, is not ok.  Returns ``(value, ok)``.
    """
    trimmed = F.trim(text)
    # The pattern check is a cheap match; the integer part is the text before "."
    # (truncation toward zero), and a value outside ``dtype`` casts to NULL.
    integer_part = F.substring_index(trimmed, ".", 1)
    value = F.when(trimmed.rlike(WHOLE_NUMBER), integer_part.try_cast(dtype))
    ok = value.isNotNull() | text.isNull() | (trimmed == "")
    return value, ok


def parse_iso_date(text: Column) -> tuple[Column, Column]:
    """Parse ``yyyy-MM-dd`` text naming a real day; NULL stays NULL.

    Any other spelling (``dd.MM.yyyy``, single-digit months, spaces) or an
    impossible day such as 30 February is not ok.  Returns ``(value, ok)``.
    """
    well_formed = text.rlike(ISO_DATE)
    value = F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def parse_field(text: Column, dtype: str) -> tuple[Column, Column]:
    """Dispatch on the declared feed type: string, int, bigint or date."""
    if dtype == "string":
        return text, F.lit(True)
    if dtype in ("int", "bigint"):
        return parse_whole_number(text, dtype)
    if dtype == "date":
        return parse_iso_date(text)
    raise ValueError(f"unsupported feed type {dtype!r}")
