"""Small derived columns shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The audit label that means "audited" (Estonian "yes").
AUDITED_LABEL = "Jah"


def audited_flag(label: Column) -> Column:
    """True only for exactly ``Jah``; NULL, ``jah`` or ``Ei `` are false."""
    return label.eqNullSafe(F.lit(AUDITED_LABEL))


def audit_document_id(fiscal_year: Column, label: Column) -> Column:
    """``<year>_audited_<label>`` with empty text for a NULL year or label."""
    return F.concat(
        F.coalesce(fiscal_year.cast("string"), F.lit("")),
        F.lit("_audited_"),
        F.coalesce(label, F.lit("")),
    )


def normalised_activity(text: Column) -> Column:
    """Field of activity compared without surrounding spaces or case."""
    return F.upper(F.trim(text))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL on a NULL side or zero divisor."""
    return F.when(
        numerator.isNotNull() & denominator.isNotNull() & (denominator != 0),
        numerator.cast("double") / denominator.cast("double"),
    )
