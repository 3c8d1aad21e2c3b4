"""Typing and validation of raw feeds into accepted and rejected rows.

One projection types every field and names the first failing field, in the
feed's column order, as the reject reason.  Accepted rows keep the declared
columns plus the period taken from the file name; rejected rows keep their
original text.  Nothing is deduplicated: repeated lines stay repeated.

Every field is typed regardless of which columns a later query selects, so the
accepted row set does not change with the projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.parsing import parse_field
from auditlake.functions.periods import fail_when_null, financial_year, tax_year_quarter
from auditlake.sources.feeds import SOURCE_FILE, FeedSpec
from auditlake.sources.readers import CORRUPT

REASON = "reason"
FIELD_COUNT = "field_count"


def selected_rows(raw: DataFrame) -> DataFrame:
    """Rows of files a feed job loads: names ending in ``.csv``, case-sensitive."""
    return raw.where(F.col(SOURCE_FILE).endswith(".csv"))


def reject_reason(raw: DataFrame, spec: FeedSpec) -> Column:
    """Name of the first field whose text fails its type, or NULL when all pass."""
    checks = []
    if CORRUPT in raw.columns:
        checks.append(F.when(F.col(CORRUPT).isNotNull(), F.lit(FIELD_COUNT)))
    for name, dtype in spec.fields:
        _, ok = parse_field(F.col(name), dtype)
        checks.append(F.when(~ok, F.lit(name)))
    return F.coalesce(*checks)


# Distinct files of one feed are broadcast below this many; beyond it the join shuffles.
MAX_BROADCAST_FILES = 200_000


def selected_files(raw: DataFrame) -> DataFrame:
    """Distinct names of the files a feed job loads, as a small table to join with.

    The rows are read once for them.  Joined by broadcast, a file with a large share of all
    rows stays spread over many tasks.  Only beyond ``MAX_BROADCAST_FILES`` is that left to the planner.
    """
    files = selected_rows(raw).select(SOURCE_FILE).distinct()
    names = files.limit(MAX_BROADCAST_FILES + 1).collect()
    return files if len(names) > MAX_BROADCAST_FILES else named_files(raw.sparkSession, [r[0] for r in names])


def named_files(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """A small table of known file names, as ``selected_files`` gives it."""
    return F.broadcast(spark.createDataFrame([(name,) for name in names], f"{SOURCE_FILE} string"))


def file_periods(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """``source_file`` and the period its name gives, for a table of distinct files.

    File names are parsed once per file, not once per row.  A name without a
    valid period fails the job.
    """
    path = F.col(SOURCE_FILE)
    if spec.period == "year":
        year = financial_year(path)
        return files.select(SOURCE_FILE, fail_when_null(year, F.concat(F.lit("file name without a year: "), path)).alias("year"))
    year, quarter = tax_year_quarter(path)
    message = F.concat(F.lit("file name without a valid year and quarter: "), path)
    checked = files.select(SOURCE_FILE, F.struct(year.alias("year"), quarter.alias("quarter")).alias("p"))
    return checked.select(
        SOURCE_FILE,
        fail_when_null(F.col("p.year"), message).alias("year"),
        fail_when_null(F.col("p.quarter"), message).alias("quarter"),
    )


def period_columns(spec: FeedSpec) -> list[Column]:
    """Year (and quarter) from each row's file name; a name without one fails the job.

    Used on streams, where each micro-batch holds a few new files and a
    per-file lookup would be a join of the stream with itself.
    """
    path = F.col(SOURCE_FILE)
    if spec.period == "year":
        year = financial_year(path)
        return [fail_when_null(year, F.concat(F.lit("file name without a year: "), path)).alias("year")]
    if spec.period == "year_quarter":
        year, quarter = tax_year_quarter(path)
        message = F.concat(F.lit("file name without a valid year and quarter: "), path)
        return [fail_when_null(year, message).alias("year"), fail_when_null(quarter, message).alias("quarter")]
    return []


def accepted_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed rows that pass validation, in the staging column order."""
    typed = [parse_field(F.col(name), dtype)[0].alias(name) for name, dtype in spec.fields]
    rows = selected_rows(raw).where(reject_reason(raw, spec).isNull())
    if spec.period == "none":
        return rows.select(*typed, F.col(SOURCE_FILE))
    if raw.isStreaming:
        return rows.select(*typed, *period_columns(spec), F.col(SOURCE_FILE))
    rows = rows.select(*typed, F.col(SOURCE_FILE))
    return rows.join(file_periods(selected_files(raw), spec), SOURCE_FILE, "inner").select(*spec.staged_columns())


OUTCOME = "outcome"
ACCEPTED, REJECTED = "accepted", "rejected"


def validated_rows(raw: DataFrame, spec: FeedSpec, files: DataFrame | None = None) -> DataFrame:
    """Every selected row once, typed, with its outcome: one pass for both tables.

    Columns: the staging columns (typed fields, period, ``source_file``), then
    ``feed``, ``reason`` and ``raw_text`` (both NULL on accepted rows) and
    ``outcome`` (``accepted`` or ``rejected``).  Typed fields of a rejected row
    are not meaningful; only its reason and original text are kept for it.
    """
    reason = reject_reason(raw, spec)
    texts = [F.col(c) for c in spec.columns] + ([F.col(CORRUPT)] if CORRUPT in raw.columns else [])
    raw_text = F.to_json(F.struct(*texts), {"ignoreNullFields": "false"})
    typed = [parse_field(F.col(name), dtype)[0].alias(name) for name, dtype in spec.fields]
    rows = selected_rows(raw).withColumn(REASON, reason).select(
        *typed,
        F.col(SOURCE_FILE),
        F.lit(spec.name).alias("feed"),
        F.col(REASON),
        F.when(F.col(REASON).isNotNull(), raw_text).alias("raw_text"),
        F.when(F.col(REASON).isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias(OUTCOME),
    )
    tail = ["feed", REASON, "raw_text", OUTCOME]
    if spec.period == "none":
        return rows.select(*spec.staged_columns(), *tail)
    if raw.isStreaming:
        return rows.select(*spec.columns, *period_columns(spec), SOURCE_FILE, *tail)
    periods = file_periods(selected_files(raw) if files is None else files, spec)
    return rows.join(periods, SOURCE_FILE, "inner").select(*spec.staged_columns(), *tail)


def rejected_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows that fail validation: feed, source_file, reason and the original text.

    ``raw_text`` is a JSON object of the row's original fields, NULLs kept.
    """
    reason = reject_reason(raw, spec)
    texts = [F.col(c) for c in spec.columns]
    if CORRUPT in raw.columns:
        texts.append(F.col(CORRUPT))
    raw_text = F.to_json(F.struct(*texts), {"ignoreNullFields": "false"})
    rows = selected_rows(raw).withColumn(REASON, reason).where(F.col(REASON).isNotNull())
    return rows.select(
        F.lit(spec.name).alias("feed"), F.col(SOURCE_FILE), F.col(REASON), raw_text.alias("raw_text")
    )


def outcome_counts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per source file: rows read, accepted and rejected, in one pass."""
    rejected = reject_reason(raw, spec).isNotNull()
    return selected_rows(raw).groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(~rejected, 1)).alias("rows_accepted"),
        F.count(F.when(rejected, 1)).alias("rows_rejected"),
    )


