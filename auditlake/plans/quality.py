"""Feed quality: file selection and periods, rejects, load summaries,
duplicates, coverage between feeds and freshness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.periods import financial_year, tax_year_quarter
from auditlake.operators.lookup import bounded_broadcast
from auditlake.operators.validate import outcome_counts, rejected_rows
from auditlake.session import materialize
from auditlake.sources.feeds import FEEDS, SOURCE_FILE
from auditlake.sources.readers import source_files

# A feed listing names files, not rows; it is broadcast only below this size.
LISTING_MAX_ROWS = 1_000_000
# Hashes of repeated lines, 8 bytes each, are broadcast below this many.
REPEATED_MAX_ROWS = 5_000_000


def file_name_periods(listing: DataFrame) -> DataFrame:
    """Every selected file with the year and quarter its name gives, and validity."""
    files = source_files(listing)
    path = F.col("path")
    fin_year = financial_year(path)
    tax_year, tax_quarter = tax_year_quarter(path)
    year = F.when(F.col("feed") == "financial", fin_year).when(F.col("feed") == "tax", tax_year)
    quarter = F.when(F.col("feed") == "tax", tax_quarter)
    valid = (
        F.when(F.col("feed") == "general", F.lit(True))
        .when(F.col("feed") == "financial", fin_year.isNotNull())
        .when(F.col("feed") == "tax", tax_year.isNotNull())
        .otherwise(F.lit(False))
    )
    return files.select("feed", "path", year.cast("int").alias("year"), quarter.cast("int").alias("quarter"), valid.alias("valid"))


def feed_rejects(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of all feeds with the first failing field as the reason."""
    parts = [rejected_rows(raw_feeds[name], FEEDS[name]) for name in ("general", "financial", "tax")]
    return reduce(DataFrame.unionByName, parts)


def _file_period(spec_name: str):
    path = F.col(SOURCE_FILE)
    if spec_name == "financial":
        return financial_year(path), F.lit(None).cast("int")
    if spec_name == "tax":
        return tax_year_quarter(path)
    return F.lit(None).cast("int"), F.lit(None).cast("int")


def load_summary(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed file: rows read, accepted and rejected, and the period of its name."""
    parts = []
    for name in ("general", "financial", "tax"):
        year, quarter = _file_period(name)
        counts = outcome_counts(raw_feeds[name], FEEDS[name])
        parts.append(
            counts.select(
                F.lit(name).alias("feed"), SOURCE_FILE, "rows_read", "rows_accepted", "rows_rejected",
                year.cast("int").alias("year"), quarter.cast("int").alias("quarter"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def repeated_lines(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with ``copies`` > 1.

    Exact, in two phases: a 64-bit hash of each row is counted first, which
    shuffles only hashes; then only rows whose hash occurs more than once are
    grouped by their full columns, so a hash collision cannot merge different
    rows.  The whole feed is never shuffled with all its columns.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    hashed = raw.select(*columns).withColumn("_h", row_hash)
    counted = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated = bounded_broadcast(materialize(counted.select("_h"), "repeated-lines"), REPEATED_MAX_ROWS)
    candidates = hashed.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1)


def duplicate_feed_rows(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Lines delivered more than once verbatim (every column equal, NULL equal to NULL)."""
    parts = []
    for name in ("general", "financial", "tax"):
        columns = FEEDS[name].columns + [SOURCE_FILE]
        groups = repeated_lines(raw_feeds[name], columns)
        parts.append(groups.select(F.lit(name).alias("feed"), SOURCE_FILE, F.col(FEEDS[name].first_column).alias("first_value"), "copies"))
    return reduce(DataFrame.unionByName, parts)


def repeated_report_ids(general: DataFrame) -> DataFrame:
    """Report ids found in differing accepted rows: versions, files and labels."""
    versions = general.where(F.col("report_id").isNotNull()).distinct()
    per_id = versions.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(SOURCE_FILE).alias("files"),
        F.count_distinct("audited").alias("labels"),
    )
    return per_id.where(F.col("versions") > 1)


def entity_coverage(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Distinct registry codes in both feeds, only in reports, only in taxes."""
    g = general.where(F.col("reg_code").isNotNull()).select("reg_code").distinct().withColumn("g", F.lit(1))
    t = tax.where(F.col("reg_code").isNotNull()).select("reg_code").distinct().withColumn("t", F.lit(1))
    both = g.join(t, "reg_code", "full")
    source = F.when(F.col("g").isNotNull() & F.col("t").isNotNull(), "both").when(F.col("g").isNotNull(), "general_only").otherwise("tax_only")
    counted = both.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("entities"))
    spark = general.sparkSession
    labels = spark.createDataFrame([("both",), ("general_only",), ("tax_only",)], "source string")
    return labels.join(counted, "source", "left").select("source", F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"))


def orphan_line_items(financial: DataFrame, general: DataFrame) -> DataFrame:
    """Line items whose report id is in no accepted report row; NULL ids always are."""
    reports = general.where(F.col("report_id").isNotNull()).select("report_id").distinct()
    # Counted before the join, a report with very many line items is one row.
    items = financial.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("line_items"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return items.join(reports, "report_id", "left_anti")


def late_line_items(financial: DataFrame, general: DataFrame) -> DataFrame:
    """Line items in a file of another year than their report's fiscal year."""
    years = general.where(F.col("fiscal_year").isNotNull()).select("report_id", "fiscal_year").distinct()
    items = financial.groupBy("report_id", "year").agg(F.count(F.lit(1)).alias("line_items"))
    matched = items.join(years, "report_id", "inner").where(F.col("year") != F.col("fiscal_year"))
    return matched.groupBy("year", "fiscal_year").agg(F.sum("line_items").alias("line_items"), F.count(F.lit(1)).alias("reports"))


def feed_freshness(raw_feeds: dict[str, DataFrame], accepted: dict[str, DataFrame], listing: DataFrame) -> DataFrame:
    """Per feed: files delivered, latest arrival among them and latest period staged."""
    arrivals = bounded_broadcast(listing.select(F.col("path").alias(SOURCE_FILE), "modified_at"), LISTING_MAX_ROWS)
    periods = {
        "general": F.max("fiscal_year"),
        "financial": F.max("year"),
        "tax": F.max(F.col("year") * 10 + F.col("quarter")),
    }
    parts = []
    for name in ("general", "financial", "tax"):
        files = raw_feeds[name].select(SOURCE_FILE).distinct()
        delivered = files.join(arrivals, SOURCE_FILE, "left").agg(
            F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("last_arrival")
        )
        period = accepted[name].agg(periods[name].cast("int").alias("last_period"))
        parts.append(delivered.crossJoin(period).select(F.lit(name).alias("feed"), "files", "last_arrival", "last_period"))
    return reduce(DataFrame.unionByName, parts)


def _spelling_key(c):
    """Element id without surrounding spaces or case, with the depreciation
    misspelling folded onto the recognised spelling."""
    return F.regexp_replace(F.lower(F.trim(c)), "depreciation", "deprecation")


def element_spelling_variants(financial: DataFrame, elements: list[str]) -> DataFrame:
    """Delivered element ids that miss a recognised pivot element only by case,
    surrounding spaces or the depreciation misspelling, with how many line
    items and reports carry each spelling.  These amounts are not pivoted."""
    spark = financial.sparkSession
    recognised = spark.createDataFrame([(e,) for e in elements], "recognised string")
    keys = F.broadcast(recognised.select("recognised", _spelling_key(F.col("recognised")).alias("_k")))
    rows = financial.where(F.col("element_eng").isNotNull()).select("element_eng", "report_id", _spelling_key(F.col("element_eng")).alias("_k"))
    variants = rows.join(keys, "_k", "inner").where(F.col("element_eng") != F.col("recognised"))
    return variants.groupBy("element_eng", "recognised").agg(
        F.count(F.lit(1)).alias("line_items"), F.count_distinct("report_id").alias("reports")
    )
