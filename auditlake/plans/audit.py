"""Audit questions: counts, published documents, trends and shares.

Most analyses reduce reports to an entity-year table first (one row per
entity and fiscal year with "any report audited"), which is a map-side
combined aggregate; all later counting runs on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.functions.flags import AUDITED_LABEL, audit_document_id, normalised_activity, safe_ratio
from auditlake.operators.latest import latest_per_key


# -- counts and documents --------------------------------------------------------
def audit_counts(general: DataFrame) -> DataFrame:
    """Accepted reports per fiscal year and raw audit label; NULLs are their own groups."""
    return general.groupBy("fiscal_year", "audited").agg(F.count(F.lit(1)).alias("count"))


def audit_documents(counts: DataFrame) -> DataFrame:
    """Keyed documents ``_id = <year>_audited_<label>``, ``value`` = count as text.

    A NULL and an empty label share one id, so their counts are added.
    """
    docs = counts.select(audit_document_id(F.col("fiscal_year"), F.col("audited")).alias("_id"), F.col("count").cast("bigint"))
    return docs.groupBy("_id").agg(F.sum("count").cast("string").alias("value"))


def document_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What an upsert of ``new`` into ``old`` would do, per ``_id``:
    added, changed, same, or kept (only old; the upsert leaves it)."""
    n = new.select("_id", F.col("value").alias("new_value"))
    o = old.select("_id", F.col("value").alias("old_value"))
    both = o.join(n, "_id", "full")
    change = (
        F.when(F.col("old_value").isNull() & F.col("new_value").isNotNull(), "added")
        .when(F.col("new_value").isNull(), "kept")
        .when(F.col("old_value") == F.col("new_value"), "same")
        .otherwise("changed")
    )
    return both.select("_id", "old_value", "new_value", change.alias("change"))


def document_history(earlier: DataFrame, final: DataFrame, computed: DataFrame) -> DataFrame:
    """Each document of the final collection with its value in the earlier one, and whether the last run computed it."""
    before = earlier.select("_id", F.col("value").alias("earlier_value"))
    current = computed.select("_id", F.lit(True).alias("current"))
    joined = final.join(before, "_id", "left").join(current, "_id", "left")
    return joined.select("_id", "value", "earlier_value", F.coalesce("current", F.lit(False)).alias("current"))


def upsert_documents(new: DataFrame, old: DataFrame) -> DataFrame:
    """Collection after upserting ``new`` by ``_id``: nothing is deleted."""
    untouched = old.select("_id", "value").join(new.select("_id"), "_id", "left_anti")
    return untouched.unionByName(new.select("_id", "value"))


def export_counts_csv(counts: DataFrame, path: str) -> None:
    """Write counts as CSV with a header; spaces inside labels are kept."""
    (
        counts.write.mode("overwrite")
        .option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported counts back by column name, labels with line breaks included."""
    df = (
        spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(F.col("fiscal_year"), F.col("audited"), F.col("count").cast("bigint").alias("count"))


def publish_audit_documents(
    spark: SparkSession,
    general: DataFrame,
    existing: DataFrame,
    export_path: str,
    collection_path: str,
    collection_format: str = "json",
) -> DataFrame:
    """Count, hop through CSV, upsert into the collection and write it.

    The collection under ``collection_path`` lasts between runs; ``existing``
    is what it holds before the first.  Each run writes a complete new
    version beside the last, so readers never meet a half-written one.
    ``collection_format`` is any Spark data source that holds ``_id, value``
    documents (JSON by default).  Returns the collection as written.
    """
    export_counts_csv(audit_counts(general), export_path)
    documents = audit_documents(read_counts_csv(spark, export_path))
    version = _last_version(spark, collection_path)
    if version:
        existing = _read_version(spark, collection_path, collection_format, version)
    upsert_documents(documents, existing).write.mode("overwrite").format(collection_format).save(f"{collection_path}/version={version + 1}")
    return _read_version(spark, collection_path, collection_format, version + 1)


def _read_version(spark: SparkSession, path: str, kind: str, version: int) -> DataFrame:
    return spark.read.schema("_id string, value string").format(kind).load(f"{path}/version={version}")


def _last_version(spark: SparkSession, path: str) -> int:
    """Number of the latest complete version of a collection, 0 if there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().removeprefix("version=")) for f in found), default=0)


# -- entity-year audit table -------------------------------------------------------
def entity_years(reports: DataFrame) -> DataFrame:
    """``entity_id, fiscal_year, audited``: any audited report of the entity that year.

    Rows with a NULL fiscal year are left out.
    """
    known = reports.where(F.col("fiscal_year").isNotNull())
    return known.groupBy("entity_id", "fiscal_year").agg(F.max(F.col("audited").cast("int")).alias("audited"))


def _shares(entity_year_groups: DataFrame, group: list[str]) -> DataFrame:
    counted = entity_year_groups.groupBy(*group).agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("audited").cast("bigint").alias("audited_entities"),
    )
    return counted.withColumn("share", safe_ratio(F.col("audited_entities"), F.col("entities")))


def audit_trend(spark: SparkSession, reports: DataFrame, first_year: int = 2016, last_year: int = 2023) -> DataFrame:
    """Per fiscal year in the range: entities, audited entities, share and the
    change of audited entities on the previous year; every year present."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("fiscal_year"))
    ey = entity_years(reports).where(F.col("fiscal_year").between(first_year, last_year))
    counted = _shares(ey, ["fiscal_year"])
    full = years.join(counted, "fiscal_year", "left").select(
        "fiscal_year",
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
        F.coalesce("audited_entities", F.lit(0)).cast("bigint").alias("audited_entities"),
    )
    # The window runs over one row per year of the requested range only.
    previous = F.lag("audited_entities").over(Window.orderBy("fiscal_year"))
    return full.select(
        "fiscal_year",
        "entities",
        "audited_entities",
        safe_ratio(F.col("audited_entities"), F.col("entities")).alias("share"),
        (F.col("audited_entities") - previous).alias("change"),
    )


def _rank_in_year(df: DataFrame) -> DataFrame:
    rank = F.rank().over(Window.partitionBy("fiscal_year").orderBy(F.col("share").desc()))
    return df.withColumn("rank", rank.cast("int"))


def audit_by_activity(reports: DataFrame, entities: DataFrame) -> DataFrame:
    """Audited share of entities per field of activity (each entity's latest field,
    for all years) and fiscal year, ranked within the year by share."""
    fields = entities.where(F.col("emtak").isNotNull()).select("entity_id", "emtak")
    ey = entity_years(reports).join(fields, "entity_id", "inner")
    shares = _shares(ey, ["emtak", "fiscal_year"])
    return _rank_in_year(shares).select("emtak", "fiscal_year", "entities", "audited_entities", "share", "rank")


def yearly_tax_attribute(tax: DataFrame, entities: DataFrame, column: str, output: str, transform=None) -> DataFrame:
    """``entity_id, year, <output>``: ``column`` of the entity's latest tax row in
    each year (latest by quarter, ties to the greater value, NULLs losing).

    Entity-years whose winning value is NULL are left out.
    """
    keyed = tax.join(entities.where(F.col("reg_code").isNotNull()).select("reg_code", "entity_id"), "reg_code", "inner")
    keyed = keyed.select(F.struct("entity_id", "year").alias("k"), "quarter", column)
    latest = latest_per_key(keyed, "k", ["quarter", column], {output: column})
    value = transform(F.col(output)) if transform else F.col(output)
    return latest.select(F.col("k.entity_id").alias("entity_id"), F.col("k.year").alias("year"), value.alias(output)).where(
        F.col(output).isNotNull()
    )


def audit_by_activity_asof(reports: DataFrame, entities: DataFrame, tax: DataFrame) -> DataFrame:
    """Audited share per field of activity the entity had in that year
    (its latest tax row of the year, trimmed and upper-cased)."""
    fields = yearly_tax_attribute(tax, entities, "emtak_field", "emtak", normalised_activity)
    ey = entity_years(reports).join(
        fields.withColumnRenamed("year", "fiscal_year"), ["entity_id", "fiscal_year"], "inner"
    )
    shares = _shares(ey, ["emtak", "fiscal_year"])
    return _rank_in_year(shares).select("emtak", "fiscal_year", "entities", "audited_entities", "share", "rank")


def audit_by_county(reports: DataFrame, entities: DataFrame, tax: DataFrame) -> DataFrame:
    """Audited share of entities per county (from the entity's latest tax row
    of that year) and fiscal year."""
    counties = yearly_tax_attribute(tax, entities, "county", "county")
    ey = entity_years(reports).join(
        counties.withColumnRenamed("year", "fiscal_year"), ["entity_id", "fiscal_year"], "inner"
    )
    return _shares(ey, ["county", "fiscal_year"]).select("county", "fiscal_year", "entities", "audited_entities", "share")


def _label_share(general: DataFrame, group: list[str]) -> DataFrame:
    counted = general.groupBy(*group).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("audited") == AUDITED_LABEL, 1)).alias("audited_reports"),
    )
    return counted.withColumn("share", safe_ratio(F.col("audited_reports"), F.col("reports")))


def audit_trend_by_legal_form(general: DataFrame) -> DataFrame:
    """Audited share of accepted reports per fiscal year and legal form."""
    return _label_share(general, ["fiscal_year", "legal_form"])


def audit_share_by_category(general: DataFrame) -> DataFrame:
    """Audited share of accepted reports per fiscal year and size category."""
    return _label_share(general, ["fiscal_year", "report_category"])


def audit_opinion_mix(general: DataFrame) -> DataFrame:
    """Audits and reviews per fiscal year by type and opinion."""
    return (
        general.where(F.col("audit_type").isNotNull())
        .groupBy("fiscal_year", "audit_type", "audit_decision")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def _has_text(c):
    return F.coalesce(F.trim(c) != "", F.lit(False))


def modified_opinion_counts(general: DataFrame) -> DataFrame:
    """Per fiscal year: opinions, modified opinions, going-concern flags and the
    mean length of the main modification text."""
    opinions = general.where(F.col("audit_decision").isNotNull())
    modified = _has_text(F.col("modification_main")) | _has_text(F.col("modification_other")) | _has_text(F.col("modification_cont"))
    return opinions.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("opinions"),
        F.count(F.when(modified, 1)).alias("modified"),
        F.count(F.when(_has_text(F.col("modification_cont")), 1)).alias("going_concern"),
        F.avg(F.char_length("modification_main")).alias("avg_main_chars"),
    )


def first_audit_year(reports: DataFrame) -> DataFrame:
    """For each entity ever audited: first audited fiscal year and number of audited years."""
    audited = reports.where(F.col("audited") & F.col("fiscal_year").isNotNull())
    return audited.groupBy("entity_id").agg(
        F.min("fiscal_year").alias("first_year"),
        F.count_distinct("fiscal_year").alias("audited_years"),
    )


def audit_transitions(reports: DataFrame) -> DataFrame:
    """Per fiscal year Y with reports in Y-1 and Y: entities that became, stopped
    being or stayed audited, among entities with reports in both years."""
    ey = entity_years(reports).withColumn("fiscal_year", F.col("fiscal_year").cast("bigint"))  # the year after the largest int exists
    prev = ey.select("entity_id", (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("audited").alias("was"))
    pairs = ey.join(prev, ["entity_id", "fiscal_year"], "inner")
    counted = pairs.groupBy("fiscal_year").agg(
        F.count(F.when((F.col("was") == 0) & (F.col("audited") == 1), 1)).alias("became"),
        F.count(F.when((F.col("was") == 1) & (F.col("audited") == 0), 1)).alias("stopped"),
        F.count(F.when((F.col("was") == 1) & (F.col("audited") == 1), 1)).alias("stayed"),
    )
    years = ey.select("fiscal_year").distinct()
    spine = years.join(years.select((F.col("fiscal_year") + 1).alias("fiscal_year")), "fiscal_year", "inner")
    out = spine.join(counted, "fiscal_year", "left")
    return out.select(
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("became", "stopped", "stayed")],
    )


# -- report-level summaries -----------------------------------------------------------
def reports_outside_calendar(reports: DataFrame) -> DataFrame:
    """Reports whose fiscal year has no calendar key, per fiscal year."""
    return reports.where(F.col("fiscal_year_id").isNull()).groupBy("fiscal_year").agg(F.count(F.lit(1)).alias("reports"))


def amended_reports(reports: DataFrame) -> DataFrame:
    """Entity-years with at least two distinct report ids."""
    known = reports.where(F.col("fiscal_year").isNotNull() & F.col("fy_report_id").isNotNull())
    counted = known.groupBy("entity_id", "fiscal_year").agg(F.count_distinct("fy_report_id").alias("reports"))
    return counted.where(F.col("reports") >= 2)


def submission_delay_stats(reports: DataFrame) -> DataFrame:
    """Days from period end to submission per fiscal year: count, min, max, mean."""
    known = reports.where(F.col("fiscal_year").isNotNull() & F.col("period_end").isNotNull() & F.col("submission_date").isNotNull())
    delay = F.datediff("submission_date", "period_end")
    return known.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(delay).cast("int").alias("min_days"),
        F.max(delay).cast("int").alias("max_days"),
        F.avg(delay).alias("avg_days"),
    )


def submissions_by_month(general: DataFrame) -> DataFrame:
    """Submissions per calendar month, audited ones, and those for old fiscal years."""
    rows = general.where(F.col("submission_date").isNotNull())
    year = F.year("submission_date")
    late = F.col("fiscal_year").isNotNull() & (F.col("fiscal_year") < year - 1)
    return rows.groupBy(year.alias("year"), F.month("submission_date").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("audited") == AUDITED_LABEL, 1)).alias("audited_reports"),
        F.count(F.when(late, 1)).alias("late_fiscal"),
    )


def entity_counts_by_status(entities: DataFrame) -> DataFrame:
    """Entities per status and legal form."""
    return entities.groupBy("status", "legal_form").agg(F.count(F.lit(1)).alias("entities"))


def table_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows ordered by every column, ascending with NULLs last.

    Planned as a top-k (per-partition take, then merge), not a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)
