"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the raw feed tables (``annual_reports``,
``report_elements``, ``quarterly_taxes``) and the listings
(``feed_files``, ``published_counts``) as Parquet.  Each function returns a
lazy DataFrame; the jobs that write (ingest, build, publish) write under the
session's warehouse directory before returning what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.plans import audit, financials, history, oversight, prediction, quality, reload, share_periods, star, taxes, updates, warehouse
from auditlake.plans.context import Filings
from auditlake.plans.staging import ingest
from auditlake.plans.star import FINANCIAL_ELEMENTS
from auditlake.session import materialize, warehouse_dir
from auditlake.sources import readers
from auditlake.sources.archive import archive_summary
from auditlake.sources.feeds import FEED_TABLES, FEEDS
from auditlake.versions import VersionedTables


def _ctx(spark: SparkSession, tables_dir: str) -> Filings:
    return Filings(spark, tables_dir)


# -- audit counts and documents ------------------------------------------------------
def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_counts(_ctx(spark, tables_dir).general)


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_documents(audit.audit_counts(_ctx(spark, tables_dir).general))


def audit_documents_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return audit.document_changes(audit.audit_documents(audit.audit_counts(ctx.general)), ctx.published_counts)


# -- star schema -------------------------------------------------------------------------
def date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).date_dim


def entity_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).entity_dim


def fy_report_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).fy_report_dim


def tax_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).tax_fact


def pivot_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).pivot_financials


def financial_performance_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).financial_performance_fact


# -- staging -----------------------------------------------------------------------------
def _ingest(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return ingest(spark, _ctx(spark, tables_dir).raw(feed), FEEDS[feed], warehouse_dir(spark))


def ingest_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "general")


def ingest_financial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "financial")


def ingest_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "tax")


# -- entities ----------------------------------------------------------------------------
def latest_report_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.latest_report_per_entity(_ctx(spark, tables_dir).general)


def latest_tax_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.latest_tax_per_entity(_ctx(spark, tables_dir).tax)


def entities_with_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ctx(spark, tables_dir).entity_dim.where(F.col("emtak").isNotNull())


def yearly_tax_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.yearly_tax_totals(_ctx(spark, tables_dir).tax_fact_rows)


# -- feed quality ------------------------------------------------------------------------
def _raw_feeds(ctx: Filings) -> dict:
    return {name: ctx.raw(name) for name in ("general", "financial", "tax")}


def source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.source_files(_ctx(spark, tables_dir).feed_files)


def file_name_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_name_periods(_ctx(spark, tables_dir).feed_files)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_rejects(_raw_feeds(_ctx(spark, tables_dir)))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_summary(_raw_feeds(_ctx(spark, tables_dir)))


def staging_reload_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the files delivered again, in the tables named ``*_again``, would change in staging."""
    ctx = _ctx(spark, tables_dir)
    return reload.staging_reload_diff(_raw_feeds(ctx), {feed: ctx.table(f"{table}_again") for feed, table in FEED_TABLES.items()})


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_feed_rows(_raw_feeds(_ctx(spark, tables_dir)))


def repeated_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_report_ids(_ctx(spark, tables_dir).general)


def entity_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return quality.entity_coverage(ctx.general, ctx.tax)


def orphan_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return quality.orphan_line_items(ctx.financial, ctx.general)


def late_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return quality.late_line_items(ctx.financial, ctx.general)


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    accepted = {"general": ctx.general, "financial": ctx.financial, "tax": ctx.tax}
    return quality.feed_freshness(_raw_feeds(ctx), accepted, ctx.feed_files)


def element_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    financial = _ctx(spark, tables_dir).financial
    names = [e for e, _ in FINANCIAL_ELEMENTS]
    # Most reports have an element once, so counting ahead of the shuffle would only fill the memory of the tasks that read.
    key = ["year", "element_eng", "report_id"]
    by_report = financial.repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("line_items"))
    counted = by_report.groupBy("year", "element_eng").agg(F.sum("line_items").alias("line_items"), F.count("report_id").alias("reports"))
    return counted.withColumn("mapped", F.coalesce(F.col("element_eng").isin(names), F.lit(False)))


# -- audit analyses ----------------------------------------------------------------------
def audit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_trend(spark, _ctx(spark, tables_dir).reports_by_code)


def audit_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return audit.audit_by_activity(ctx.reports_by_code, ctx.fields_by_code)


def audit_by_activity_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return audit.audit_by_activity_asof(ctx.reports_by_code, ctx.fields_by_code, ctx.tax)


def audit_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return audit.audit_by_county(ctx.reports_by_code, ctx.fields_by_code, ctx.tax)


def audit_trend_by_legal_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_trend_by_legal_form(_ctx(spark, tables_dir).general)


def audit_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_share_by_category(_ctx(spark, tables_dir).general)


def audit_opinion_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_opinion_mix(_ctx(spark, tables_dir).general)


def modified_opinion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.modified_opinion_counts(_ctx(spark, tables_dir).general)


def first_audit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.first_audit_year(_ctx(spark, tables_dir).fy_report_dim)


def audit_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.audit_transitions(_ctx(spark, tables_dir).reports_by_code)


def reports_outside_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reports_outside_calendar(_ctx(spark, tables_dir).reports_by_code)


def amended_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.amended_reports(_ctx(spark, tables_dir).fy_report_dim)


def submission_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.submission_delay_stats(_ctx(spark, tables_dir).reports_by_code)


def submissions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.submissions_by_month(_ctx(spark, tables_dir).general)


def entity_counts_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return audit.entity_counts_by_status(star.entity_rows(ctx.general, ctx.tax))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.table_preview(_ctx(spark, tables_dir).fy_report_dim, 20)


def audit_share_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return share_periods.audit_share_periods(audit_trend(spark, tables_dir), audit_by_activity(spark, tables_dir))


# -- tax analyses ------------------------------------------------------------------------
def tax_totals_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.tax_totals_by_quarter(_ctx(spark, tables_dir).taxes_by_code)


def tax_totals_by_activity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return taxes.tax_totals_by_activity_year(ctx.taxes_by_code, ctx.fields_by_code)


def labour_tax_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return taxes.labour_tax_per_employee(ctx.taxes_by_code, ctx.fields_by_code)


def quarterly_tax_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.quarterly_tax_by_county(_ctx(spark, tables_dir).tax)


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.revenue_growth(_ctx(spark, tables_dir).tax_fact_rows)


def top_entities_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.top_entities_by_revenue(_ctx(spark, tables_dir).tax_fact_rows, 10)


def vat_registration_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.vat_registration_share(_ctx(spark, tables_dir).tax)


def approx_entities_per_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.approx_entities_per_quarter(_ctx(spark, tables_dir).tax)


def revenue_quantiles_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return taxes.revenue_quantiles_by_activity(ctx.taxes_by_code, ctx.fields_by_code)


def element_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.element_value_quantiles(_ctx(spark, tables_dir).financial, [e for e, _ in FINANCIAL_ELEMENTS])


def entity_emtak_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.entity_emtak_changes(_ctx(spark, tables_dir).tax)


def entity_quarter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxes.entity_quarter_gaps(_ctx(spark, tables_dir).tax_fact_rows)


def tax_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return taxes.tax_latest_delivery(ctx.tax, ctx.feed_files)


def tax_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return taxes.tax_restatements(ctx.tax, ctx.feed_files)


# -- financial analyses ------------------------------------------------------------------
def financial_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return financials.financial_ratios(_ctx(spark, tables_dir).financial_rows)


def financials_by_activity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.financials_by_activity_year(ctx.financial_rows, ctx.reports_by_code, ctx.fields_by_code)


def negative_equity_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.negative_equity_entities(ctx.financial_rows, ctx.fy_report_dim)


def revenue_tax_vs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.revenue_tax_vs_report(ctx.financial_rows, ctx.fy_report_dim, ctx.tax_fact_rows)


def audited_without_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.audited_without_financials(ctx.fy_report_dim, ctx.financial)


def missing_annual_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.missing_annual_reports(ctx.tax_fact_rows, ctx.fy_report_dim)


def entity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return financials.entity_profile(ctx.entity_dim, ctx.fy_report_dim, ctx.tax_fact_rows, ctx.financial_rows)


# -- audit prediction --------------------------------------------------------------------
def audit_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return prediction.audit_features(ctx.tax_fact_rows, ctx.fy_report_dim, 3)


def audit_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return prediction.audit_prediction(prediction.audit_features(ctx.tax_fact_rows, ctx.fy_report_dim, 3), 2023)


def audit_prediction_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return prediction.audit_prediction_by_k(ctx.taxes_by_code, ctx.reports_by_code, 2023)


def audit_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return prediction.audit_risk_scores(prediction.audit_features(ctx.tax_fact_rows, ctx.fy_report_dim, 3), 2024, 2023)


def audit_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prediction.score_bands(audit_prediction(spark, tables_dir))


def audit_workload_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return prediction.audit_workload_forecast(prediction.audit_features(ctx.tax_fact_rows, ctx.fy_report_dim, 3), ctx.entity_dim, 2024)


# -- writing jobs ------------------------------------------------------------------------
def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.build_warehouse(spark, _raw_feeds(_ctx(spark, tables_dir)), warehouse_dir(spark))


def publish_audit_documents(spark: SparkSession, tables_dir: str, collection: str | None = None) -> DataFrame:
    """Publish audit counts into a collection that starts as ``published_counts``.

    Give the folder of a ``collection`` to publish into it again and again;
    without one, each call starts a new collection.

    The counts hop through a CSV export with a header and are read back by
    column name; the collection after the upsert is written as JSON under the
    warehouse and returned.
    """

    ctx = _ctx(spark, tables_dir)
    root = warehouse_dir(spark)
    return audit.publish_audit_documents(
        spark, ctx.general, ctx.published_counts, f"{root}/exports/audit_counts_csv", collection or f"{root}/published/{uuid.uuid4().hex}"
    )


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return archive_summary(spark, _raw_feeds(ctx), ctx.feed_files, f"{warehouse_dir(spark)}/archive")


def element_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.element_spelling_variants(_ctx(spark, tables_dir).financial, [e for e, _ in FINANCIAL_ELEMENTS])


# -- audit duty, delays and history --------------------------------------------------------
def required_audits(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return oversight.required_audits(ctx.general, ctx.pivot_financials, ctx.tax, ctx.table("size_limits"))


def fixed_threshold_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return oversight.fixed_threshold_effect(required_audits(spark, tables_dir), star.latest_tax_per_entity(ctx.tax), ctx.table("size_limits"))


def audit_size_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    return oversight.audit_size_classes(ctx.general, ctx.pivot_financials, ctx.tax, ctx.table("size_limits"))


def audit_delay_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.audit_delay_effect(_ctx(spark, tables_dir).general)


def submission_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.submission_backlog(_ctx(spark, tables_dir).general)


def entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return oversight.entity_history(_ctx(spark, tables_dir).tax)


# -- files delivered again -----------------------------------------------------------------
def _tables(spark: SparkSession, name: str) -> VersionedTables:
    """New versioned tables under the warehouse."""
    return VersionedTables(spark, f"{warehouse_dir(spark)}/{name}-{uuid.uuid4().hex}")


def republish_after_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish audit counts, reload corrected report files, publish again, and show what became of every document."""
    ctx, tables = _ctx(spark, tables_dir), _tables(spark, "republished")
    collection, exported = f"{tables.root}/published", f"{tables.root}/audit_counts_csv"

    def load_and_publish(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
        load = tables.begin()
        updates.stage(load, "general", raw)
        load.publish()
        reports = updates.staged_rows(tables, "general")
        return audit.publish_audit_documents(spark, reports, ctx.published_counts, exported, collection), reports

    earlier, _ = load_and_publish(ctx.raw("general"))
    final, reports = load_and_publish(ctx.table("annual_reports_again"))
    return audit.document_history(earlier, final, audit.audit_documents(audit.audit_counts(reports)))


def _deliveries(ctx: Filings, feed: str) -> list[tuple[DataFrame, DataFrame]]:
    """Raw rows of a feed's first and second delivery, each with its listing."""
    again = ctx.table(f"{FEED_TABLES[feed]}_again"), ctx.table("feed_files_again")
    return [(raw, listing.where(F.col("feed") == feed)) for raw, listing in ((ctx.raw(feed), ctx.feed_files), again)]


def audit_counts_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counts as they stood after each day on which report files arrived."""
    tables = _tables(spark, "history")
    days = lambda listing: {r["path"]: r["modified_at"].date() for r in listing.collect()}
    history.load_history(tables, "general", [(raw, days(listing)) for raw, listing in _deliveries(_ctx(spark, tables_dir), "general")])
    return history.audit_counts_history(tables)


def entity_key_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting entity keys over all deliveries of report and tax files."""
    ctx = _ctx(spark, tables_dir)
    seen = [[history.sighted_codes(raw, feed, listing) for raw, listing in _deliveries(ctx, feed)] for feed in ("general", "tax")]
    first, again = (materialize(a.union(b), "sighted-codes") for a, b in zip(*seen, strict=True))
    return history.entity_key_register(_tables(spark, "register"), first, again, ctx.table("feed_files_again"))
