"""Analyses over the financial fact and the reports it belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.flags import safe_ratio
from auditlake.plans.audit import entity_years
from auditlake.plans.taxes import yearly_revenue


def financial_ratios(financial_rows: DataFrame) -> DataFrame:
    """Current ratio, equity ratio and profit margin per distinct fact row."""
    distinct = financial_rows.distinct()
    return distinct.select(
        "fy_report_id",
        safe_ratio(F.col("current_assets"), F.col("current_liabilities")).alias("current_ratio"),
        safe_ratio(F.col("equity"), F.col("assets")).alias("equity_ratio"),
        safe_ratio(F.col("profit_loss"), F.col("revenue")).alias("profit_margin"),
    )


def report_owner(reports: DataFrame) -> DataFrame:
    """``fy_report_id, entity_id, fiscal_year``: one row per report id."""
    return reports.groupBy("fy_report_id").agg(F.min("entity_id").alias("entity_id"), F.min("fiscal_year").alias("fiscal_year"))


def financials_by_activity_year(financial_rows: DataFrame, reports: DataFrame, entities: DataFrame) -> DataFrame:
    """Report-based revenue, assets and equity per field of activity and fiscal year."""
    rows = financial_rows.join(report_owner(reports), "fy_report_id", "inner")
    rows = rows.join(entities.select("entity_id", "emtak"), "entity_id", "left")
    return rows.groupBy("emtak", "fiscal_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("revenue").alias("revenue"),
        F.sum("assets").alias("assets"),
        F.sum("equity").alias("equity"),
        F.count(F.when(F.col("equity") < 0, 1)).alias("negative_equity"),
    )


def negative_equity_entities(financial_rows: DataFrame, reports: DataFrame) -> DataFrame:
    """Entity-years whose smallest reported equity is negative, with the audit flag."""
    owners = reports.select("fy_report_id", "entity_id", "fiscal_year").where(F.col("fiscal_year").isNotNull()).distinct()
    rows = financial_rows.select("fy_report_id", "equity").join(owners, "fy_report_id", "inner")
    lowest = rows.groupBy("entity_id", "fiscal_year").agg(F.min("equity").alias("equity")).where(F.col("equity") < 0)
    flags = entity_years(reports)
    joined = lowest.join(flags, ["entity_id", "fiscal_year"], "left")
    return joined.select("entity_id", "fiscal_year", "equity", F.coalesce(F.col("audited") == 1, F.lit(False)).alias("audited"))


def revenue_tax_vs_report(financial_rows: DataFrame, reports: DataFrame, tax_fact: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Revenue in each annual report against the entity's tax turnover of that year."""
    owners = reports.where(F.col("fiscal_year").between(first_year, last_year)).select("fy_report_id", "entity_id", "fiscal_year")
    rows = financial_rows.where(F.col("revenue").isNotNull()).select("fy_report_id", F.col("revenue").alias("report_revenue"))
    matched = rows.join(owners, "fy_report_id", "inner").select("fy_report_id", "entity_id", "fiscal_year", "report_revenue").distinct()
    taxes = yearly_revenue(tax_fact).select("entity_id", F.col("year").alias("fiscal_year"), F.col("revenue").alias("tax_revenue"))
    joined = matched.join(taxes, ["entity_id", "fiscal_year"], "left")
    return joined.select(
        "fy_report_id", "entity_id", "fiscal_year", "report_revenue", "tax_revenue",
        safe_ratio(F.col("report_revenue"), F.col("tax_revenue")).alias("ratio"),
    )


def audited_without_financials(reports: DataFrame, financial: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Audited reports of the years given that have no accepted line items at all."""
    audited = reports.where(F.col("audited") & F.col("fiscal_year").between(first_year, last_year))
    items = financial.where(F.col("report_id").isNotNull()).select(F.col("report_id").alias("fy_report_id")).distinct()
    return audited.join(items, "fy_report_id", "left_anti").select("fy_report_id", "entity_id", "fiscal_year").distinct()


def missing_annual_reports(tax_fact: DataFrame, reports: DataFrame, first_year: int = 2020, last_year: int = 2023) -> DataFrame:
    """Entity-years with positive tax turnover but no annual report for that fiscal year."""
    yearly = tax_fact.where(F.col("year").between(first_year, last_year)).groupBy("entity_id", "year").agg(
        F.sum("revenue").alias("tax_revenue"), F.max(F.col("revenue") > 0).alias("positive")
    )
    candidates = yearly.where(F.col("positive"))
    filed = reports.where(F.col("fiscal_year").isNotNull()).select("entity_id", F.col("fiscal_year").alias("year")).distinct()
    return candidates.join(filed, ["entity_id", "year"], "left_anti").select("entity_id", "year", "tax_revenue")


def entity_profile(entities: DataFrame, reports: DataFrame, tax_fact: DataFrame, financial_fact: DataFrame) -> DataFrame:
    """One summary row per entity: reports, audited years, last fiscal and tax year,
    last yearly tax turnover and financial fact rows of its reports."""
    report_stats = reports.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.when(F.col("audited"), F.col("fiscal_year"))).alias("audited_years"),
        F.max("fiscal_year").alias("last_fiscal_year"),
    )
    yearly = yearly_revenue(tax_fact)
    last_tax = yearly.groupBy("entity_id").agg(F.max(F.struct("year", "revenue")).alias("w")).select(
        "entity_id", F.col("w.year").alias("last_tax_year"), F.col("w.revenue").alias("last_tax_revenue")
    )
    owners = reports.select("fy_report_id", "entity_id").distinct()
    items = financial_fact.select("fy_report_id").join(owners, "fy_report_id", "inner").groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("report_items")
    )
    profile = (
        entities.select("entity_id", "reg_code", "name", "emtak")
        .join(report_stats, "entity_id", "left")
        .join(last_tax, "entity_id", "left")
        .join(items, "entity_id", "left")
    )
    return profile.select(
        "entity_id", "reg_code", "name", "emtak",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("audited_years", F.lit(0)).cast("bigint").alias("audited_years"),
        "last_fiscal_year", "last_tax_year", "last_tax_revenue",
        F.coalesce("report_items", F.lit(0)).cast("bigint").alias("report_items"),
    )
