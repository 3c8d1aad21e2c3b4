"""Inputs of one run, each built once and shared by the analyses.

A ``Filings`` object holds the raw feeds and the models derived from them.
Every attribute is a lazy DataFrame except the entity dimension, which is
written once to the checkpoint folder (its keys are referenced by every other
model).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators.validate import accepted_rows, rejected_rows
from auditlake.plans import calendar as cal
from auditlake.plans import star
from auditlake.session import materialize
from auditlake.sources.feeds import FEED_TABLES, FEEDS
from auditlake.sources.readers import read_table


class Filings:
    """Raw feeds of one input folder and the models built from them.

    ``tables_dir`` holds ``annual_reports``, ``report_elements``,
    ``quarterly_taxes``, ``feed_files`` and ``published_counts`` as Parquet.
    Feeds can instead be given as DataFrames of raw rows (``raw=``).
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._raw = dict(raw or {})

    # -- inputs --------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name in self._raw:
            return self._raw[name]
        if self.tables_dir is None:
            raise ValueError(f"no input for table {name!r}")
        return read_table(self.spark, self.tables_dir, name)

    def raw(self, feed: str) -> DataFrame:
        """Raw rows of feed ``general``, ``financial`` or ``tax``."""
        return self.table(FEED_TABLES[feed])

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @cached_property
    def published_counts(self) -> DataFrame:
        return self.table("published_counts")

    # -- staging -------------------------------------------------------------
    def accepted(self, feed: str) -> DataFrame:
        return accepted_rows(self.raw(feed), FEEDS[feed])

    def rejected(self, feed: str) -> DataFrame:
        return rejected_rows(self.raw(feed), FEEDS[feed])

    @cached_property
    def general(self) -> DataFrame:
        return self.accepted("general")

    @cached_property
    def financial(self) -> DataFrame:
        return self.accepted("financial")

    @cached_property
    def tax(self) -> DataFrame:
        return self.accepted("tax")

    # -- star schema -------------------------------------------------------------
    @cached_property
    def date_dim(self) -> DataFrame:
        return cal.date_dim(self.spark)

    @cached_property
    def entity_dim(self) -> DataFrame:
        # Written once: every other model and most analyses refer to its keys.
        return materialize(star.entity_dim(self.general, self.tax), "entity_dim")

    @cached_property
    def fy_report_dim(self) -> DataFrame:
        return star.fy_report_dim(self.general, self.entity_dim, self.date_dim)

    @cached_property
    def tax_fact_rows(self) -> DataFrame:
        return star.tax_fact_rows(self.tax, self.entity_dim, self.date_dim)

    @cached_property
    def tax_fact(self) -> DataFrame:
        return star.tax_fact(self.tax, self.entity_dim, self.date_dim)

    # -- the same rows with the registry code as the entity's key ----------------
    @cached_property
    def reports_by_code(self) -> DataFrame:
        return star.fy_report_dim(self.general, None, self.date_dim)

    @cached_property
    def taxes_by_code(self) -> DataFrame:
        return star.tax_fact_rows(self.tax, None, self.date_dim)

    @cached_property
    def fields_by_code(self) -> DataFrame:
        """Latest field of activity of every entity in the tax feed."""
        return star.with_entity(star.latest_tax_per_entity(self.tax), None).select("entity_id", "reg_code", "emtak")

    @cached_property
    def pivot_financials(self) -> DataFrame:
        return star.pivot_financials(self.financial)

    @cached_property
    def financial_rows(self) -> DataFrame:
        return star.financial_performance_rows(self.financial, self.reports_by_code)

    @cached_property
    def financial_performance_fact(self) -> DataFrame:
        return star.financial_performance_fact(self.financial, self.reports_by_code)


def from_warehouse(spark: SparkSession, warehouse: str, tables_dir: str | None = None) -> Filings:
    """A ``Filings`` whose staged feeds and models are the tables a build wrote.

    After ``build_warehouse`` has run, analyses read the typed staging tables
    and the star schema instead of typing the raw feeds again, which is how
    repeated reporting should run at scale.  ``tables_dir`` is still needed by
    analyses that read the raw feeds or listings directly.
    """
    from auditlake.plans.staging import read_staged, staging_path
    from auditlake.plans.warehouse import read_star_schema

    ctx = Filings(spark, tables_dir)

    def staged(feed: str) -> DataFrame:
        spec = FEEDS[feed]
        return read_staged(spark, staging_path(warehouse, spec.table), spec)

    built = {
        "general": staged("general"),
        "financial": staged("financial"),
        "tax": staged("tax"),
    } | read_star_schema(spark, warehouse)
    built["tax_fact_rows"] = built["tax_fact"].drop("tax_data_id")
    built |= {"reports_by_code": built["fy_report_dim"], "taxes_by_code": built["tax_fact_rows"], "fields_by_code": built["entity_dim"]}
    built["financial_rows"] = built["financial_performance_fact"].drop("financial_performance_id")
    ctx.__dict__.update(built)
    return ctx
