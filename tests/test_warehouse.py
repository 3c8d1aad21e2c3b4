"""Analyses over a built warehouse equal the same analyses over the raw feeds."""

import os

import pytest
from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.plans import audit, taxes
from auditlake.plans.context import Filings, from_warehouse
from auditlake.plans.warehouse import build_warehouse
from auditlake.session import warehouse_dir
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_built_tables_serve_the_analyses(spark):
    tables = os.path.join(data_root(), "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, tables).collect()}
    assert counts["date_dim"] == 36526
    built = from_warehouse(spark, warehouse_dir(spark), tables)
    raw = Filings(spark, tables)
    assert built.entity_dim.count() == counts["entity_dim"] == raw.entity_dim.count()
    assert _rows(audit.audit_trend(spark, built.fy_report_dim)) == _rows(audit.audit_trend(spark, raw.fy_report_dim))
    assert _rows(audit.audit_by_activity(built.fy_report_dim, built.entity_dim)) == _rows(audit.audit_by_activity(raw.fy_report_dim, raw.entity_dim))
    assert _rows(taxes.tax_totals_by_quarter(built.tax_fact_rows)) == _rows(taxes.tax_totals_by_quarter(raw.tax_fact_rows))
    first_tax_fact = _rows(built.tax_fact)
    assert first_tax_fact == _rows(raw.tax_fact)
    assert _rows(built.financial_performance_fact) == _rows(raw.financial_performance_fact)
    # A build that breaks off after writing some tables leaves those of the last one in use.
    lost = raw.raw("financial").withColumn("element_value", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        build_warehouse(spark, {"general": raw.raw("general").limit(5), "tax": raw.raw("tax").limit(5), "financial": lost}, warehouse_dir(spark))
    assert _rows(from_warehouse(spark, warehouse_dir(spark), tables).tax_fact) == first_tax_fact
    # A second build over the same input gives the same tables.
    jobs.build_warehouse(spark, tables)
    again = from_warehouse(spark, warehouse_dir(spark), tables)
    assert _rows(spark.table("star_schema.tax_fact")) == first_tax_fact
    assert _rows(again.tax_fact) == first_tax_fact
