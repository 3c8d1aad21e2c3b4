"""Physical plans keep the work JVM-side and shuffle only where intended."""

import contextlib
import io
import os

import pytest

from auditlake import jobs
from tests.conftest import data_root

PLANNED = [
    "audit_counts", "audit_documents", "fy_report_dim", "tax_fact", "financial_performance_fact", "audit_trend",
    "audit_by_activity", "tax_totals_by_quarter", "top_entities_by_revenue", "revenue_growth", "tax_restatements",
    "duplicate_feed_rows", "entity_profile", "feed_rejects", "element_value_quantiles",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, tables, name):
    plan = plan_text(getattr(jobs, name)(spark, tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, tables):
    plan = plan_text(jobs.top_entities_by_revenue(spark, tables))
    assert "WindowGroupLimit" in plan


def test_calendar_keys_are_broadcast(spark, tables):
    plan = plan_text(jobs.fy_report_dim(spark, tables))
    assert "BroadcastExchange" in plan


def test_aggregates_combine_before_shuffling(spark, tables):
    plan = plan_text(jobs.pivot_financials(spark, tables))
    assert "partial_max" in plan
