"""Queries without an exact reference: round trips, brute force and held-out accuracy."""

import os

import pytest

from auditlake import jobs
from tests.compare import duck_views
from tests.conftest import data_root
from auditlake.plans.reference_sql import with_shared_relations


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    return duck_views(tables)


def test_rejects_and_accepted_make_up_the_input(spark, tables, duck):
    rejects = jobs.feed_rejects(spark, tables)
    summary = {(r.feed, r.source_file): (r.rows_read, r.rows_accepted, r.rows_rejected) for r in jobs.load_summary(spark, tables).collect()}
    per_file = {}
    for r in rejects.groupBy("feed", "source_file").count().collect():
        per_file[(r.feed, r.source_file)] = r["count"]
    for key, (read, accepted, rejected) in summary.items():
        assert read == accepted + rejected
        assert per_file.get(key, 0) == rejected
    raw_total = sum(duck.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0] for t in ("annual_reports", "report_elements", "quarterly_taxes"))
    assert sum(v[0] for v in summary.values()) == raw_total


def test_approx_entities_within_five_percent(spark, tables, duck):
    exact = dict(
        ((y, q), n)
        for y, q, n in duck.sql(with_shared_relations("SELECT year, quarter, count(DISTINCT reg_code) AS n FROM tax_ok GROUP BY ALL")).fetchall()
    )
    got = {(r.year, r.quarter): r.entities_estimate for r in jobs.approx_entities_per_quarter(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def _rank_error_ok(values, v, q, tolerance):
    """Some rank that ``v`` occupies (ties span several) lies within tolerance of q * n."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    slack = tolerance * n + 1
    return min(values) <= v <= max(values) and below <= q * n + slack and at_most - 1 >= q * n - slack


def test_element_value_quantiles(spark, tables, duck):
    rows = duck.sql(with_shared_relations(
        "SELECT element_eng, list(element_value) AS v FROM financial_ok WHERE element_value IS NOT NULL GROUP BY element_eng"
    )).fetchall()
    values = dict(rows)
    got = jobs.element_value_quantiles(spark, tables).collect()
    assert len(got) == 13
    for r in got:
        vals = values[r.element_eng]
        assert r.line_items == len(vals)
        assert _rank_error_ok(vals, r.p50, 0.5, 0.001)
        assert _rank_error_ok(vals, r.p99, 0.99, 0.001)


def test_revenue_quantiles(spark, tables, duck):
    rows = duck.sql(with_shared_relations(
        "SELECT e.emtak, y.year, list(y.revenue) FROM yearly_tax y JOIN entity_dim e USING (entity_id) "
        "WHERE y.revenue IS NOT NULL GROUP BY ALL"
    )).fetchall()
    values = {(e, y): v for e, y, v in rows}
    got = jobs.revenue_quantiles_by_activity(spark, tables).collect()
    assert len(got) == len(values)
    for r in got:
        vals = values[(r.emtak, r.year)]
        assert r.entities == len(vals)
        assert _rank_error_ok(vals, r.p50, 0.5, 0.01)
        assert _rank_error_ok(vals, r.p90, 0.9, 0.01)


def test_audit_prediction_laws(spark, tables):
    from auditlake.plans.prediction import evaluate

    scores = jobs.audit_prediction(spark, tables)
    assert scores.columns == ["entity_id", "year", "label", "score"]
    assert {r.year for r in scores.select("year").distinct().collect()} == {2023}
    m = evaluate(scores)
    assert all(0 <= r.score <= 1 for r in scores.collect())
    if m["positives"] >= 20:
        assert m["auprc"] >= 2 * m["positives"] / m["test_rows"]
        assert m["auroc"] >= 0.75


def test_scores_can_be_taken_at_face_value(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    bands = jobs.audit_score_calibration(spark, tables).collect()
    entities, audited = sum(r.entities for r in bands), sum(r.audited for r in bands)
    mean = sum(r.mean_score * r.entities for r in bands) / entities
    assert audited >= 200 and abs(mean - audited / entities) <= audited / entities / 5
    assert all(abs(r.mean_score - r.audited_share) <= 0.1 for r in bands if r.entities >= 200)
    assert sum(r.audited for r in bands if r.band >= 3) >= audited / 3


def test_workload_forecast_adds_up(spark, tables):
    rows = jobs.audit_workload_forecast(spark, tables).collect()
    features = jobs.audit_features(spark, tables)
    for year, covered in ((2023, features.where("year = 2023 and label is not null")), (2024, features.where("year = 2024"))):
        part = [r for r in rows if r.year == year]
        assert sum(r.entities for r in part) == covered.count() and all(0 <= r.expected_audits <= r.entities for r in part)
        assert [r.audits for r in part] == [None] * len(part) if year == 2024 else sum(r.audits for r in part) == covered.where("label").count()
    assert len({(r.year, r.emtak) for r in rows}) == len(rows)


def test_audit_prediction_by_k_laws(spark, tables):
    rows = jobs.audit_prediction_by_k(spark, tables).collect()
    assert [r.k for r in rows] == [1, 2, 3]
    for r in rows:
        if r.positives >= 20:
            assert r.auprc >= 2 * r.positives / r.test_rows and r.auroc >= 0.7


def test_audit_risk_scores_rank_agrees(spark, tables):
    rows = jobs.audit_risk_scores(spark, tables).collect()
    features = jobs.audit_features(spark, tables).where("year = 2024").count()
    assert len(rows) == features
    scores = sorted((r.score for r in rows), reverse=True)
    for r in rows:
        assert 0 <= r.score <= 1 and r.year == 2024
        assert r.rank == 1 + sum(1 for s in scores if s > r.score)


def test_raw_archive_round_trip(spark, tables, duck):
    summary = {(r.feed, r.source_file): r.rows for r in jobs.raw_archive(spark, tables).collect()}
    expected = {}
    for feed, table in (("general", "annual_reports"), ("financial", "report_elements"), ("tax", "quarterly_taxes")):
        for f, n in duck.sql(f"SELECT source_file, count(*) FROM {table} GROUP BY 1").fetchall():
            expected[(feed, f)] = n
    assert summary == expected
    from auditlake.session import warehouse_dir

    archived = spark.read.parquet(f"{warehouse_dir(spark)}/archive/tax")
    raw = spark.read.parquet(os.path.join(tables, "quarterly_taxes.parquet"))
    assert archived.select(*raw.columns).exceptAll(raw).count() == 0
    assert raw.exceptAll(archived.select(*raw.columns)).count() == 0
