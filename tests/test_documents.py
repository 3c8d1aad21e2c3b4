"""Publishing audit documents: upsert semantics and reruns."""

import os

from auditlake.plans import audit


def test_publish_upserts_and_is_repeatable(spark, scratch_dir):
    counts = spark.createDataFrame(
        [(2023, "Jah", 3), (2023, None, 1), (2023, "", 2), (2022, "Ei ", 5)], "fiscal_year int, audited string, count bigint"
    )
    docs = dict(tuple(r) for r in audit.audit_documents(counts).collect())
    assert docs == {"2023_audited_Jah": "3", "2023_audited_": "3", "2022_audited_Ei ": "5"}

    old = spark.createDataFrame([("2023_audited_Jah", "1"), ("2015_audited_Ei", "9")], "_id string, value string")
    merged = dict(tuple(r) for r in audit.upsert_documents(audit.audit_documents(counts), old).collect())
    assert merged == {"2023_audited_Jah": "3", "2023_audited_": "3", "2022_audited_Ei ": "5", "2015_audited_Ei": "9"}
    changes = {r._id: r.change for r in audit.document_changes(audit.audit_documents(counts), old).collect()}
    assert changes == {"2023_audited_Jah": "changed", "2023_audited_": "added", "2022_audited_Ei ": "added", "2015_audited_Ei": "kept"}


def test_csv_hop_keeps_labels(spark, scratch_dir):
    # Made-up report rows for the test.
    rows = [("1", "2023", "Ei "), ("2", "2023", "Jah"), ("3", None, None)]
    general = spark.createDataFrame(rows, "report_id string, fiscal_year string, audited string").selectExpr(
        "report_id", "cast(fiscal_year as int) fiscal_year", "audited"
    )
    old = spark.createDataFrame([("2015_audited_Ei", "9")], "_id string, value string")
    target = os.path.join(scratch_dir, "collection")
    first = sorted(tuple(r) for r in audit.publish_audit_documents(spark, general, old, os.path.join(scratch_dir, "csv"), target).collect())
    again = sorted(tuple(r) for r in audit.publish_audit_documents(spark, general, old, os.path.join(scratch_dir, "csv"), target).collect())
    assert first == again == [("2015_audited_Ei", "9"), ("2023_audited_Ei ", "1"), ("2023_audited_Jah", "1"), ("_audited_", "1")]
