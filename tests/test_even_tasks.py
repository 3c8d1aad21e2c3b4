"""Work stays even over tasks, and is done once per file, however many rows a file has."""

from pathlib import Path

from pyspark.sql import functions as F

from auditlake import jobs
from auditlake.plans.staging import staging_path, write_outcomes
from auditlake.operators.validate import validated_rows
from auditlake.sources import readers
from auditlake.sources.feeds import FINANCIAL

NAME = "2021_report_elements.csv"


def line_items(spark, rows=400):
    """Rows of one file, read by four tasks."""
    element = F.when(F.col("id") % 2 == 0, "Assets").otherwise("Other")
    report = F.when(F.col("id") % 10 != 0, (F.col("id") % 100).cast("string"))
    return spark.range(0, rows, 1, 4).select(
        report.alias("report_id"), F.lit("t").alias("table_type"), F.lit("e").alias("element_est"),
        element.alias("element_eng"), F.lit("5").alias("element_value"), F.lit(NAME).alias("source_file"),
    )


def parts(folder):
    return list(Path(folder).rglob(f"file={NAME}/part-*"))


def test_a_large_file_is_staged_by_the_tasks_that_read_it(spark, scratch_dir):
    path = staging_path(scratch_dir, FINANCIAL.table)
    write_outcomes(validated_rows(line_items(spark), FINANCIAL), path)
    assert len(parts(path)) == 4
    assert spark.read.parquet(path).count() == 400


def test_names_of_delivered_files_are_worked_out_once_per_file(spark, scratch_dir, monkeypatch):
    line_items(spark).write.partitionBy("source_file").csv(f"{scratch_dir}/landing", sep=";")
    real, per_row = readers.relative_source_file, F.raise_error(F.lit("worked out for a row")).cast("string")
    calls = []
    monkeypatch.setattr(readers, "relative_source_file", lambda *args: per_row if calls.append(args) or len(calls) > 1 else real(*args))
    rows = readers.read_feed_csv(spark, f"{scratch_dir}/landing", FINANCIAL, {"header": "false"})
    assert {tuple(r) for r in rows.groupBy("source_file").count().collect()} == {(NAME, 400)}


def test_element_coverage_groups_nothing_before_rows_are_dealt_out(spark, scratch_dir):
    line_items(spark).write.parquet(f"{scratch_dir}/report_elements.parquet")
    coverage = jobs.element_coverage(spark, scratch_dir)
    assert {tuple(r) for r in coverage.collect()} == {(2021, "Assets", 200, 40, True), (2021, "Other", 200, 50, False)}
    plan = jobs.element_coverage(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("REPARTITION_BY_COL", 1)[1]
