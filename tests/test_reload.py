"""Effect of loading files again, on small made-up rows with results worked out by hand."""

from pyspark.sql import functions as F

from auditlake.plans.reload import feed_reload_diff
from auditlake.sources.feeds import FINANCIAL, GENERAL


def test_reload_diff_of_line_items(spark):
    schema = "report_id string, table_type string, element_est string, element_eng string, element_value string, source_file string"
    row = lambda report, element, value, year=2021: (report, "balance_sheet", None, element, value, f"{year}_report_elements.csv")
    loaded = [row("1", "Assets", "5"), row("1", "Assets", "5"), row("1", "Assets", "6"), row("2", "Assets", "7"), row(None, "Cash", "1"),
              row("3", "Assets", "1 2"), row("9", "Assets", "1", 2020)]
    again = [row("1", "Assets", "5"), row("1", "Assets", "8"), row(None, "Cash", "1"), row("4", "Cash", None), row("5", "Cash", "x"),
             row("6", "Cash", "y"), row("1", "Assets", "5", 2022)]
    got = feed_reload_diff(spark.createDataFrame(loaded, schema), spark.createDataFrame(again, schema), FINANCIAL)
    assert sorted(tuple(r) for r in got.collect()) == [
        # Of three rows of report 1 one stays, one changes and one goes, as does that of report 2.
        ("financial", "2021_report_elements.csv", 2, 1, 1, 2, 1, 2),
        ("financial", "2022_report_elements.csv", 0, 0, 1, 0, 0, 0),
    ]


def test_same_file_in_another_order_changes_nothing(spark):
    rows = spark.range(50).select(
        *[(F.col("id") % 20).cast("string").alias(c) if c == "report_id" else F.lit(None).cast("string").alias(c) for c in GENERAL.columns],
        F.lit("general_2018.csv").alias("source_file"),
    )
    got = feed_reload_diff(rows, rows.orderBy(F.desc("report_id")), GENERAL).collect()
    assert [tuple(r) for r in got] == [("general", "general_2018.csv", 50, 0, 0, 0, 0, 0)]
    assert feed_reload_diff(rows, rows.limit(0), GENERAL).collect() == []
