"""Names of delivered files, found once and joined by broadcast; all rows are made up for the tests."""

from auditlake.operators.validate import named_files, selected_files, validated_rows
from auditlake.sources.feeds import FINANCIAL


def test_a_large_file_is_not_gathered_in_one_task(spark):
    rows = spark.range(100).selectExpr(
        "string(id) report_id", "'balance' table_type", "'Varad' element_est", "'Assets' element_eng", "'5' element_value", "concat(2021 + id % 2, '_report_elements.csv') source_file"
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = selected_files(rows)
        joined = validated_rows(rows.join(files, "source_file", "left_semi"), FINANCIAL, named_files(spark, ["2021_report_elements.csv", "2022_report_elements.csv"]))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 2
        assert sorted(r.year for r in joined.collect()) == [2021] * 50 + [2022] * 50 and files.count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
