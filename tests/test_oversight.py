"""Audit duty, delays, backlog and entity history on small rows worked out by hand (all made up)."""

from datetime import date

from pyspark.sql import functions as F

from auditlake.plans import oversight

GENERAL = "report_id string, reg_code string, fiscal_year int, period_end date, submission_date date, audited string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_required_audits(spark):
    general = spark.createDataFrame([("1", "a", 2020, None, None, "Jah"), ("1", "a", 2020, None, None, "Jah"), ("2", "b", 2020, None, None, "Ei"),
                                     ("3", "c", 2020, None, None, None), ("4", "d", 1999, None, None, "Ei")], GENERAL)
    pivot = spark.createDataFrame([("1", 101, 50), ("2", 10, None), ("3", 500, None)], "report_id string, revenue long, assets long")
    tax = spark.createDataFrame([("a", 2020, 7), ("a", 2020, 11), ("b", 2020, 3)], "reg_code string, year int, employees int")
    limits = spark.createDataFrame([(2020, 110, 100, 60, 10)], "fiscal_year long, price_index long, audit_revenue long, audit_assets long, audit_employees long")
    required = oversight.required_audits(general, pivot, tax, limits)
    assert rows(required) == [("a", 2020, 101, 50, 11, 2, True, True), ("b", 2020, 10, None, 3, 0, False, False),
                              ("c", 2020, 500, None, None, 1, None, False), ("d", 1999, None, None, None, None, None, False)]
    fields = spark.createDataFrame([("a", "TRADE")], "reg_code string, emtak string")
    assert rows(oversight.fixed_threshold_effect(required, fields, limits)) == [(2020, "TRADE", 1, 1, 0, 1, 1.0, 1)]
    huge = required.withColumn("revenue", F.lit(10**18)).withColumn("assets", F.lit(10**18))
    assert [r.indexed_entities for r in oversight.fixed_threshold_effect(huge, fields, limits).where("emtak = 'TRADE'").collect()] == [1]


def test_delay_and_backlog(spark):
    day = date
    general = spark.createDataFrame([
        ("1", "a", 2020, day(2020, 12, 31), day(2021, 1, 10), "Ei"), ("2", "a", 2021, day(2021, 12, 31), day(2022, 2, 1), "Jah"),
        ("2", "a", 2021, day(2021, 12, 31), day(2022, 5, 1), "Jah"), ("3", "a", 2147483647, day(2022, 3, 5), day(2022, 3, 1), None)], GENERAL)
    assert rows(oversight.audit_delay_effect(general)) == [(2021, False, True, 1, 32.0, 22.0)]
    got = {r.month_end: tuple(r)[1:] for r in oversight.submission_backlog(general).collect()}
    assert len(got) == 16 and got[day(2020, 12, 31)] == (1, 0, 0.0) and got[day(2021, 12, 31)] == (1, 1, 0.0)
    assert got[day(2022, 1, 31)] == (1, 1, 31.0) and got[day(2022, 2, 28)] == (0, 0, None) == got[day(2021, 1, 31)]


def test_entity_history(spark):
    tax = spark.createDataFrame([("a", 2020, 1, "Alpha", "T", None), ("a", 2020, 3, " ALPHA", "T", None), ("a", 2020, 3, None, "T", "X"),
                                 ("a", 2021, 1, "Alpha", "T", "X"), ("b", 2020, 4, "B", None, None)],
                                "reg_code string, year int, quarter int, entity_name string, entity_type string, emtak_field string")
    assert rows(oversight.entity_history(tax)) == [
        ("a", 1, " ALPHA", "T", None, date(2020, 1, 1), date(2020, 12, 31)), ("a", 2, "Alpha", "T", "X", date(2021, 1, 1), None),
        ("b", 1, "B", None, None, date(2020, 10, 1), None)]
