"""Analyses of what changed between quarters, years and deliveries, on made-up rows worked out by hand."""

import datetime

from auditlake.plans import audit, taxes

TAX = "reg_code string, emtak_field string, state_taxes long, employee_taxes long, revenue long, employees int, year int, quarter int, source_file string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def deliveries(spark):
    """One quarter in three files, the last of them not the last by name."""
    row = lambda code, revenue, file, people=3: (code, "X", 1, None, revenue, people, 2024, 2, file)
    tax = spark.createDataFrame([
        row("1", 5, "b"), row("1", 9, "c"), row("1", 7, "a"), row("1", 7, "a"),  # first, between, last with a repeat
        row("2", 5, "b"), row("2", 5, "a", None),  # a head count withdrawn
        row("3", 5, "b"), row("3", 6, "b"), row("3", 7, "a"),  # two different rows in one file
        row("4", 5, "b"), row(None, 5, "b"), row(None, 6, "a"),
    ], TAX)
    day = lambda d: datetime.datetime(2024, 7, d)
    return tax, spark.createDataFrame([("a", day(9)), ("b", day(1)), ("c", day(5))], "path string, modified_at timestamp_ntz")


def test_latest_delivery(spark):
    kept = taxes.tax_latest_delivery(*deliveries(spark)).where("reg_code is not null").select("reg_code", "revenue", "source_file")
    assert rows(kept) == [("1", 7, "a"), ("2", 5, "a"), ("3", 7, "a"), ("4", 5, "b")]


def test_restatements(spark):
    got = taxes.tax_restatements(*deliveries(spark)).where("reg_code is not null")
    found = {(r.reg_code, r.measure, r.old_value, r.new_value, r.old_file, r.new_file) for r in got.collect()}
    assert found == {("1", "revenue", 5, 7, "b", "a"), ("2", "employees", 3, None, "b", "a")}


def test_quarter_gaps(spark):
    fact = spark.createDataFrame([(1, 2020, 3), (1, 2020, 3), (1, 2021, 2), (2, 2020, 1), (2, 2020, 2), (3, 2022, 4)], "entity_id long, year int, quarter int")
    assert rows(taxes.entity_quarter_gaps(fact)) == [(1, 2020, 4), (1, 2021, 1)]


def test_changes_of_activity(spark):
    row = lambda code, field, year, quarter: (code, field, 0, 0, 0, 0, year, quarter, "f")
    tax = spark.createDataFrame([
        row("1", "trade", 2020, 1), row("1", " TRADE ", 2020, 2), row("1", None, 2020, 3), row("1", "Farming", 2021, 1),
        row("1", "Transport", 2021, 1), row("1", "farming", 2021, 2), row(None, "A", 2020, 1), row(None, "B", 2020, 2),
    ], TAX)
    assert rows(taxes.entity_emtak_changes(tax)) == [("1", 2021, 1, "TRADE", "TRANSPORT"), ("1", 2021, 2, "TRANSPORT", "FARMING")]


def test_audit_transitions(spark):
    reports = spark.createDataFrame([
        (1, 2020, False), (1, 2021, True), (1, 2021, False), (1, 2022, True),  # became, then stayed
        (2, 2020, True), (2, 2021, False), (2, 2022, False),  # stopped
        (3, 2020, True), (3, 2022, True), (4, 2021, True), (5, 2024, True), (6, None, True),
    ], "entity_id long, fiscal_year int, audited boolean")
    assert rows(audit.audit_transitions(reports)) == [(2021, 1, 1, 0), (2022, 0, 0, 1)]


def test_activity_as_of_the_year(spark):
    row = lambda code, field, year, quarter: (code, field, 0, 0, 0, 0, year, quarter, "f")
    tax = spark.createDataFrame([row("a", "old", 2020, 1), row("a", "New ", 2020, 4), row("a", "Later", 2021, 1), row("b", "new", 2020, 2), row("c", "x", 2021, 1)], TAX)
    entities = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "entity_id long, reg_code string")
    reports = spark.createDataFrame([(1, 2020, True), (2, 2020, False), (1, 2021, False), (3, 2020, True)], "entity_id long, fiscal_year int, audited boolean")
    assert rows(audit.audit_by_activity_asof(reports, entities, tax)) == [("LATER", 2021, 1, 0, 0.0, 1), ("NEW", 2020, 2, 1, 0.5, 1)]
