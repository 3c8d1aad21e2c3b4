"""Hand-worked star schema over a few rows that cover NULL keys, ties, NULL
dates and labels, years outside the calendar, repeated elements, values
beyond 32 bits and line items without a report."""

import pytest

from auditlake.plans import audit
from auditlake.plans.context import Filings
from auditlake.sources.feeds import GENERAL

GENERAL_COLS = GENERAL.columns + ["source_file"]


def general_row(report_id, reg_code, legal_form, status, fiscal_year, submission_date, audited):
    values = dict.fromkeys(GENERAL_COLS)
    values.update(report_id=report_id, reg_code=reg_code, legal_form=legal_form, status=status, fiscal_year=fiscal_year,
                  submission_date=submission_date, audited=audited, source_file="general_2024.csv")
    return tuple(values[c] for c in GENERAL_COLS)


TAX_COLS = ["reg_code", "entity_name", "entity_type", "sales_tax_reg", "emtak_field", "county", "state_taxes",
            "employee_taxes", "revenue", "employees", "source_file"]
ROMAN = {1: "i", 2: "ii", 3: "iii", 4: "iv"}


def tax_row(reg_code, name, emtak, revenue, year, quarter):
    return (reg_code, name, None, None, emtak, None, None, None, revenue, None,
            f"{year + 1}-01/tasutud_maksud_{year}_{ROMAN[quarter]}_kvartal.csv")


@pytest.fixture(scope="module")
def filings(spark):
    # Made-up reports, tax rows and line items for the test.
    general = [
        general_row("R1", "100", "OU", "active", "2022", "2023-06-30", "Ei"),
        general_row("R2", "100", "AS", "active", "2023", "2024-06-28", "Jah"),
        general_row("R3", "200", "OU", "active", "2023", None, None),
        general_row("R4", "200", "MTU", "deleted", "1999", "2000-05-01", "Ei"),
        general_row("R5", None, "OU", "active", "2023", "2024-01-15", "Ei"),
        general_row("R6", "400", "OU", "active", "2023", "2024-03-01", "jah"),
        general_row("R7", "400", "AS", "active", "2022", "2024-03-01", "Ei"),
    ]
    tax = [
        tax_row("100", "Alpha Old", "trade", "10", 2022, 4),
        tax_row("100", "Alpha", None, "20", 2023, 1),
        tax_row("300", "Gamma", "building", "30", 2023, 2),
        tax_row(None, "Ghost", "trade", "40", 2023, 2),
    ]
    elements = [
        ("R1", "t", "x", "Revenue", "500"), ("R1", "t", "x", "Revenue", "700"),
        ("R1", "t", "x", "LaborExpense", "-40"), ("R1", "t", "x", "LaborExpense", "-90"),
        ("R2", "t", "x", "Assets", "3000000000"), ("R3", "t", "x", "Other", "5"),
        ("R5", "t", "x", "Revenue", "10"), ("R9", "t", "x", "Revenue", "1"),
    ]
    raw = {
        "annual_reports": spark.createDataFrame(general, ", ".join(f"{c} string" for c in GENERAL_COLS)),
        "quarterly_taxes": spark.createDataFrame(tax, ", ".join(f"{c} string" for c in TAX_COLS)),
        "report_elements": spark.createDataFrame(
            [e + ("4.2023_report_elements.csv",) for e in elements],
            "report_id string, table_type string, element_est string, element_eng string, element_value string, source_file string",
        ),
    }
    return Filings(spark, raw=raw)


def test_entity_dim(filings):
    rows = [tuple(r) for r in filings.entity_dim.orderBy("entity_id").collect()]
    assert rows == [
        (1, "100", "AS", "active", "Alpha", None, None),
        (2, "200", "MTU", "deleted", None, None, None),
        (3, "300", None, None, "Gamma", None, "building"),
        (4, "400", "OU", "active", None, None, None),
        (5, None, "OU", "active", None, None, None),
        (6, None, None, None, "Ghost", None, "trade"),
    ]


def test_fy_report_dim(filings):
    rows = sorted(tuple(r) for r in filings.fy_report_dim.select("fy_report_id", "entity_id", "fiscal_year_id", "audited").collect())
    assert rows == [
        ("R1", 1, 8037, False), ("R2", 1, 8402, True), ("R3", 2, 8402, False),
        ("R4", 2, None, False), ("R6", 4, 8402, False), ("R7", 4, 8037, False),
    ]


def test_tax_fact(filings):
    rows = [tuple(r) for r in filings.tax_fact.select("tax_data_id", "entity_id", "date_id", "year", "quarter", "revenue").orderBy("tax_data_id").collect()]
    assert rows == [(1, 1, 8310, 2022, 4, 10), (2, 1, 8402, 2023, 1, 20), (3, 3, 8492, 2023, 2, 30)]


def test_financial_performance_fact(filings):
    fact = filings.financial_performance_fact.orderBy("financial_performance_id")
    rows = [tuple(r) for r in fact.select("financial_performance_id", "fy_report_id", "revenue", "labour_expense", "assets").collect()]
    assert rows == [(1, "R1", 700, -40, None), (2, "R2", None, None, 3000000000), (3, "R3", None, None, None)]
    other = fact.drop("financial_performance_id", "fy_report_id", "revenue", "labour_expense", "assets").collect()
    assert all(v is None for r in other for v in r)


def test_audit_documents(filings):
    docs = dict(tuple(r) for r in audit.audit_documents(audit.audit_counts(filings.general)).collect())
    assert docs == {
        "1999_audited_Ei": "1", "2022_audited_Ei": "2", "2023_audited_Jah": "1",
        "2023_audited_jah": "1", "2023_audited_Ei": "1", "2023_audited_": "1",
    }


def test_date_dim(filings):
    cal = filings.date_dim
    assert cal.count() == 36526
    assert cal.where("is_weekend").count() == 10436
    assert cal.select("year").distinct().count() == 101
    assert cal.select("year", "quarter").distinct().count() == 401
    first = cal.where("date_id = 1").first()
    assert (str(first.full_date), first.week, first.is_weekend) == ("2000-01-01", 52, True)
    assert str(cal.where("date_id = 36526").first().full_date) == "2100-01-01"


def test_keys_do_not_depend_on_partitioning(spark, filings):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fresh = Filings(spark, raw=filings._raw)
            results.append(sorted(tuple(r) for r in fresh.tax_fact.collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
